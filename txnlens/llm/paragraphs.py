"""Remove repeated paragraphs by MinHash banding.

Each paragraph (a line with a word, see ``passages``) gets the smallest value of its shingles
under several hash functions.  Paragraphs that agree in all rows of a band are compared by exact
Jaccard similarity, and of each connected group of similar paragraphs the earliest stays.

Passages that repeat inside longer, otherwise different paragraphs are found by pieces of 20 words.
Of every 31 neighbouring pieces the one with the smallest hash is indexed, so two paragraphs that
share 50 words in a row always share an indexed piece.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnlens.llm import links, passages
from txnlens.llm.passages import SIMILARITY
from txnlens.llm.text import mixed, slices, smallest, written

ROWS = 4
RECALL = 0.998
PASSAGE_WORDS = 50
PIECE_WORDS = 20
NEIGHBOURS = PASSAGE_WORDS - PIECE_WORDS + 1
PIECE_FACTORS = np.random.default_rng(17).integers(1, 1 << 62, PIECE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def bands(similarity: float = SIMILARITY, rows: int = ROWS, recall: float = RECALL) -> int:
    """How many bands find a pair of the given similarity with the given probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))


def band_index(docs: DataFrame) -> DataFrame:
    """``(key, class)``: the band values of each distinct paragraph."""
    n = bands()
    factors = np.random.default_rng(13).integers(0, 1 << 63, (n, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            p = passages.passages(batch.column("text"))
            if not len(p.row):
                continue
            klass, once = np.unique(p.klass, return_index=True)
            keys = []
            for band in factors:
                key = np.full(len(p.row), band[0])
                for factor in band:
                    key = mixed(key + np.minimum.reduceat(p.tokens * factor, p.offsets[:-1]))
                keys.append(key[once].view(np.int64))
            yield pa.record_batch([pa.array(np.concatenate(keys)), pa.array(np.tile(klass.view(np.int64), n))],
                                  ["key", "class"])

    return passages.texts(docs).mapInArrow(run, "key long, class long")


def repeated_paragraphs(docs: DataFrame) -> DataFrame:
    """``(doc_id, paragraph, words, kept_doc_id, kept_paragraph)``: every paragraph to remove.

    ``kept_*`` tell the earliest paragraph of its group, by doc_id (null last) and line number.
    Rows with the same doc_id count as the same place.  A text without a word has no paragraph.
    """
    places, _ = passages.places(docs, "paragraph-places")
    groups = written(passages.candidate_groups(band_index(docs), "paragraph-candidates",
                                               lambda cols, i, j: np.ones(len(i), bool)), "paragraph-groups")
    found = passages.check_groups(groups, passages.shingle_sets(docs, groups), links.forest, "paragraph-links")
    roots = links.components(found, "paragraph-components")
    place = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "line")
    firsts = places.groupBy("class").agg(F.min(place).alias("first"), F.count("*").alias("n")) \
        .join(roots.withColumnRenamed("node", "class"), "class", "left").where("n > 1 or root is not null")
    firsts = written(firsts.withColumn("root", F.coalesce("root", "class")), "paragraph-firsts")
    kept = firsts.groupBy("root").agg(F.min("first").alias("kept"))
    return places.join(firsts.select("class", "root").join(kept, "root"), "class").where(place > F.col("kept")).select(
        "doc_id", F.col("line").alias("paragraph"), "words", F.col("kept.doc_id").alias("kept_doc_id"),
        F.col("kept.line").alias("kept_paragraph"))


def pieces(docs: DataFrame) -> DataFrame:
    """``(piece, doc_id, line, start)``: the indexed pieces of each paragraph of 50 words or more."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text, line, word = passages.words(batch.column("text"))
            if len(word) < PASSAGE_WORDS:
                continue
            head = links.group_starts((text << 32) + line)
            count = np.diff(np.append(head, len(word)))
            begin = np.repeat(head, count)
            piece = np.zeros(len(word) - PIECE_WORDS + 1, np.uint64)
            for k, factor in enumerate(PIECE_FACTORS):
                piece += word[k:k + len(piece)] * factor
            piece = mixed(piece)
            lowest = smallest(piece, NEIGHBOURS)
            inside = np.arange(len(lowest)) + PASSAGE_WORDS <= np.repeat(head + count, count)[:len(lowest)]
            at = np.unique(lowest[inside])
            yield pa.record_batch([pa.array(piece[at].view(np.int64)), batch.column("doc_id").take(pa.array(text[at])),
                                   pa.array(line[at]), pa.array(at - begin[at])], ["piece", "doc_id", "line", "start"])

    return passages.texts(docs).mapInArrow(run, "piece long, doc_id long, line long, start long")


def repeated_passages(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """``(doc_id, paragraph, first_word, words, kept_doc_id, kept_paragraph)``: passages inside paragraphs.

    Looks at the paragraphs that stay once those in ``removed`` (a stored result of
    ``repeated_paragraphs``) have gone.  A piece that an earlier one of them has is a repeat; repeats
    of one earlier paragraph with no other indexed piece between them make one passage, which starts
    at word ``first_word`` of its paragraph, from 0.  Up to 30 repeated words at either end of a
    passage may be left out.  A repeat within one paragraph doesn't count.
    """
    gone = removed.select(F.col("doc_id").alias("_id"), F.col("paragraph").alias("_line"))
    left = written(pieces(docs).join(gone, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("line") == F.col("_line")),
                                     "left_anti"), "paragraph-pieces")
    place = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "line")
    firsts = written(left.groupBy("piece").agg(F.min(place).alias("kept"), F.max(place).alias("last"))
                     .where("kept <> last").drop("last"), "paragraph-first-pieces")
    again = left.join(firsts, "piece").where(place > F.col("kept"))
    line = Window.partitionBy("doc_id", "line", "kept").orderBy("start")
    apart = F.coalesce(F.col("start") - F.lag("start").over(line) > NEIGHBOURS, F.lit(True))
    runs = again.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(line))
    return runs.groupBy("doc_id", "line", "kept", "run").agg(
        F.min("start").alias("first_word"), (F.max("start") - F.min("start") + PIECE_WORDS).alias("words")).select(
        "doc_id", F.col("line").alias("paragraph"), "first_word", "words", F.col("kept.doc_id").alias("kept_doc_id"),
        F.col("kept.line").alias("kept_paragraph"))
