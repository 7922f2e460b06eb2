"""Remove repeated lines by an exact set-similarity join.

The tokens of each line (see ``passages``) are put in one order for the whole corpus, rarest
first.  Two lines with a Jaccard similarity of 0.8 or more share a token among the first
n - ceil(0.8 n) + 1 of each, so only those are indexed.  Lengths and positions rule out most
pairs that meet; the others are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnlens.llm import links, passages
from txnlens.llm.passages import SIMILARITY
from txnlens.llm.text import NAMELESS, row_id, slices, small, written

def token_rarity(counts: DataFrame) -> np.ndarray:
    """Magnitude of each token count of the whole corpus, from the parts that ``places`` stored."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, x in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
                sums[k] = sums.get(k, 0) + np.frombuffer(x, np.int64)
        yield pa.record_batch([pa.array(list(sums), pa.int64()), pa.array([x.tobytes() for x in sums.values()], pa.binary())],
                              ["part", "counts"])

    out = np.zeros((passages.COUNT_PARTS, (1 << passages.TOKEN_BITS) // passages.COUNT_PARTS), np.int64)
    for r in counts.repartition("part").mapInArrow(add, "part long, counts binary").collect():
        out[r["part"]] = np.frombuffer(r["counts"], np.int64)
    return np.minimum(8 * np.log2(1 + out.ravel()), 65_535).astype(np.uint16)


def prefix_index(docs: DataFrame, rarity: np.ndarray) -> DataFrame:
    """``(key, class, place)``: the rarest tokens of each distinct line.

    ``place`` holds the line's number of tokens times 2**32 plus the token's position.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rarity)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            p = passages.passages(batch.column("text"))
            klass, once = np.unique(p.klass, return_index=True)
            tokens, bounds = p.sets(once, shared.value)
            size = np.diff(bounds)
            front = size - np.ceil(SIMILARITY * size - 1e-9).astype(np.int64) + 1
            front = np.minimum(front, size)
            position = np.arange(front.sum()) - np.repeat(np.cumsum(front) - front, front)
            yield pa.record_batch(
                [pa.array(tokens[np.repeat(bounds[:-1], front) + position].view(np.int64)),
                 pa.array(np.repeat(klass, front).view(np.int64)), pa.array(np.repeat(size << 32, front) + position)],
                ["key", "class", "place"])

    return passages.texts(docs).mapInArrow(run, "key long, class long, place long")


def _possible(cols: dict[str, np.ndarray], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Length and position filter: can lines overlap enough if this is their first shared token?

    A similar pair passes at its first shared token, so it may fail at others.
    """
    (a, b), (x, y) = (cols["place"][i] >> 32, cols["place"][j] >> 32), (cols["place"][k] & 0xFFFFFFFF for k in (i, j))
    most = np.minimum(a - x, b - y)
    return (np.minimum(a, b) >= SIMILARITY * np.maximum(a, b) - 1e-9) & \
        (most >= SIMILARITY / (1 + SIMILARITY) * (a + b) - 1e-9)


def earlier_match(starts: np.ndarray, n: int, close) -> np.ndarray:
    """For each row an earlier row of its group that is close to it, or its own number."""
    match = np.arange(n)
    ends = np.append(starts[1:], n)
    size = ends - starts
    end = np.repeat(ends, size)
    row = np.flatnonzero(np.repeat(size <= links.SMALL_GROUP, size))
    for lag in range(1, links.SMALL_GROUP):
        row = row[row + lag < end[row]]
        if not len(row):
            break
        open_ = row[match[row + lag] == row + lag]
        hit = open_[close(open_, open_ + lag)]
        match[hit + lag] = hit
    for s, e in zip(starts[size > links.SMALL_GROUP], ends[size > links.SMALL_GROUP]):
        for i in range(s, e - 1):
            later = np.arange(i + 1, e)
            later = later[match[later] == later]
            if not len(later):
                break
            match[later[close(np.full(len(later), i), later)]] = i
    return match


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``(row_id, doc_id, lines)``: the numbers of the lines to remove from each document that has any.

    A line goes if an earlier one, by doc_id and then line number, is similar; null ids come last.
    Lines without a word stay.  Rows with the same doc_id count as the same place, so equal lines
    at the same number of such rows don't remove each other.  Rows without doc_id are told apart
    by their texts (see ``text.row_id``); equal ones count as the same place.
    """
    docs = docs.select(row_id().alias("doc_id"), "text")
    places, counts = passages.places(docs, "line-places")
    index = prefix_index(docs, token_rarity(counts))
    groups = written(passages.candidate_groups(index, "line-candidates", _possible), "line-groups")
    similar = passages.check_groups(groups, passages.shingle_sets(docs, groups), earlier_match, "line-matches") \
        .select(F.col("a").alias("class")).distinct().withColumn("later", F.lit(True))
    place = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "line")
    firsts = places.groupBy("class").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    gone = written(firsts.join(similar, "class", "left").where("n > 1 or later"), "line-removals")
    found = places.join(gone, "class").where(F.col("later").isNotNull() | (place > F.col("first"))) \
        .groupBy(F.col("doc_id").alias("row_id")).agg(F.collect_set("line").alias("lines"))
    return found.select("row_id", F.when(F.col("row_id") < NAMELESS, F.col("row_id")).alias("doc_id"), "lines")


def remove_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Take lines (numbers per row_id) out of ``text``; adds ``lines_removed``, replacing such a column."""
    docs = docs.drop("lines_removed")
    gone = lines.select(F.col("row_id").alias("_id"), F.col("lines").alias("_lines"))
    marked = docs.join(small(written(gone, "lines-to-remove")), row_id() == F.col("_id"), "left").drop("_id")
    names = docs.columns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text, removed = batch.column("text").to_pylist(), batch.column("_lines").to_pylist()
            for k, gone in enumerate(removed):
                if gone and text[k] is not None:
                    gone = set(gone)
                    text[k] = "\n".join(x for i, x in enumerate(text[k].split("\n")) if i not in gone)
            columns = [pa.array(text, pa.string()) if x == "text" else batch.column(x) for x in names]
            count = pc.fill_null(pc.list_value_length(batch.column("_lines")), 0).cast(pa.int64())
            yield pa.record_batch([*columns, count], [*names, "lines_removed"])

    return marked.mapInArrow(run, T.StructType([*docs.schema, T.StructField("lines_removed", T.LongType())]))
