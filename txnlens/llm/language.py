"""Language identification by prediction by partial matching (PPM) over bytes.

For each language a tree of byte contexts of up to three bytes is counted on labelled texts and
then frozen.  A byte is predicted from the longest known context; a byte not seen there escapes
to the next shorter context, down to a uniform choice among bytes never seen.  The escape
probability is d / (n + d) for a context seen n times with d distinct successors, and symbols
already ruled out are excluded, so each context's probabilities sum to one.  The exact code
length of the whole text under each language decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnlens.llm.text import slices, utf8

DEPTH = 3
TEXT_START = 10  # the context before a text's first byte: line feeds
UNKNOWN = "und"
TRAIN_TEXTS = 2000
CHUNK = 1 << 18


@dataclass
class Model:
    """Frozen counts of four-byte strings (three of context, one predicted) per language."""

    languages: list[str]
    grams: list[np.ndarray]
    counts: list[np.ndarray]
    _tables: tuple | None = field(default=None, repr=False)

    def __getstate__(self):
        return self.languages, self.grams, self.counts

    def __setstate__(self, state):
        self.languages, self.grams, self.counts = state
        self._tables = None

    def tables(self):
        """Byte classes, context transitions and code lengths in bits, built once per process."""
        if self._tables is None:
            self._tables = _tables(self.grams, self.counts)
        return self._tables

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits needed for each text (row) by each language (column)."""
        classes, step, cost = self.tables()
        width = step.shape[1]
        step, out = step.ravel(), np.zeros((len(offsets) - 1, len(self.languages)))
        heads = offsets[:-1]
        for a in range(0, len(data), CHUNK):
            b = min(a + CHUNK, len(data))
            state = np.zeros(b - a, np.int64)
            for back in range(DEPTH, 0, -1):
                earlier = np.full(b - a, TEXT_START, np.uint8)
                earlier[max(0, back - a):] = data[max(0, a - back):b - back]
                first, last = np.searchsorted(heads, [a - back + 1, b])
                near = (heads[first:last, None] + np.arange(back)).ravel() - a
                earlier[near[(near >= 0) & (near < b - a)]] = TEXT_START
                state = step[state * width + classes[earlier]]
            bits = cost[state * width + classes[data[a:b]]]
            first = np.searchsorted(offsets, a, "right") - 1
            last = np.searchsorted(offsets, b, "left")
            rows = np.arange(first, last)
            rows = rows[np.diff(offsets)[rows] > 0]
            out[rows] += np.add.reduceat(bits, np.maximum(offsets[rows] - a, 0), axis=0, dtype=np.float64)
        return out


def _tables(grams: Sequence[np.ndarray], counts: Sequence[np.ndarray]):
    seen = np.zeros(256, bool)
    seen[TEXT_START] = True
    for g in grams:
        for shift in range(0, 32, 8):
            seen[(g >> shift) & 255] = True
    classes = np.zeros(256, np.int64)  # class 0: bytes that no training text has
    classes[seen] = np.arange(1, seen.sum() + 1)
    width = int(seen.sum()) + 1
    # A context of m bytes is the number of its classes in base ``width``, kept apart by length.
    by_length, lists = [np.zeros(1, np.int64)], []
    for g, n in zip(grams, counts):
        x = [classes[(g >> shift) & 255] for shift in (24, 16, 8, 0)]
        lists.append((x[2] + width * x[1] + width * width * x[0], x[3], n))
    for m in range(1, DEPTH + 1):
        by_length.append(np.unique(np.concatenate([c % width ** m for c, _, _ in lists] or [np.empty(0, np.int64)])))
    base = np.cumsum([0] + [len(c) for c in by_length])

    def number(context: np.ndarray, m: int) -> np.ndarray:
        """State of the longest known suffix of contexts of ``m`` classes."""
        if m == 0:
            return np.zeros(len(context), np.int64)
        known = by_length[m]
        if not len(known):
            return number(context % width ** (m - 1), m - 1)
        at = np.minimum(np.searchsorted(known, context), len(known) - 1)
        hit = known[at] == context
        state = np.empty(len(context), np.int64)
        state[hit] = base[m] + at[hit]
        state[~hit] = number(context[~hit] % width ** (m - 1), m - 1)
        return state

    step = np.zeros((base[-1], width), np.int64)
    for m in range(DEPTH):
        following = by_length[m][:, None] * width + np.arange(width)
        step[base[m]:base[m + 1]] = number(following.ravel(), m + 1).reshape(following.shape)
    cost = np.empty((base[-1], width, len(grams)), np.float32)
    spare = 256 - (width - 1)  # how many bytes class 0 stands for
    weight = np.ones(width)
    weight[0] = spare
    for k, (context, symbol, n) in enumerate(lists):
        p = np.empty((base[-1], width))
        above = np.full((1, width), 1 / 256)
        for m in range(DEPTH + 1):
            rows = np.zeros((len(by_length[m]), width))
            np.add.at(rows, (np.searchsorted(by_length[m], context % width ** m), symbol), n)
            if m:
                above = p[number(by_length[m] % width ** (m - 1), m - 1)]
            total, distinct = rows.sum(1, keepdims=True), (rows > 0).sum(1, keepdims=True)
            left = np.where(rows > 0, 0, above)
            mass = (left * weight).sum(1, keepdims=True)
            escape = np.where(total > 0, distinct / np.maximum(total + distinct, 1), 1.0)
            p[base[m]:base[m + 1]] = np.where(rows > 0, rows / np.maximum(total + distinct, 1),
                                              escape * left / np.maximum(mass, 1e-300))
        cost[:, :, k] = -np.log2(np.maximum(p, 1e-30))
    return classes, step, cost.reshape(-1, len(grams))


def train(labelled: DataFrame, texts_per_language: int = TRAIN_TEXTS) -> Model:
    """Learn from ``labelled`` (doc_id, text, lang); rows without text or lang are left out.

    About ``texts_per_language`` whole texts of each language are used, picked by a hash of
    ``doc_id``, or of the text of a row without one, so the model's size doesn't grow with the corpus.
    """
    rows = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    totals = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not totals:
        return Model([], [], [])
    parts = 1 << 30
    share = F.create_map(*[F.lit(x) for lang, n in totals.items()
                           for x in (lang, min(parts, parts * texts_per_language // n + 1))])
    draw = F.xxhash64(F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")))
    picked = rows.where(F.pmod(draw, F.lit(parts)) < share[F.col("lang")]).select("text", "lang")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = utf8(batch.column("text"))
            lang = batch.column("lang").dictionary_encode()
            of_text = lang.indices.to_numpy()
            for k, name in enumerate(lang.dictionary.to_pylist()):
                texts = [data[offsets[i]:offsets[i + 1]] for i in np.flatnonzero(of_text == k)]
                start = np.full(DEPTH, TEXT_START, np.uint8)
                joined = np.concatenate([x for t in texts for x in (start, t)]).astype(np.int64)
                grams = joined[:-3] << 24 | joined[1:-2] << 16 | joined[2:-1] << 8 | joined[3:]
                first = np.cumsum([0] + [len(t) + DEPTH for t in texts[:-1]])
                real = np.ones(len(joined), bool)
                real[(first[:, None] + np.arange(DEPTH)).ravel()] = False
                found, n = np.unique(grams[real[3:]], return_counts=True)
                yield pa.record_batch([pa.array([name] * len(found), pa.string()), pa.array(found), pa.array(n)],
                                      ["lang", "gram", "n"])

    counted = picked.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram") \
        .agg(F.sum("n").alias("n")).toArrow().to_pandas().sort_values(["lang", "gram"])
    languages = sorted(counted["lang"].unique())
    of = [counted[counted["lang"] == x] for x in languages]
    return Model(languages, [x["gram"].to_numpy() for x in of], [x["n"].to_numpy() for x in of])


def identify(docs: DataFrame, model: Model, keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte`` to the columns ``keep`` (default: all) of ``docs``.

    ``score`` is the probability of the predicted language if all are equally likely beforehand.
    A null text, a text without a letter and any text under a model without languages is ``und``
    with score 0.  ``bits_per_byte`` is the best language's code length; from 8 on the model
    explains the text no better than raw bytes.  Columns of ``docs`` that have the name of an
    added one are replaced.
    """
    added = ["lang_pred", "score", "bits_per_byte"]
    kept = [f for f in docs.schema if f.name in (docs.columns if keep is None else keep) and f.name not in added]
    schema = T.StructType(kept + [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                                  T.StructField("bits_per_byte", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [f.name for f in kept]
    source = "text" if "text" in names else "_text"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        labels = np.array([*model.languages, UNKNOWN], object)
        for batch in slices(batches, source):
            data, offsets = utf8(batch.column(source))
            letters = batch.column("_letters").to_numpy(zero_copy_only=False).astype(bool)
            best, score, rate = np.full(len(letters), -1), np.zeros(len(letters)), np.zeros(len(letters))
            if model.languages:
                bits = model.code_lengths(data, offsets)
                best = np.where(letters, bits.argmin(axis=1), -1)
                rate = bits.min(axis=1) / np.maximum(np.diff(offsets), 1)
                relative = np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000))
                score = np.where(letters, 1 / relative.sum(axis=1), 0)
            columns = [batch.column(x) for x in names]
            yield pa.record_batch(columns + [pa.array(labels[best], pa.string()), pa.array(score), pa.array(rate)],
                                  names + added)

    text = F.col("text").cast("string")
    return docs.select(*names, *([] if source in names else [text.alias(source)]), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("_letters")) \
        .mapInArrow(run, schema)
