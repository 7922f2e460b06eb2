"""Pack tokenised documents into sequences of fixed length by cutting-stock column generation.

Documents are cut into full sequences and one remainder.  Remainders are counted by length
class.  A linear program over patterns (sets of classes that fit a sequence) minimises the
number of sequences; a knapsack finds the pattern that improves it most, until none does.
The rounded patterns are then filled with the pieces in the order of their rank in each class.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnlens.llm.text import IS_SPACE, slices, utf8, written

SEQUENCE_TOKENS = 2048
END_ID = 1
UNIT = 8
TOLERANCE = 1e-3
RANK_ROWS = 100_000
CACHED_WORDS = 200_000

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(48, 58), *range(97, 123)]] = True
# ASCII punctuation that always ends a word; the others occur in contractions and special tokens.
PUNCTUATION = np.zeros(256, dtype=bool)
PUNCTUATION[list(b'!"#$%&()*+,-./:;=?@[\\]^_`{}~')] = True


class WordTokenizer:
    """Ids of whole texts from a tokenizer that lower-cases and splits at white space.

    Such a tokenizer treats the pieces between white space and punctuation independently, so
    each distinct piece is tokenised once and its ids are looked up from then on.
    """

    _loaded: dict[str, WordTokenizer] = {}

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}

    @classmethod
    def load(cls, path: str) -> WordTokenizer:
        """The tokenizer of this process, with what it has learned from earlier texts."""
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def _learn(self, words: list[str]) -> None:
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        plain = [w for w in words if w not in self.known and w.isascii() and w.isalpha()]
        model = self.tokenizer.model
        for w in plain:
            self.known[w] = np.array([t.id for t in model.tokenize(w)], np.uint32).tobytes()
        other = [w for w in words if w not in self.known]
        for w, e in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            self.known[w] = np.array(e.ids, np.uint32).tobytes()

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, one after another, and the n + 1 offsets of the texts."""
        data, offsets = utf8(column)
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(offsets), np.int64)
        data = LOWER[data]
        space, word, mark = IS_SPACE[data], ALPHANUMERIC[data], PUNCTUATION[data]
        cut = np.ones(len(data), bool)
        cut[1:] = (space[1:] != space[:-1]) | (word[1:] & mark[:-1]) | (mark[1:] & word[:-1])
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        bounds = np.append(np.flatnonzero(cut), len(data))
        pieces = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1,
                                       [None, pa.py_buffer(bounds), pa.py_buffer(data)]).dictionary_encode()
        words = pieces.dictionary.to_pylist()
        self._learn(words)
        ids = [self.known[w] for w in words]
        length = np.array([len(x) for x in ids]) // 4
        first = np.cumsum(length) - length
        piece = pieces.indices.to_numpy()
        length_at = length[piece]
        end_at = np.cumsum(length_at)
        flat = np.frombuffer(b"".join(ids), np.uint32)[np.repeat(first[piece] - end_at + length_at, length_at) + np.arange(end_at[-1])]
        return flat, np.concatenate([[0], end_at])[np.searchsorted(bounds, offsets)]


def cut(docs: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Tokenise documents and cut them into pieces of at most ``sequence_tokens`` ids.

    Returns ``(doc_id, start, length, ids, doc_tokens)``; ``ids`` holds little-endian unsigned
    32-bit integers.  Each document ends with ``end_id``, so an empty or null text is one piece
    with that id alone.  Rows are handled one by one, repeated and null ids included.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer.load(tokenizer_path)
        for batch in slices(batches, max_bytes=2 << 20):
            flat, offsets = tokenizer.encode(batch.column("text"))
            flat = np.insert(flat, offsets[1:], end_id).astype("<u4")
            offsets = offsets + np.arange(len(offsets))
            tokens = np.diff(offsets)
            pieces = -(-tokens // sequence_tokens)
            row = np.repeat(np.arange(len(tokens)), pieces)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * sequence_tokens
            length = np.minimum(tokens[row] - start, sequence_tokens)
            at = offsets[row] + start
            yield pa.record_batch(
                [batch.column("doc_id").take(pa.array(row)), pa.array(start), pa.array(length),
                 pa.array([flat[a:a + n].tobytes() for a, n in zip(at, length)], pa.binary()), pa.array(tokens[row])],
                ["doc_id", "start", "length", "ids", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(run, "doc_id long, start long, length long, ids binary, doc_tokens long")


def best_pattern(value: np.ndarray, width: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of items whose widths fit ``capacity`` (dynamic programme)."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(width, room, "right")
        best[room] = best[room - 1]
        if fits:
            gain = best[room - width[:fits]] + value[:fits]
            k = int(np.argmax(gain))
            if gain[k] > best[room] + 1e-12:
                best[room], choice[room] = gain[k], k
    pattern, room = np.zeros(len(width)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= width[choice[room]]
    return best[capacity], pattern


def patterns(demand: dict[int, int], capacity: int, tolerance: float = TOLERANCE) -> list[tuple[dict[int, int], int]]:
    """Patterns ``({class: pieces}, sequences)`` that hold ``demand`` pieces of each class.

    The linear programme is solved until no pattern improves it or its value is within
    ``tolerance`` of the fewest sequences possible.  Its solution is
    rounded down; the few pieces left over are placed first fit, longest first.
    """
    width = np.array(sorted(demand))
    need = np.array([demand[w] for w in width], float)
    basis = np.diag(capacity // width).astype(float)
    inverse = np.diag(1 / np.diag(basis)) if len(width) else np.zeros((0, 0))
    amount = inverse @ need
    least = need @ width / capacity  # no solution needs fewer sequences than full ones would
    while amount.sum() > (1 + tolerance) * least:
        price = inverse.sum(axis=0)
        value, pattern = best_pattern(np.maximum(price, 0), width, capacity)
        if value <= 1 + tolerance:
            break
        direction = inverse @ pattern
        ratio = np.where(direction > 1e-9, amount / np.where(direction > 1e-9, direction, 1), np.inf)
        leaves = int(np.argmin(ratio))
        basis[:, leaves] = pattern
        inverse[leaves] /= direction[leaves]
        others = np.arange(len(width)) != leaves
        inverse[others] -= np.outer(direction[others], inverse[leaves])
        amount = np.maximum(inverse @ need, 0)
    whole = np.floor(amount + 1e-6).astype(int)
    while len(width) and (over := np.flatnonzero(basis @ whole > need)).size:
        whole[np.flatnonzero((basis[over[0]] > 0) & (whole > 0))[0]] -= 1
    found = [({int(w): int(n) for w, n in zip(width, basis[:, k]) if n}, int(whole[k])) for k in np.flatnonzero(whole)]
    rest = (need - basis @ whole).astype(int) if len(width) else []
    bins: list[tuple[Counter, int]] = []
    for w, n in sorted(zip(width.tolist(), rest), reverse=True):
        for _ in range(n):
            k = next((k for k, (_, room) in enumerate(bins) if room >= w), None)
            if k is None:
                bins.append((Counter({w: 1}), capacity - w))
            else:
                bins[k][0][w] += 1
                bins[k] = (bins[k][0], bins[k][1] - w)
    return found + [(dict(b), 1) for b, _ in bins]


def assign(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, unit: int = UNIT) -> DataFrame:
    """Give each piece (doc_id, start, length, ...) its ``sequence_id`` and ``offset`` there.

    ``pieces`` is read several times and should be a stored table.  Lengths are counted in classes
    of ``unit`` tokens, so at most ``unit - 1`` tokens a piece stay unused by a pattern.
    """
    spark = pieces.sparkSession
    pieces = pieces.withColumn("_class", F.ceil(F.col("length") / unit).cast("int"))
    demand = {r["_class"]: r["n"] for r in pieces.groupBy("_class").agg(F.count("*").alias("n")).collect()}
    found = patterns(demand, sequence_tokens // unit)
    slots, first_rank, sequence = [], Counter(), 0
    for pattern, times in found:
        for w, n in pattern.items():
            slots.append((w, first_rank[w], n, sequence))
            first_rank[w] += n * times
        sequence += times
    slots.sort()
    of_class = np.array([s[0] for s in slots], np.int64)
    ranks, per, base = (np.array([s[k] for s in slots], np.int64) for k in (1, 2, 3))

    # Ranks within a class are counted in hashed parts, so no class has to fit one task.
    parts = max(1, -(-sum(demand.values()) // RANK_ROWS))
    part = F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts))
    counted = pieces.groupBy("_class", part.alias("_part")).agg(F.count("*").alias("n"))
    before = Window.partitionBy("_class").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counted.select("_class", "_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_earlier"))
    inside = Window.partitionBy("_class", "_part").orderBy("length", "doc_id", "start")
    ranked = pieces.withColumn("_part", part).withColumn("_row", F.row_number().over(inside) - 1) \
        .join(earlier, ["_class", "_part"]).withColumn("_rank", F.col("_earlier") + F.col("_row")) \
        .drop("_part", "_row", "_earlier")

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = of_class << 40 | ranks
        for batch in batches:
            rank = batch.column("_rank").to_numpy()
            at = np.searchsorted(key, batch.column("_class").to_numpy().astype(np.int64) << 40 | rank, "right") - 1
            yield pa.record_batch([*batch.columns, pa.array(base[at] + (rank - ranks[at]) // per[at])],
                                  [*batch.schema.names, "sequence_id"])

    schema = T.StructType([*ranked.schema.fields, T.StructField("sequence_id", T.LongType())])
    placed = ranked.mapInArrow(place, schema).drop("_class", "_rank")
    order = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return placed.withColumn("offset", F.sum("length").over(order) - F.col("length"))


def pack(docs: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where each piece of each document lies: spans, a checksum of their ids, sequence and offset."""
    pieces = cut(docs, tokenizer_path, sequence_tokens).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return assign(written(pieces, "packing-pieces"), sequence_tokens).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
