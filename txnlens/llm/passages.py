"""Shared parts of line and paragraph de-duplication: shingle sets, candidate groups, exact checks.

A passage is one line of a text that has a word.  Its tokens are the hashes of its distinct
five-word shingles; a passage of fewer words is one shingle.  Passages with the same words in
the same order are one class, named by a hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlens.llm import links
from txnlens.llm.text import IS_SPACE, SpanHash, mixed, slices, utf8, written

SHINGLE_WORDS = 5
SIMILARITY = 0.8
GROUP_LIMIT = 5000
FILTER_BITS = 24
TOKEN_BITS = 16
TOKEN_SHIFT = np.uint64(64 - TOKEN_BITS)
COUNT_PARTS = 64
WORD_FACTORS = np.random.default_rng(11).integers(1, 1 << 62, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass
class Passages:
    """The passages of some texts and their shingles, one after another."""

    row: np.ndarray      # which text
    line: np.ndarray     # number of the line in its text, from 0
    words: np.ndarray
    offsets: np.ndarray  # n + 1 bounds in ``tokens``
    tokens: np.ndarray   # shingle hashes in the order of the text, repeats included
    klass: np.ndarray    # hash of the words

    def sets(self, chosen: np.ndarray, rarity: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Distinct tokens of the chosen passages and their n + 1 bounds.

        They ascend within each passage, by ``rarity`` (a small number for each leading part of a
        token) first if that is given.
        """
        size = np.diff(self.offsets)[chosen]
        number = np.repeat(np.arange(len(chosen)), size)
        tokens = self.tokens[np.repeat(self.offsets[chosen] - np.cumsum(size) + size, size) + np.arange(size.sum())]
        order = np.argsort(tokens, kind="stable")
        if rarity is not None:
            order = order[np.argsort(rarity[(tokens >> TOKEN_SHIFT).astype(np.int64)[order]], kind="stable")]
        order = order[np.argsort(number[order].astype(np.int32), kind="stable")]
        tokens, number = tokens[order], number[order]
        new = np.ones(len(tokens), bool)
        new[1:] = (tokens[1:] != tokens[:-1]) | (number[1:] != number[:-1])
        return tokens[new], np.searchsorted(number[new], np.arange(len(chosen) + 1))


def words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text, the line and the hash of every word of some texts."""
    data, offsets = utf8(column)
    inside = ~IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    breaks = np.flatnonzero(data == 10)
    text = np.searchsorted(offsets, starts, "right") - 1
    line = np.searchsorted(breaks, starts) - np.searchsorted(breaks, offsets[text])
    return text, line, SpanHash(data)(starts, ends)


def passages(column: pa.Array) -> Passages:
    text, line, word = words(column)
    first = np.ones(len(word), bool)
    first[1:] = (text[1:] != text[:-1]) | (line[1:] != line[:-1])
    head = np.flatnonzero(first)
    count = np.diff(np.append(head, len(word)))
    shingle = np.repeat(count, count)
    for k in range(SHINGLE_WORDS):  # of a short passage only the first shingle, over all its words
        part = np.zeros(len(word), np.uint64)
        part[:max(len(word) - k, 0)] = word[k:] * WORD_FACTORS[k]
        if k:
            part[(np.repeat(head + count, count) - np.arange(len(word))) <= k] = 0
        shingle = part + np.minimum(shingle, SHINGLE_WORDS).astype(np.uint64) if not k else shingle + part
    number = np.repeat(np.arange(len(head)), count)
    position = np.arange(len(word)) - head[number]
    real = position < np.maximum(count - SHINGLE_WORDS + 1, 1)[number]
    bounds = np.searchsorted(number[real], np.arange(len(head) + 1))
    klass = mixed(np.add.reduceat(mixed(word + position.astype(np.uint64)), head)) if len(head) else word
    return Passages(text[head], line[head], count, bounds, mixed(shingle[real]), klass)


def texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def places(docs: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Where passages are, and how often tokens occur, from one pass over the texts.

    Returns the stored tables ``(class, doc_id, line, words)`` and ``(part, counts)``.  Tokens are
    counted by their leading 16 bits, so the counts have a fixed size; they come in 64 parts,
    several for each part.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << TOKEN_BITS, np.int64)
        names = ["class", "doc_id", "line", "words", "counts"]
        for batch in slices(batches):
            p = passages(batch.column("text"))
            total += np.bincount((p.tokens >> TOKEN_SHIFT).astype(np.int64), minlength=len(total))
            yield pa.record_batch([pa.array(p.klass.view(np.int64)), batch.column("doc_id").take(pa.array(p.row)),
                                   pa.array(p.line), pa.array(p.words), pa.nulls(len(p.row), pa.binary())], names)
        none = pa.nulls(COUNT_PARTS, pa.int64())
        yield pa.record_batch([none, none, pa.array(range(COUNT_PARTS)), none, pa.array(
            [x.tobytes() for x in total.reshape(COUNT_PARTS, -1)])], names)

    both = written(texts(docs).mapInArrow(run, "class long, doc_id long, line long, words long, counts binary"), name)
    return both.where("counts is null").drop("counts"), both.where("counts is not null").select(
        F.col("line").alias("part"), "counts")


def candidate_groups(index: DataFrame, name: str,
                     partner: Callable[[dict[str, np.ndarray], np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Classes that share an index key: ``(group, class)``.

    ``index`` has ``key``, ``class`` and what ``partner`` needs to tell which pairs can't be
    similar.  Keys shared by the same classes give one group, named by a hash of its members.
    Members of a key with more than ``GROUP_LIMIT`` rows are dealt to blocks, and each pair of
    blocks is a group, so that every pair still meets and no group outgrows a task.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, oversized in links.sorted_groups(batches, "key", GROUP_LIMIT):
            cols = {c: rows[c].to_numpy() for c in rows.column_names}
            order = np.lexsort((cols["class"], cols["key"]))
            cols = {c: x[order] for c, x in cols.items()}
            key, member = cols["key"], cols["class"]
            new = np.ones(len(key), bool)
            new[1:] = (key[1:] != key[:-1]) | (member[1:] != member[:-1])
            cols = {c: x[new] for c, x in cols.items()}
            key, member = cols["key"], cols["class"]
            if oversized:
                yield pa.record_batch([pa.array(key), pa.array(member), pa.array(np.ones(len(key), bool))],
                                      ["group", "class", "oversized"])
                continue
            starts = links.group_starts(key)
            size = np.diff(np.append(starts, len(key)))
            end = np.repeat(starts + size, size)
            wanted = np.repeat(size > links.SMALL_GROUP, size)
            at = np.flatnonzero(~wanted)
            for lag in range(1, links.SMALL_GROUP):
                at = at[at + lag < end[at]]
                if not len(at):
                    break
                hit = at[partner(cols, at, at + lag)]
                wanted[hit] = wanted[hit + lag] = True
            key, member = key[wanted], member[wanted]
            starts = links.group_starts(key)
            if len(key):
                name = np.add.reduceat(mixed(member.view(np.uint64)), starts)
                name = np.repeat(name, np.diff(np.append(starts, len(key)))).view(np.int64)
                yield pa.record_batch([pa.array(name), pa.array(member), pa.array(np.zeros(len(key), bool))],
                                      ["group", "class", "oversized"])

    found = written(index.repartition("key").sortWithinPartitions("key")
                    .mapInArrow(run, "group long, class long, oversized boolean").distinct(), name)
    crowded = found.where("oversized").drop("oversized")
    normal = found.where("not oversized").drop("oversized")
    if crowded.isEmpty():
        return normal
    blocks = crowded.groupBy("group").agg(F.ceil(F.count("*") * 2 / GROUP_LIMIT).alias("blocks"))
    dealt = crowded.join(blocks, "group").withColumn("own", F.pmod(F.xxhash64("class"), F.col("blocks"))) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return normal.union(dealt.select(F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")), "class"))


def _bitmap(values: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with a bit set for each class in ``values``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(1 << FILTER_BITS, bool)
        for batch in batches:
            bits[batch.column(0).to_numpy().view(np.uint64) >> np.uint64(64 - FILTER_BITS)] = True
        packed = np.packbits(bits).reshape(256, -1)
        used = np.flatnonzero(packed.any(axis=1))
        yield pa.record_batch([pa.array(used), pa.array([packed[k].tobytes() for k in used], pa.binary())], ["part", "bits"])

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, b in zip(batch.column("part").to_pylist(), batch.column("bits").to_pylist()):
                parts[k] = parts.get(k, 0) | np.frombuffer(b, np.uint8)
        yield pa.record_batch([pa.array(list(parts), pa.int64()),
                               pa.array([x.tobytes() for x in parts.values()], pa.binary())], ["part", "bits"])

    schema = "part long, bits binary"
    out = np.zeros((256, (1 << FILTER_BITS) // 2048), np.uint8)
    for r in values.mapInArrow(run, schema).repartition("part").mapInArrow(merge, schema).collect():
        out[r["part"]] = np.frombuffer(r["bits"], np.uint8)
    return np.unpackbits(out.ravel()).astype(bool)


def shingle_sets(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """``(class, doc_id, line, tokens)`` of the passages whose class may be in ``groups``.

    Texts are filtered by a bitmap of two megabytes; the few passages that it lets through
    wrongly fall out when the result is joined to ``groups``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(_bitmap(groups.select("class"))))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(shared.value).astype(bool)
        for batch in slices(batches):
            p = passages(batch.column("text"))
            at = np.flatnonzero(wanted[p.klass >> np.uint64(64 - FILTER_BITS)])
            doc = batch.column("doc_id").take(pa.array(p.row[at]))
            number = np.nan_to_num(doc.to_numpy(zero_copy_only=False).astype(float), nan=np.inf)
            at = at[order := np.lexsort((p.line[at], number))]
            _, first = np.unique(p.klass[at], return_index=True)
            at, doc = at[first], doc.take(pa.array(order[first]))
            tokens, bounds = p.sets(at)
            yield pa.record_batch(
                [pa.array(p.klass[at].view(np.int64)), doc, pa.array(p.line[at]),
                 pa.array([tokens[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())],
                ["class", "doc_id", "line", "tokens"])

    found = texts(docs).mapInArrow(run, "class long, doc_id long, line long, tokens binary")
    return found.groupBy("class").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "line")).alias("first"),
        F.first("tokens").alias("tokens"))


def jaccard_close(tokens: np.ndarray, offsets: np.ndarray, least: float = SIMILARITY):
    """A test of row pairs: is the exact Jaccard similarity of their shingle sets ``least`` or more?"""
    size = np.diff(offsets)

    def close(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        out = np.zeros(len(i), bool)
        fits = np.flatnonzero(np.minimum(size[i], size[j]) >= least * np.maximum(size[i], size[j]) - 1e-9)
        for part in np.array_split(fits, 1 + int((size[i[fits]] + size[j[fits]]).sum()) // 2_000_000):
            both = np.concatenate([i[part], j[part]])
            n = size[both]
            pair = np.repeat(np.tile(np.arange(len(part)), 2), n)
            value = tokens[np.repeat(offsets[both] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            order = np.lexsort((value, pair))
            pair, value = pair[order], value[order]
            same = (pair[1:] == pair[:-1]) & (value[1:] == value[:-1])
            shared = np.bincount(pair[1:][same], minlength=len(part))
            out[part] = shared >= least * (size[i[part]] + size[j[part]] - shared) - 1e-9
        return out

    return close


def check_groups(groups: DataFrame, sets: DataFrame, decide: Callable[[np.ndarray, int, Callable], np.ndarray],
                 name: str) -> DataFrame:
    """Run ``decide(starts, n, close)`` on each group in order of first place: ``(a, b)`` classes.

    ``decide`` returns for each row the row that it matches, or its own number.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in links.sorted_groups(batches, "group", 1 << 40):
            tokens = rows["tokens"].combine_chunks()
            data, offsets = utf8(tokens.cast(pa.binary()) if not isinstance(tokens, pa.ChunkedArray) else tokens.chunk(0))
            member, group = rows["class"].to_numpy(), rows["group"].to_numpy()
            close = jaccard_close(data.view(np.uint64) if len(data) else np.empty(0, np.uint64), offsets // 8)
            match = decide(links.group_starts(group), len(group), close)
            hit = np.flatnonzero(match != np.arange(len(group)))
            yield pa.record_batch([pa.array(member[hit]), pa.array(member[match[hit]])], ["a", "b"])

    rows = groups.join(sets, "class").select("group", "class", "first", "tokens")
    return written(rows.repartition("group").sortWithinPartitions("group", "first", "class")
                   .select("group", "class", "tokens").mapInArrow(run, "a long, b long").distinct(), name)
