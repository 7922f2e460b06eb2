"""Near-duplicate documents by SimHash fingerprints and a deletion-variant index.

A fingerprint has 64 bits.  Two fingerprints that differ in at most two bits differ in at most
one bit in one of their two 32-bit halves.  Each half is therefore indexed under its 32
variants with one bit wildcarded: halves that differ in at most one bit share a variant.
Fingerprints that share a variant are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlens.llm import links
from txnlens.llm.text import slices, utf8, written

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
GROUP_LIMIT = 20_000
BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, repeats included; 0 for a text without a word.

    A-Z are lower-cased.  A text of fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)))) if len(words) >= shingle_words \
        else iter([b" ".join(words)])
    n = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=SEED), shingles), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for k in range(0, n, BLOCK):
        bits = np.unpackbits(hashes[k:k + BLOCK].view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` of every document; the fingerprint is a signed 64-bit integer."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = utf8(batch.column("text"))
            found = np.array([fingerprint(data[a:b].tobytes(), shingle_words)
                              for a, b in zip(offsets[:-1], offsets[1:])], np.uint64).view(np.int64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(found)], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(run, "doc_id long, fingerprint long")


def _variants() -> F.Column:
    """Index keys of a fingerprint: half, wildcarded bit and the half's remaining bits in one integer."""
    keys = []
    for half in (0, 1):
        value = F.col("fp").bitwiseAND(0xFFFFFFFF) if half == 0 else F.shiftrightunsigned("fp", 32)
        keys += [value.bitwiseAND(0xFFFFFFFF ^ (1 << bit)).bitwiseOR(F.lit((half * 32 + bit) << 32))
                 for bit in range(32)]
    return F.array(*keys)


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints (column ``fp``) within ``max_bits`` (at most 2) bits.

    Not every pair is listed: fingerprints that a chain of links connects need no link of their
    own.  Fingerprints in an index group beyond ``group_limit`` are linked through their variants
    with two wildcarded bits instead; such a variant has at most four fingerprints.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("one-wildcard halves find at most two differing bits")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, oversized in links.sorted_groups(batches, "key", group_limit):
            fp = rows["fp"].to_numpy()
            if oversized:
                a = b = np.unique(fp)
            else:
                starts = links.group_starts(rows["key"].to_numpy())
                label = links.forest(starts, len(fp), lambda i, j: np.bitwise_count(
                    (fp[i] ^ fp[j]).view(np.uint64)) <= max_bits)
                linked = np.flatnonzero(label != np.arange(len(fp)))
                a, b = fp[linked], fp[label[linked]]
            yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    index = distinct.select(F.explode(_variants()).alias("key"), "fp")
    found = written(index.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long")
                    .distinct(), "simhash-links")
    crowded = found.where("a = b").select(F.col("a").alias("fp"))
    if crowded.isEmpty():
        return found
    masks = [~((1 << i) | (1 << j)) for i in range(64) for j in range(i)]
    signed = [(m + (1 << 63)) % (1 << 64) - (1 << 63) for m in masks]
    pairs = (crowded.select("fp", F.posexplode(F.array(*[F.lit(m) for m in signed])).alias("mask", "bits"))
             .groupBy("mask", F.col("fp").bitwiseAND(F.col("bits")).alias("rest"))
             .agg(F.collect_set("fp").alias("fps")).where(F.size("fps") > 1)
             .select(F.explode("fps").alias("a"), "fps")
             .select("a", F.explode("fps").alias("b"))
             .where((F.col("a") > F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)))
    return found.where("a <> b").union(pairs)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    group_limit: int = GROUP_LIMIT) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every document.

    ``component_id`` is the smallest ``doc_id`` among the documents that a chain of links reaches,
    the document itself included.  A null text counts as empty; texts without a word all have
    fingerprint 0 and so form one group.  A row without ``doc_id`` takes part and gets its group's
    smallest id, or null where the group has none.  Repeated rows are kept.
    """
    marked = written(fingerprints(docs, shingle_words), "simhash-fingerprints")
    distinct = written(marked.groupBy(F.col("fingerprint").alias("fp")).agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")), "simhash-distinct")
    roots = links.components(near_links(distinct.select("fp"), max_bits, group_limit), "simhash-components")
    roots = written(roots.join(distinct, roots["node"] == distinct["fp"]).select("fp", "root", "first"),
                    "simhash-roots")
    named = roots.join(roots.groupBy("root").agg(F.min("first").alias("component_id")), "root") \
        .select("fp", "component_id")
    copies = distinct.where("n > 1").join(roots, "fp", "left_anti").select("fp", F.col("first").alias("component_id"))
    groups = written(named.union(copies), "simhash-groups")
    return marked.join(groups, marked["fingerprint"] == groups["fp"], "left").select(
        "doc_id", "fingerprint",
        F.when(F.col("fp").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
