"""Near-duplicate embeddings by a pivot-permutation index.

Each vector is described by its nearest reference points (pivots) in order of nearness, and listed
under every two of them in that order.  Vectors with two pivots in common that come in the same
order meet in such a list and are compared by exact cosine.  Pivots lie well apart, so that a dense
group of vectors has few of them and its members share them.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlens.llm import links
from txnlens.llm.text import small, written

MIN_COSINE = 0.98
NEAREST = 6
MAX_PIVOTS = 2048
DRAWS = 4       # candidates for each pivot
SEPARATION = 3  # least angle between pivots, in angles of the weakest link
BLOCK_ROWS = 1500
PAIRS_AT_ONCE = 200_000


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column as unit vectors in double precision."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def identify(vectors: DataFrame) -> DataFrame:
    """``(vec_id, label, node, embedding)``: equal vectors of a label share ``node``.

    ``node`` and ``embedding`` are null where the vector can't link: no label, null, empty or zero,
    or with a null or non-finite component.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, kept = [], []
            for label, x in zip(batch.column("label").to_pylist(), batch.column("embedding")):
                x = None if label is None or not x.is_valid else x.values.to_numpy(zero_copy_only=False).astype(np.float64)
                fine = x is not None and len(x) and np.isfinite(x).all() and x.any()
                kept.append(x + 0.0 if fine else None)
                name = hashlib.blake2b(label.encode() + b"\0" + kept[-1].tobytes(), digest_size=8).digest() if fine else None
                nodes.append(name and int.from_bytes(name, "little", signed=True))
            yield pa.record_batch([batch.column("vec_id"), batch.column("label"), pa.array(nodes, pa.int64()),
                                   pa.array(kept, pa.list_(pa.float64()))], ["vec_id", "label", "node", "embedding"])

    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                          F.col("embedding").cast("array<double>").alias("embedding")) \
        .mapInArrow(run, "vec_id long, label string, node long, embedding array<double>")


def spread(candidates: np.ndarray, most: int, min_cosine: float = MIN_COSINE) -> np.ndarray:
    """Up to ``most`` of the candidates (unit vectors), in order, without those near an earlier choice."""
    limit = math.cos(min(SEPARATION * math.acos(min(min_cosine, 1)), math.pi / 3))
    free, chosen = np.ones(len(candidates), bool), []
    for i, x in enumerate(candidates):
        if free[i] and len(chosen) < most:
            chosen.append(i)
            free[i + 1:] &= candidates[i + 1:] @ x < limit
    return candidates[chosen]


def nearest_pivots(distinct: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``distinct`` rows with ``pivots``, the numbers of their nearest pivots, nearest first."""
    shared = distinct.sparkSession.sparkContext.broadcast(pivots)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = min(NEAREST, len(shared.value))
        for batch in batches:
            if batch.num_rows:
                near = np.empty((batch.num_rows, k), np.int32)
                for a in range(0, batch.num_rows, 1000):
                    dots = _matrix(batch.column("embedding").slice(a, 1000)) @ shared.value.T
                    near[a:a + 1000] = np.argsort(-dots, axis=1, kind="stable")[:, :k]
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, near.size + 1, k), pa.int32()), pa.array(near.ravel()))
                yield pa.record_batch([*batch.columns, lists], [*batch.schema.names, "pivots"])

    schema = "node long, label string, n long, embedding array<double>, pivots array<int>"
    return distinct.select("node", "label", "n", "embedding").mapInArrow(run, schema)


def ordered_pairs(near: np.ndarray) -> np.ndarray:
    """The lists of each row of pivots: a number for every two of them, in their order.

    So few pivots that each vector has them all tell nothing apart, and give one list for all.
    """
    if near.shape[1] < NEAREST:
        return np.zeros((len(near), 1), np.int32)
    first, second = np.triu_indices(near.shape[1], 1)
    return near[:, first] * MAX_PIVOTS + near[:, second]


def deal(described: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Where each vector is compared: ``(node, list, group, own, low, high)``.

    Lists of one vector are left out.  Long lists are dealt to blocks, and each pair of blocks is
    a group of its own, so memory stays bounded and no pair is lost.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                lists = ordered_pairs(batch.column("pivots").flatten().to_numpy().reshape(batch.num_rows, -1))
                row = pa.array(np.repeat(np.arange(batch.num_rows), lists.shape[1]))
                yield pa.record_batch([batch.column("node").take(row), batch.column("label").take(row), pa.array(lists.ravel())],
                                      ["node", "label", "list"])

    listed = written(described.select("node", "label", "pivots").mapInArrow(run, "node long, label string, list int"),
                     "vectors-lists")
    blocks = written(listed.groupBy("label", "list").agg(F.count("*").alias("rows")).where("rows > 1").select(
        "label", "list", F.ceil(F.col("rows") / block_rows).alias("blocks")), "vectors-blocks")
    return listed.join(small(blocks), ["label", "list"]) \
        .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks"))) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")) \
        .select("node", "list", F.xxhash64("label", "list", "low", "high").alias("group"), "own", "low", "high")


def compare(described: DataFrame, min_cosine: float = MIN_COSINE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(node, root, n_links)``: vectors linked to each node in a list, and links that connect them.

    A pair counts only in the first list that both share.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in links.sorted_groups(batches, "group", 1 << 40):
            group = rows["group"].to_numpy()
            starts = np.append(links.group_starts(group), len(group))
            node, n, current = (rows[c].to_numpy() for c in ("node", "n", "list"))
            own, low, high = (rows[c].to_numpy() for c in ("own", "low", "high"))
            vectors, pivots = rows["embedding"].combine_chunks(), rows["pivots"].combine_chunks()
            if isinstance(vectors, pa.ChunkedArray):
                vectors, pivots = vectors.chunk(0), pivots.chunk(0)
            unit = _matrix(vectors)
            lists = np.sort(ordered_pairs(pivots.flatten().to_numpy().reshape(len(node), -1)), axis=1)
            found = []
            for s, e in zip(starts[:-1], starts[1:]):
                if e - s < 2:
                    continue
                close = np.triu(unit[s:e] @ unit[s:e].T >= min_cosine, 1)
                if low[s] != high[s]:
                    close &= own[s:e, None] != own[None, s:e]
                i, j = np.nonzero(close)
                if not len(i):
                    continue
                earlier = lists[s:e, :(lists[s:e] < current[s]).sum(axis=1).max()]
                real = []
                for a in range(0, len(i), PAIRS_AT_ONCE):
                    left = np.arange(a, min(a + PAIRS_AT_ONCE, len(i)))
                    for column in earlier.T:
                        x = column[i[left]]
                        left = left[~((x[:, None] == earlier[j[left]]).any(axis=1) & (x < current[s]))]
                    real.append(left)
                i, j = i[np.concatenate(real)], j[np.concatenate(real)]
                label = np.arange(e - s)
                links.merge_labels(label, i, j)
                count = np.bincount(i, n[s + j], e - s) + np.bincount(j, n[s + i], e - s)
                hit = np.flatnonzero(count)
                found.append((node[s + hit], node[s + label[hit]], count[hit].astype(np.int64)))
            if found:
                yield pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*found)], ["node", "root", "n_links"])

    met = deal(described, block_rows).join(described.drop("label"), "node")
    return met.repartition("group").sortWithinPartitions("group").mapInArrow(run, "node long, root long, n_links long")


def near_duplicates(vectors: DataFrame, min_cosine: float = MIN_COSINE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` of every row of ``vectors`` (vec_id, label, embedding).

    Vectors of the same label and length link at a cosine of ``min_cosine`` or more.  Up to 2048
    pivots are drawn by hash from the distinct vectors, at a least angle; all vectors are indexed.  Equal vectors are
    compared once and always link.  ``component_id`` is the smallest vec_id that links reach; rows
    without vec_id take part, and their own ``kept`` is false.  Rows that share a vec_id count one by one.
    """
    rows = written(identify(vectors), "vectors")
    distinct = written(rows.where("node is not null").groupBy("node").agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.min("vec_id").alias("first"),
        F.count("*").alias("n")), "vectors-distinct")
    wanted = min(MAX_PIVOTS, 32 + 2 * math.isqrt(distinct.count()))
    drawn = distinct.select(F.size("embedding").alias("size"), "embedding", "node").orderBy(F.xxhash64("node"), "node") \
        .limit(DRAWS * wanted).collect()
    found = []
    for size in sorted({r["size"] for r in distinct.select(F.size("embedding").alias("size")).distinct().collect()}):
        same = distinct.where(F.size("embedding") == size)
        pivots = [r["embedding"] for r in drawn if r["size"] == size] or [same.select("embedding").first()[0]]
        pivots = spread(_matrix(pa.array(pivots, pa.list_(pa.float64()))), wanted, min_cosine)
        found.append(written(compare(written(nearest_pivots(same, pivots), "vectors-pivots"), min_cosine, block_rows),
                             "vectors-links"))
    if not found:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.col("vec_id").isNotNull().alias("kept"))
    linked = found[0]
    for more in found[1:]:
        linked = linked.union(more)
    roots = links.components(linked.select(F.col("node").alias("a"), F.col("root").alias("b")), "vectors-components")
    counts = linked.groupBy("node").agg(F.sum("n_links").alias("linked"))
    groups = distinct.select("node", "first", "n").join(roots, "node", "left") \
        .withColumn("root", F.coalesce("root", "node")).join(counts, "node", "left")
    groups = written(groups, "vectors-groups")
    named = groups.join(groups.groupBy("root").agg(F.min("first").alias("smallest")), "root").select(
        "node", "smallest", (F.col("n") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"))
    return rows.select("vec_id", "node").join(named, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("smallest")).alias("component_id")) \
        .withColumn("kept", (F.col("vec_id") == F.col("component_id")).eqNullSafe(True))
