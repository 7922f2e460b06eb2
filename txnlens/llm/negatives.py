"""Hard negatives for contrastive training, found through a multiway hyperplane tree (GNAT).

The tree splits space by the nearest of several split points at each level.  For each split point
it stores how near and how far the rows of each sibling subtree lie.  A search knows
which scores it still wants, hence the ring around the query in which such rows lie, and by
the triangle inequality skips every subtree whose stored range misses that ring.  Leaves are
searched exactly, so no result is lost whatever the tree looks like.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlens.llm.text import drawn, written

SAMPLE_ROWS = 16_384    # the tree and the first bounds come from a sample of this many rows at most
SPLITS = 8
LEAF_SAMPLES = 128      # a subtree with fewer sampled rows isn't split
ANCHORS_AT_ONCE = 50_000
ANCHOR_ROWS, LEAF_ROWS = 1000, 2000  # of a block of scores
SLACK = 1e-6            # for rounding, relative to the distances compared


class Tree:
    """Split points by node, and the ranges of their distances to the rows of sibling subtrees.

    Nodes are numbered; ``children[node][k]`` is the node below split point k, or -1 - leaf.
    """

    def __init__(self, sample: np.ndarray):
        self.points: list[np.ndarray] = []
        self.children: list[list[int]] = []
        self.leaves = 0
        self.root = self._split(sample.astype(np.float64))

    def _split(self, rows: np.ndarray) -> int:
        points = self._far_apart(rows) if len(rows) >= LEAF_SAMPLES else rows[:0]
        if len(points) < 2:
            self.leaves += 1
            return -self.leaves
        node = len(self.points)
        self.points.append(points)
        self.children.append([])
        nearest = distances(rows, points).argmin(axis=1)
        self.children[node] = [self._split(rows[nearest == k]) for k in range(len(points))]
        return node

    @staticmethod
    def _far_apart(rows: np.ndarray) -> np.ndarray:
        """Split points among ``rows``, each the farthest from those before."""
        chosen, gap = [0], distances(rows, rows[:1])[:, 0]
        while len(chosen) < SPLITS and gap.max() > 0:
            chosen.append(int(gap.argmax()))
            gap = np.minimum(gap, distances(rows, rows[chosen[-1:]])[:, 0])
        return rows[chosen]

    def ranges(self) -> np.ndarray:
        """Empty ranges (least, greatest) by node, split point and sibling; the last split point is the origin."""
        found = np.empty((len(self.points), SPLITS + 1, SPLITS, 2))
        found[..., 0], found[..., 1] = np.inf, -np.inf
        return found

    def place(self, rows: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        """Leaf of each row; widens ``ranges`` to hold the rows' distances on the way."""
        leaf, norms = np.zeros(len(rows), np.int32), np.sqrt((rows * rows).sum(axis=1))
        todo = [(self.root, np.arange(len(rows)))]
        while todo:
            node, own = todo.pop()
            if node < 0:
                leaf[own] = -1 - node
                continue
            away = distances(rows[own], self.points[node])
            nearest = away.argmin(axis=1)
            for k, child in enumerate(self.children[node]):
                mine = nearest == k
                if mine.any():
                    seen = np.column_stack([away[mine], norms[own[mine]]])
                    at = ranges[node, [*range(len(self.points[node])), SPLITS], k]
                    at[:, 0], at[:, 1] = np.minimum(at[:, 0], seen.min(axis=0)), np.maximum(at[:, 1], seen.max(axis=0))
                    ranges[node, [*range(len(self.points[node])), SPLITS], k] = at
                    todo.append((child, own[mine]))
        return leaf

    def reached(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        """Which leaves may hold rows with a score from ``low`` to ``high``, by query and leaf."""
        alive = np.zeros((len(queries), self.leaves), bool)
        square = (queries * queries).sum(axis=1)
        todo = [(self.root, np.arange(len(queries)))]
        while todo:
            node, own = todo.pop()
            if node < 0:
                alive[own, -1 - node] = True
                continue
            away = distances(queries[own], self.points[node])
            for k, child in enumerate(self.children[node]):
                least, most = ranges[node, SPLITS, k]  # lengths of the subtree's rows
                if most < least:
                    continue
                # |query - row|^2 = |query|^2 + |row|^2 - 2 score
                inner = np.sqrt(np.maximum(square[own] + least * least - 2 * high[own], 0))
                outer = square[own] + most * most - 2 * low[own]
                fine = outer >= -SLACK * (square[own] + most * most)
                outer, slack = np.sqrt(np.maximum(outer, 0)), SLACK * (np.sqrt(square[own]) + most + 1)
                near, far = ranges[node, :len(self.points[node]), k].T
                fine &= (away - far <= (outer + slack)[:, None]).all(axis=1) & (near - away <= (outer + slack)[:, None]).all(axis=1)
                fine &= (away + far >= (inner - slack)[:, None]).all(axis=1)
                if fine.any():
                    todo.append((child, own[fine]))
        return alive


def distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Distance of each row from each point."""
    square = (rows * rows).sum(axis=1)[:, None] + (points * points).sum(axis=1) - 2 * rows @ points.T
    return np.sqrt(np.maximum(square, 0))


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column of whole numbers, as doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def quantized(embedding: Column, steps: int = 256) -> Column:
    """Each component in whole steps, rounded down; null if any is null or not finite, or there is none."""
    whole = F.transform(embedding.cast("array<double>"), lambda x: F.floor(x * steps))
    fine = F.forall(embedding.cast("array<double>"), lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(fine & (F.size(embedding) > 0), whole)


class Best:
    """The best rows found so far for each query and each of its windows of scores.

    ``low`` and ``high`` have a row per query and a column per window.  Once a window holds
    ``most`` rows its ``low`` rises to the last of them.
    """

    def __init__(self, queries: dict, low: np.ndarray, high: np.ndarray, most: int, same_label: bool):
        self.queries, self.low, self.high, self.most, self.same_label = queries, low.copy(), high, most, same_label
        self.found = np.empty((0, 4), np.int64)  # query, window, score, vec_id

    def add(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, which: np.ndarray | None = None) -> None:
        """Score rows against the queries numbered ``which`` (all by default)."""
        keep = self._few_copies(ids, labels, rows)
        ids, labels, rows = ids[keep], labels[keep], rows[keep]
        which = np.arange(len(self.low)) if which is None else which
        for a in range(0, len(which), ANCHOR_ROWS):
            some = which[a:a + ANCHOR_ROWS]
            for b in range(0, len(ids), LEAF_ROWS):
                part = slice(b, b + LEAF_ROWS)
                scores = self.queries["rows"][some] @ rows[part].T
                fits = (self.queries["labels"][some, None] == labels[part]) == self.same_label
                fits &= self.queries["ids"][some, None] != ids[part]
                hits = [self.found]
                for w in range(self.low.shape[1]):
                    q, r = np.nonzero(fits & (scores >= self.low[some, w, None]) & (scores <= self.high[some, w, None]))
                    hits.append(np.column_stack([some[q], np.full(len(q), w), scores[q, r].astype(np.int64), ids[part][r]]))
                self.found = np.concatenate(hits)
                if sum(map(len, hits[1:])):
                    self._trim()

    def _few_copies(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Of rows with equal vector and label only those with the smallest ids can ever be among the best."""
        mixed = np.random.default_rng(1).integers(1, 1 << 62, rows.shape[1]) | 1
        name = rows.astype(np.int64) @ mixed + labels
        order = np.lexsort([ids, name])
        return np.sort(order[_places(name[order]) <= self.most])

    def _trim(self) -> None:
        query, window, score, vec_id = self.found.T
        self.found = self.found[np.lexsort([vec_id, -score, window, query])]
        place = _places(self.found[:, 0] * self.low.shape[1] + self.found[:, 1])
        self.found = self.found[place < self.most]
        query, window, score, _ = self.found[place[place < self.most] == self.most - 1].T
        self.low[query, window] = np.maximum(self.low[query, window], score)


def _places(groups: np.ndarray) -> np.ndarray:
    """Place of each element in its run of equal ones, from 0."""
    first = np.flatnonzero(np.append(True, groups[1:] != groups[:-1])) if len(groups) else np.empty(0, np.int64)
    return np.arange(len(groups)) - np.repeat(first, np.diff(np.append(first, len(groups))))


def _columns(batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = batch.column("embedding")
    rows = rows.combine_chunks() if isinstance(rows, pa.ChunkedArray) else rows
    return batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(), matrix(rows)


class Index:
    """The rows of one vector length by leaf, with the tree that leads there."""

    def __init__(self, rows: DataFrame):
        spark = rows.sparkSession
        self.sample = _columns(drawn(rows, SAMPLE_ROWS, "vec_id").toArrow())
        self.tree = tree = Tree(self.sample[2])
        shared = spark.sparkContext.broadcast(tree)

        def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    leaf = shared.value.place(matrix(batch.column("embedding")), shared.value.ranges())
                    yield pa.record_batch([*batch.columns, pa.array(leaf)], [*batch.schema.names, "leaf"])

        def widen(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ranges = shared.value.ranges()
            for batch in batches:
                if batch.num_rows:
                    shared.value.place(matrix(batch.column("embedding")), ranges)
            flat = ranges.reshape(-1, 2)
            used = np.flatnonzero(flat[:, 0] <= flat[:, 1])
            yield pa.record_batch([pa.array(used), pa.array(flat[used, 0]), pa.array(flat[used, 1])], ["slot", "least", "most"])

        # Each partition is put in order of leaves where it lies: a crowded leaf is spread over all of them.
        self.rows = written(rows.mapInArrow(place, "vec_id long, label long, anchor boolean, embedding array<double>, leaf int")
                            .sortWithinPartitions("leaf", "vec_id"), "negatives-index")
        self.ranges = tree.ranges()
        for slot, least, most in rows.mapInArrow(widen, "slot long, least double, most double") \
                .groupBy("slot").agg(F.min("least"), F.max("most")).collect():  # a few numbers for each split point
            self.ranges.reshape(-1, 2)[slot] = least, most

    def search(self, queries: dict, low: np.ndarray, high: np.ndarray, most: int, same_label: bool) -> DataFrame:
        """``(query, window, score, vec_id, place)``: the ``most`` best rows for each window of each query."""
        first = Best(queries, low, high, most, same_label)
        first.add(*self.sample)
        reached = self.tree.reached(queries["rows"], first.low.min(axis=1), high.max(axis=1), self.ranges)
        shared = self.rows.sparkSession.sparkContext.broadcast((queries, first.low, high, reached))

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            queries, low, high, reached = shared.value
            best = Best(queries, low, high, most, same_label)
            for batch in batches:
                ids, labels, rows = _columns(batch)
                leaf = batch.column("leaf").to_numpy()
                ends = np.append(np.flatnonzero(leaf[1:] != leaf[:-1]) + 1, len(leaf)) if len(leaf) else []
                for start, end in zip(np.append(0, ends[:-1]), ends):
                    which = np.flatnonzero(reached[:, leaf[start]])
                    if len(which):
                        best.add(ids[start:end], labels[start:end], rows[start:end], which)
            yield pa.record_batch([pa.array(c) for c in best.found.T], ["query", "window", "score", "vec_id"])

        order = Window.partitionBy("query", "window").orderBy(F.desc("score"), "vec_id")
        return self.rows.select("vec_id", "label", "embedding", "leaf") \
            .mapInArrow(run, "query long, window long, score long, vec_id long") \
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)


RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def mine(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
         window: tuple[int, int] = (30, 90)) -> DataFrame:
    """Rows of other labels that score close to an anchor's positives: ``RESULT``.

    ``vectors`` has vec_id, label and embedding, a list of whole numbers (see :func:`quantized`);
    other columns may serve ``anchors``, the condition that names the anchors.  A score is the inner
    product with the anchor, exact below 2^53; higher ones come first, then smaller vec_ids.  An
    anchor's positives are its best ``positives`` rows of its label; for each of them its best
    ``negatives`` rows of other labels follow whose scores lie within ``window`` percent of the positive's.

    Rows with a null vec_id, label or embedding, or an empty one, take no part; only
    vectors of the same length are compared.  Rows that share an anchor's vec_id aren't its
    positives or negatives.  Anchors are searched in blocks of bounded size against all rows.
    """
    spark = vectors.sparkSession
    rows = written(vectors.where("vec_id is not null and label is not null and size(embedding) > 0").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.xxhash64(F.col("label").cast("string")).alias("label"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"), F.col("embedding").cast("array<double>").alias("embedding")),
        "negatives-vectors")
    found = []
    sizes = rows.groupBy(F.size("embedding").alias("size")).agg(F.count_if("anchor").alias("n")).where("n > 0").orderBy("size")
    for width, n in sizes.collect():
        index = Index(rows.where(F.size("embedding") == width))
        blocks = -(-n // ANCHORS_AT_ONCE)
        for block in range(blocks):
            own = index.rows.where(F.col("anchor") & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block))
            ids, labels, points = _columns(own.select("vec_id", "label", "embedding").toArrow())
            found.append(_mine_block(index, {"ids": ids, "labels": labels, "rows": points}, positives, negatives, window))
    if not found:
        return spark.createDataFrame([], RESULT)
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def _mine_block(index: Index, queries: dict, positives: int, negatives: int, window: tuple[int, int]) -> DataFrame:
    n = len(queries["ids"])
    near = index.search(queries, np.full((n, 1), -np.inf), np.full((n, 1), np.inf), positives, True)
    near = near.select("query", F.col("place") - 1, "score", "vec_id").toArrow()
    query, place, score, vec_id = (c.to_numpy() for c in near.columns)
    low, high = np.full((n, positives), np.inf), np.full((n, positives), -np.inf)
    low[query, place] = -(-window[0] * score // 100)
    high[query, place] = window[1] * score // 100
    spark = index.rows.sparkSession
    pairs = spark.createDataFrame(pa.table({
        "query": query, "window": place.astype(np.int64), "anchor_id": queries["ids"][query], "positive_id": vec_id,
        "positive_score": score}))
    hard = index.search(queries, low, high, negatives, False)
    return written(hard.join(pairs, ["query", "window"]).select(
        "anchor_id", "positive_id", F.col("place").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score")), "negatives")
