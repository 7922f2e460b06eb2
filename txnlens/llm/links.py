"""From links between records to groups: local forests in tasks, connected components on Spark."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlens.llm.text import written

SMALL_GROUP = 32


def merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give all members of the classes of ``a[i]`` and ``b[i]`` one label, their smallest."""
    while True:
        la, lb = label[a], label[b]
        differ = la != lb
        if not differ.any():
            return
        a, b, la, lb = a[differ], b[differ], la[differ], lb[differ]
        np.minimum.at(label, np.maximum(la, lb), np.minimum(la, lb))
        while not np.array_equal(above := label[label], label):
            label[:] = above


def forest(starts: np.ndarray, n: int, close: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Label the connected members of each group of rows with their first row.

    Groups are the row ranges that begin at ``starts``.  ``close(i, j)`` tells for pairs of row
    numbers which ones are linked.  Every pair of a group is compared, save those already known
    to be connected, so a group of near-identical rows costs about one comparison per row.
    """
    label = np.arange(n)
    ends = np.append(starts[1:], n)
    sizes = ends - starts
    small = (sizes > 1) & (sizes <= SMALL_GROUP)
    row = np.concatenate([np.arange(s, e) for s, e in zip(starts[small], ends[small])] or [np.empty(0, np.int64)])
    end = np.repeat(ends[small], sizes[small])
    for lag in range(1, SMALL_GROUP):
        keep = row + lag < end
        row, end = row[keep], end[keep]
        if not len(row):
            break
        apart = row[label[row] != label[row + lag]]
        hit = apart[close(apart, apart + lag)] if len(apart) else apart
        if len(hit):
            merge_labels(label, hit, hit + lag)
    for s, e in zip(starts[sizes > SMALL_GROUP], ends[sizes > SMALL_GROUP]):
        own = label[s:e]
        for i in range(s, e - 1):
            later = np.flatnonzero(own[i - s + 1:] != own[i - s]) + i + 1
            if len(later) and len(hit := later[close(np.full(len(later), i), later)]):
                together = np.unique(np.append(own[hit - s], own[i - s]))
                own[np.isin(own, together)] = together[0]
    return label


def sorted_groups(batches: Iterable[pa.RecordBatch], key: str, limit: int) -> Iterator[tuple[pa.Table, bool]]:
    """Regroup batches sorted by ``key`` so that no group is cut: ``(rows, oversized)``.

    A group of more than ``limit`` rows is handed on in parts marked oversized, so that memory
    stays bounded; the caller has another way for those.
    """
    held, over = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held, rows])
        keys = rows[key].to_numpy()
        if over is not None:
            cut = int(np.searchsorted(keys, over, "right"))
            if cut:
                yield rows.slice(0, cut), True
            rows, keys = rows.slice(cut), keys[cut:]
            held = None
            if not len(keys):
                continue
            over = None
        cut = int(np.searchsorted(keys, keys[-1], "left"))
        if cut:
            yield from _split_oversized(rows.slice(0, cut), keys[:cut], limit)
        held = rows.slice(cut)
        if held.num_rows > limit:
            yield held, True
            held, over = None, keys[-1]
    if held is not None:
        yield held, held.num_rows > limit


def _split_oversized(rows: pa.Table, keys: np.ndarray, limit: int) -> Iterator[tuple[pa.Table, bool]]:
    starts = group_starts(keys)
    large = np.diff(np.append(starts, len(keys))) > limit
    if not large.any():
        yield rows, False
        return
    of_large = np.repeat(large, np.diff(np.append(starts, len(keys))))
    yield rows.filter(pa.array(~of_large)), False
    yield rows.filter(pa.array(of_large)), True


def group_starts(keys: np.ndarray) -> np.ndarray:
    """Row numbers at which a sorted key changes."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1]) if len(keys) else np.empty(0, np.int64)


def components(links: DataFrame, name: str) -> DataFrame:
    """Connected components of ``links`` (a, b): every linked node with its component's smallest.

    Alternates two rewirings until nothing changes: each node passes its smallest neighbour to
    its larger neighbours, then to its smaller ones.  The number of links never grows, and each
    pass is written to the shared work folder.  Returns ``(node, root)``.
    """
    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                    .distinct(), name)
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select("v", "v")).distinct()
        before = state
        both = edges.select(F.col("u").alias("x"), F.col("v").alias("y")).union(edges.select("v", "u"))
        smallest = both.groupBy("x").agg(F.min("y").alias("m")).select("x", F.least("x", "m").alias("m"))
        spread = (both.where("y > x").join(smallest, "x").where("y <> m")
                  .select(F.col("y").alias("u"), F.col("m").alias("v")).distinct())
        spread = written(spread, name)
        lowest = spread.groupBy("u").agg(F.min("v").alias("m"))
        edges = written(spread.join(lowest, "u").select(F.when(F.col("v") == F.col("m"), F.col("u"))
                                                        .otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
                        .union(lowest.select("u", "m")).distinct(), name)
