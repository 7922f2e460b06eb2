"""Mix sources to target weights by balanced sampling with the cube method.

Each source gets a target share of the words.  The documents of a source are taken a whole
number of times plus, with a fractional probability, once more.  The cube method settles those
fractions: a step moves the probabilities of three documents along the direction that changes
neither their expected number nor their expected words, until one of them reaches 0 or 1.
At most two documents stay open in each block; those of all blocks go through the same steps,
and the last two of a source are rounded to the nearest word total.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlens.llm.text import slices, word_counts, written

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_REPEAT = 2
BLOCK_ROWS = 50_000
SEED = 42


def sizes(docs: DataFrame) -> DataFrame:
    """``(doc_id, source, size)``: the number of words of each document; a null text has none."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch([batch.column("doc_id"), batch.column("source"),
                                   pa.array(word_counts(batch.column("text")), pa.int64())],
                                  ["doc_id", "source", "size"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                       F.col("text").cast("string").alias("text")).mapInArrow(run, "doc_id long, source string, size long")


def targets(totals: dict[str | None, int], weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
            max_repeat: float = MAX_REPEAT) -> dict[str | None, float]:
    """Words to take of each source.

    Sources in code point order, null last, get ``weights`` in turn and share ``total_share`` of
    all words by weight.  A target stops at ``max_repeat`` times its source's words; what is
    above goes to the other sources by weight until no target is above.
    """
    order = sorted(totals, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    limit = {s: max_repeat * totals[s] for s in order}
    left, open_, out = total_share * sum(totals.values()), order, {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if weight[s] * unit >= limit[s]]
        if not full:
            return out | {s: weight[s] * unit for s in open_}
        out |= {s: float(limit[s]) for s in full}
        left -= sum(limit[s] for s in full)
        open_ = [s for s in open_ if s not in out]
    return out


def flight(p: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Settle inclusion probabilities to 0 or 1, all but two at most, keeping both expected totals."""
    p = p.tolist()
    size = size.tolist()
    active: list[int] = []
    draws = iter(rng.random(len(p) + 1).tolist())
    for k in range(len(p)):
        if not 0 < p[k] < 1:
            continue
        active.append(k)
        if len(active) < 3:
            continue
        a, b, c = active
        step = (size[c] - size[b], size[a] - size[c], size[b] - size[a])
        if step == (0, 0, 0):
            step = (1, -1, 0)
        up = min((1 - p[i]) / u if u > 0 else p[i] / -u for i, u in zip(active, step) if u)
        down = min(p[i] / u if u > 0 else (1 - p[i]) / -u for i, u in zip(active, step) if u)
        move = up if next(draws) * (up + down) < down else -down
        for i, u in zip(active, step):
            p[i] += move * u
            if p[i] < 1e-9 or p[i] > 1 - 1e-9:
                p[i] = float(round(p[i]))
        active = [i for i in active if 0 < p[i] < 1]
    return np.array(p)


def landing(p: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Round the last open probabilities so that the words come closest to their expectation."""
    left = np.flatnonzero((p > 0) & (p < 1))
    if len(left):
        choices = np.array(np.meshgrid(*[[0, 1]] * len(left))).reshape(len(left), -1).T
        gap = np.abs((choices - p[left]) @ size[left])
        p = p.copy()
        p[left] = choices[np.argmin(gap)]
    return p


def mix(sized: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
        max_repeat: float = MAX_REPEAT, block_rows: int = BLOCK_ROWS, seed: int = SEED) -> DataFrame:
    """How often to take each document of ``sized`` (doc_id, source, size).

    Returns ``(doc_id, source, source_size, target, copies)``, one row per distinct pair of
    doc_id and source; rows that agree in both are taken together.  Null ids and sources are
    values like any other.  The same input gives the same choice, however it is partitioned.
    """
    spark = sized.sparkSession
    units = written(sized.groupBy("doc_id", "source").agg(F.sum("size").alias("size")), "mix-units")
    per_source = {r["source"]: (r["size"], r["n"]) for r in
                  units.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    goal = targets({s: size for s, (size, _) in per_source.items()}, weights, total_share, max_repeat)
    plan = []
    for s, (size, n) in per_source.items():
        rate = goal[s] / size if size else 0.0
        whole = int(rate + 1e-9)
        plan.append((s, size, goal[s], whole, max(0.0, rate - whole), -(-n // block_rows)))
    plan = spark.createDataFrame(plan, "source string, source_size long, target double, whole int, p double, blocks int")
    schema = "doc_id long, source string, size long, p double, blocks int"

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["order", "doc_id"]).reset_index(drop=True)
        size = rows["size"].to_numpy(np.int64)
        p = flight(rows["p"].to_numpy(float), size, np.random.default_rng([seed, len(rows), int(size.sum())]))
        if rows["blocks"].iloc[0] == 1:
            p = landing(p, size)
        return rows.assign(p=p)[["doc_id", "source", "size", "p", "blocks"]]

    todo = units.join(plan.select(F.col("source").alias("s"), "p", "blocks"), F.col("source").eqNullSafe(F.col("s"))) \
        .drop("s")
    settled = None
    while True:
        order = F.xxhash64("doc_id", F.lit(seed))
        done = written(todo.withColumn("order", order).groupBy("source", F.pmod("order", F.col("blocks")).alias("block"))
                       .applyInPandas(settle, schema), "mix-flight")
        finished = done.where("p = 0 or p = 1")
        settled = finished if settled is None else settled.union(finished)
        open_ = done.where("p > 0 and p < 1")
        counts = open_.groupBy("source").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks")) \
            .withColumnRenamed("source", "s")
        if open_.isEmpty():
            break
        todo = open_.drop("blocks").join(counts, F.col("source").eqNullSafe(F.col("s"))).drop("s")
    return settled.select("doc_id", "source", "p").join(
        plan.select(F.col("source").alias("s"), "source_size", "target", "whole"), F.col("source").eqNullSafe(F.col("s"))) \
        .select("doc_id", "source", "source_size", "target", (F.col("whole") + F.col("p").cast("int")).alias("copies"))


def attach(rows: DataFrame, mixed: DataFrame) -> DataFrame:
    """Join the result of ``mix`` to rows with the same doc_id and source, nulls included."""
    right = mixed.withColumnsRenamed({"doc_id": "_id", "source": "_source"})
    return rows.join(right, F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source"))) \
        .drop("_id", "_source")
