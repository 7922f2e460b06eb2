"""Distribution statistics that stay distributed at any input size.

* :func:`exact_quantiles` gives interpolated (continuous) quantiles without
  buffering a group's values in one task: values are counted per distinct value
  (hot values collapse map-side), range-partitioned, ranked with per-partition
  running sums plus partition offsets, and only the few rows holding the target
  ranks reach the driver.
* :func:`histogram` and :func:`box_stats` need only a handful of scalars from a
  first aggregate (min/max, quartiles) and then one more aggregate pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnlens.sources import storage


def _group_key(row, by: Sequence[str]) -> tuple:
    return tuple(row[b] for b in by)


# Up to this many distinct values per group, quantiles come from one in-memory aggregate.
MAX_DISTINCT_IN_MEMORY = 100_000


def exact_quantiles(df: DataFrame, value: str, qs: Sequence[float], by: Sequence[str] = (),
                    max_distinct_in_memory: int = MAX_DISTINCT_IN_MEMORY) -> dict:
    """``{group tuple: [quantile values]}`` by linear interpolation between order statistics.

    Values are first counted per distinct value.  When no group has more than
    ``max_distinct_in_memory`` distinct values (checked), Spark's ``percentile``
    with those counts as frequencies gives the answer in one aggregate, whose
    buffer is bounded by that check.  Otherwise the ranks are found by range
    partitioning (see the module docstring).  Groups without values are absent.
    The result is a small driver-side mapping: one float per (group, quantile).
    """
    by = list(by)
    vals = df.select(*by, F.col(value).cast("double").alias("_x")).filter(F.col("_x").isNotNull())
    counts = storage.checkpoint(vals.groupBy(*by, "_x").agg(F.count(F.lit(1)).alias("_c")))
    widest = counts.groupBy(*by).agg(F.count(F.lit(1)).alias("_d")).agg(F.max("_d")).first()[0]
    if not widest:  # no values at all
        return {}
    if widest <= max_distinct_in_memory:
        rows = counts.groupBy(*by).agg(F.percentile(F.col("_x"), list(qs), F.col("_c")).alias("_q")).collect()
        return {_group_key(r, by): [float(v) for v in r["_q"]] for r in rows}
    return _ranked_quantiles(counts, qs, by)


def _ranked_quantiles(counts: DataFrame, qs: Sequence[float], by: list) -> dict:
    """Quantiles from per-value counts of any size, via range partitioning and running sums."""
    ranged = (counts.repartitionByRange(*[F.col(b) for b in by], F.col("_x"))
              .withColumn("_pid", F.spark_partition_id()))
    # Pin the range partitioning so partition ids stay valid for both passes below.
    ranged = storage.checkpoint(ranged)
    totals = ranged.groupBy("_pid", *by).agg(F.sum("_c").alias("_t")).collect()
    # Offsets of each (partition, group) within its group, in partition order.
    offsets: dict[tuple, int] = {}
    sizes: dict[tuple, int] = {}
    for row in sorted(totals, key=lambda r: r["_pid"]):
        g = _group_key(row, by)
        offsets[(row["_pid"],) + g] = sizes.get(g, 0)
        sizes[g] = sizes.get(g, 0) + int(row["_t"])
    if not sizes:
        return {}
    targets: dict[tuple, list[tuple[int, int, float]]] = {}
    wanted: set[tuple] = set()
    for g, n in sizes.items():
        lst = []
        for q in qs:
            h = q * (n - 1)
            lo, hi = int(math.floor(h)), int(math.ceil(h))
            lst.append((lo, hi, h - lo))
            wanted.add(g + (lo,))
            wanted.add(g + (hi,))
        targets[g] = lst
    spark = counts.sparkSession
    group_fields = "".join(f", {b} {ranged.schema[b].dataType.simpleString()}" for b in by)
    off_df = spark.createDataFrame([k + (v,) for k, v in offsets.items()], f"_pid int{group_fields}, _off long")
    w = Window.partitionBy("_pid", *by).orderBy("_x").rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_end", F.sum("_c").over(w))
    off_df = off_df.withColumnsRenamed({c: f"_off_{c}" for c in ["_pid", *by]})
    same = [local[c].eqNullSafe(F.col(f"_off_{c}")) for c in ["_pid", *by]]  # a group may be null
    joined = local.join(F.broadcast(off_df), same, "inner").drop(*[f"_off_{c}" for c in ["_pid", *by]])
    joined = joined.withColumn("_end", F.col("_end") + F.col("_off")).withColumn("_start", F.col("_end") - F.col("_c"))
    # Keep only rows whose rank range holds one of the target ranks.
    pick = None
    for key in wanted:
        g, r = key[:-1], key[-1]
        c = (F.col("_start") <= F.lit(r)) & (F.lit(r) < F.col("_end"))
        for b, gv in zip(by, g):
            c = c & (F.col(b).isNull() if gv is None else (F.col(b) == F.lit(gv)))
        pick = c if pick is None else pick | c
    hits = joined.filter(pick).select(*by, "_x", "_start", "_end").collect()
    at: dict[tuple, list] = {}
    for row in hits:
        at.setdefault(_group_key(row, by), []).append((int(row["_start"]), int(row["_end"]), float(row["_x"])))

    def value_at(g, r):
        for s, e, x in at[g]:
            if s <= r < e:
                return x
        raise ValueError(f"rank {r} not found for group {g}")

    out = {}
    for g, lst in targets.items():
        res = []
        for lo, hi, frac in lst:
            a, b = value_at(g, lo), value_at(g, hi)
            res.append(a + frac * (b - a) if frac else a)
        out[g] = res
    return out


def approx_quantiles(df: DataFrame, value: str, qs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """One row of approximate quantiles in bounded memory (rank error about n / accuracy)."""
    x = F.col(value).cast("double")
    arr = F.percentile_approx(x, list(qs), accuracy)
    return df.agg(arr.alias("_q"))


def histogram(df: DataFrame, value: str, bins: int) -> DataFrame:
    """Equal-width bins from min to max; the maximum goes to the last bin.

    Rows ``(bin, bin_start, bin_end, row_count)`` for non-empty bins.  When all
    values are equal every row lands in bin 1 with ``bin_start = bin_end``.
    The values are written once, so the plan of ``df`` runs a single time for both passes.
    """
    x = F.col(value).cast("double")
    vals = storage.stored(df.select(x.alias("_v")).filter(F.col("_v").isNotNull()), "histogram")
    lo_hi = vals.agg(F.min("_v").alias("lo"), F.max("_v").alias("hi")).first()
    spark = df.sparkSession
    schema = "bin int, bin_start double, bin_end double, row_count bigint"
    if lo_hi is None or lo_hi["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi = float(lo_hi["lo"]), float(lo_hi["hi"])
    if lo == hi:
        return (vals.agg(F.count(F.lit(1)).alias("row_count"))
                .select(F.lit(1).alias("bin"), F.lit(lo).alias("bin_start"), F.lit(lo).alias("bin_end"),
                        F.col("row_count").cast("bigint")))
    width = (hi - lo) / bins
    b = F.least(F.floor((F.col("_v") - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)).cast("int")
    counted = vals.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("row_count"))
    start = F.lit(lo) + (F.col("bin") - 1) * F.lit(width)
    return counted.select("bin", start.alias("bin_start"), (start + F.lit(width)).alias("bin_end"),
                          F.col("row_count").cast("bigint"))


def box_stats(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Quartiles, whiskers (last values within 1.5 IQR) and the count beyond them, per group.

    The input is written once to the checkpoint folder, so its plan runs a single
    time for both passes (quartiles, then whiskers).
    """
    by = list(by)
    spark = df.sparkSession
    df = storage.checkpoint(df.select(*by, value))
    quart = exact_quantiles(df, value, [0.25, 0.5, 0.75], by)
    fields = ", ".join(f"{b} {df.schema[b].dataType.simpleString()}" for b in by)
    bounds_schema = (fields + ", " if fields else "") + "q1 double, median double, q3 double, lo double, hi double"
    rows = []
    for g, (q1, med, q3) in quart.items():
        iqr = q3 - q1
        rows.append(tuple(g) + (q1, med, q3, q1 - 1.5 * iqr, q3 + 1.5 * iqr))
    out_schema = (fields + ", " if fields else "") + (
        "q1 double, median double, q3 double, lower_whisker double, upper_whisker double, beyond bigint")
    if not rows:
        return spark.createDataFrame([], out_schema)
    bounds = F.broadcast(spark.createDataFrame(rows, bounds_schema))
    x = F.col(value).cast("double")
    vals = df.select(*by, x.alias("_v")).filter(F.col("_v").isNotNull())
    if by:
        cond = None
        for b in by:
            c = vals[b].eqNullSafe(bounds[b])
            cond = c if cond is None else cond & c
        joined = vals.join(bounds, cond, "inner").select(*[vals[b] for b in by], "_v", "q1", "median", "q3", "lo", "hi")
    else:
        joined = vals.select("_v", *[F.lit(v).alias(n) for n, v in zip(["q1", "median", "q3", "lo", "hi"], rows[0])])
    agg = joined.groupBy(*by, "q1", "median", "q3").agg(
        F.min(F.when(F.col("_v") >= F.col("lo"), F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(F.col("_v") <= F.col("hi"), F.col("_v"))).alias("upper_whisker"),
        F.count_if((F.col("_v") < F.col("lo")) | (F.col("_v") > F.col("hi"))).alias("beyond"),
    )
    return agg.select(*by, "q1", "median", "q3", "lower_whisker", "upper_whisker", F.col("beyond").cast("bigint"))
