"""Places in a global order, without bringing all rows of a group into one task.

Values are counted first, then put in order across partitions: each partition adds up its own rows
and starts from the totals of the partitions before it.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnlens.sources import storage

FEATURES = ("amount", "risk_score", "hour_of_day", "day_of_week", "is_fraud")


def running_totals(counts: DataFrame, order: str, sums: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Add ``before_<c>`` for each of ``sums``: its sum over the group's rows with smaller ``order``.

    ``counts`` has one row per group and value of ``order``, neither null.
    """
    by = list(by)
    # Stored, so that both passes see the same partitions.
    parts = storage.checkpoint(counts.repartitionByRange(*by, order).withColumn("_part", F.spark_partition_id()))
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.groupBy(*by, "_part").agg(*[F.sum(c).alias(f"_{c}") for c in sums]) \
        .select(*by, "_part", *[F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}") for c in sums])
    inside = Window.partitionBy(*by, "_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    own = parts.withColumns({f"before_{c}": F.coalesce(F.sum(c).over(inside), F.lit(0)) for c in sums})
    return own.join(starts, [*by, "_part"]).withColumns({f"before_{c}": F.col(f"before_{c}") + F.col(f"_{c}") for c in sums}) \
        .select(*counts.columns, *[f"before_{c}" for c in sums])


def rank_correlations(rows: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Spearman's coefficient of each pair of features over the rows that have both.

    Equal values share the mean of their places.  Null with fewer than two rows or a constant feature.
    """
    pairs = list(combinations(features, 2))
    values = rows.select(*[F.col(f).cast("double").alias(f) for f in features]).groupBy(*features) \
        .agg(F.count(F.lit(1)).alias("n"))
    sides = F.array(*[F.struct(F.lit(k).alias("pair"), F.col(a).alias("x"), F.col(b).alias("y")) for k, (a, b) in enumerate(pairs)])
    joint = storage.checkpoint(values.select("n", F.inline(sides)).where("x is not null and y is not null")
                               .groupBy("pair", "x", "y").agg(F.sum("n").alias("n")))
    each = F.array(F.struct(F.lit("x").alias("side"), F.col("x").alias("value")), F.struct(F.lit("y").alias("side"), F.col("y").alias("value")))
    single = joint.select("pair", "n", F.inline(each)).groupBy("pair", "side", "value").agg(F.sum("n").alias("n"))
    places = running_totals(single, "value", ["n"], ["pair", "side"]) \
        .withColumn("place", F.col("before_n") + (F.col("n") + 1) / 2).select("pair", "side", "value", "place")
    ranked = joint
    for side in ("x", "y"):
        own = places.where(F.col("side") == side).select("pair", F.col("value").alias(side), F.col("place").alias(f"place_{side}"))
        ranked = ranked.join(own, ["pair", side])
    middle = joint.groupBy("pair").agg(((F.sum("n") + 1) / 2).alias("middle"))  # the mean of all places
    x, y, n = F.col("place_x") - F.col("middle"), F.col("place_y") - F.col("middle"), F.col("n")
    sums = ranked.join(F.broadcast(middle), "pair").groupBy("pair").agg(
        F.sum(n * x * y).alias("xy"), F.sum(n * x * x).alias("xx"), F.sum(n * y * y).alias("yy"))
    found = F.when((F.col("xx") > 0) & (F.col("yy") > 0), F.col("xy") / F.sqrt("xx") / F.sqrt("yy"))
    names = rows.sparkSession.createDataFrame([(k, a, b) for k, (a, b) in enumerate(pairs)], "pair int, feature_a string, feature_b string")
    return names.join(sums, "pair", "left").select("feature_a", "feature_b", found.alias("correlation"))


def threshold_curve(labelled: DataFrame) -> DataFrame:
    """What each amount would catch as a threshold, from rows with ``amount`` and the flag ``labelled``."""
    counts = labelled.groupBy(F.col("amount").alias("threshold")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("labelled").alias("fraud"))
    totals = running_totals(counts, "threshold", ["n", "fraud"])
    everything = counts.agg(F.sum("n").alias("all_n"), F.sum("fraud").alias("all_fraud"))
    flagged = F.col("all_n") - F.col("before_n") - F.col("n")
    caught = F.col("all_fraud") - F.col("before_fraud") - F.col("fraud")
    return totals.withColumn("_k", F.lit(1)).join(F.broadcast(everything.withColumn("_k", F.lit(1))), "_k").select(
        "threshold", flagged.alias("flagged"), caught.alias("caught"), (flagged - caught).alias("false_alarms"),
        F.try_divide(caught, flagged).alias("precision"), F.try_divide(caught, F.col("all_fraud")).alias("recall"))
