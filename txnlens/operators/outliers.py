"""Per-user spending outliers: z-scores of log amounts within each user's history.

Per-user statistics come from a ``groupBy`` whose partial aggregates combine
map-side, so a user holding a large share of all rows never lands whole in one
task.  The statistics are joined back to the rows: broadcast when the number of
users is under a checked bound; otherwise heavy users (each more than a fixed
share of the rows, so there are few of them) are broadcast and the rest are
joined by a shuffle, in which no key can dominate a partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlens.functions.times import as_of_time, ntz
from txnlens.operators import skew

SIGMA = 3.0
ALERT_THRESHOLD = 5
LOOKBACK_DAYS = 30
MAX_BROADCAST_KEYS = skew.MAX_BROADCAST_KEYS

SCORE_COLUMNS = ("source_partition", "source_offset", "transaction_id", "user_id", "amount", "location",
                 "is_fraud", "z_score")


def recent(silver: DataFrame, as_of=None, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Rows from midnight ``days`` before the date of ``as_of`` on, with no upper bound."""
    start = dt.datetime.combine(as_of_time(as_of).date() - dt.timedelta(days=days), dt.time())
    return silver.filter(F.col("timestamp") >= ntz(start))


def user_zscores(silver: DataFrame, as_of=None, days: int = LOOKBACK_DAYS,
                 max_broadcast_keys: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """z = (ln(1 + amount) - user mean) / user sample stddev; 0 when undefined or not finite."""
    rows = recent(silver, as_of, days).select(
        *[c for c in SCORE_COLUMNS if c != "z_score"], F.log1p(F.col("amount").cast("double")).alias("_x"))
    stats = (rows.filter(F.col("user_id").isNotNull()).groupBy("user_id")
             .agg(F.count(F.lit(1)).alias("_n"), F.avg("_x").alias("_mean"), F.stddev_samp("_x").alias("_sd"),
                  # Merged deviations of equal amounts needn't be exactly zero; the range is.
                  (F.max("_x") > F.min("_x")).alias("_spread")))
    joined = skew.join_key_stats(rows, stats, "user_id", max_broadcast_keys)
    raw = F.try_divide(F.col("_x") - F.col("_mean"), F.col("_sd"))
    finite = raw.isNotNull() & ~F.isnan(raw) & (F.abs(raw) != F.lit(float("inf")))
    ok = (F.col("_n") > 1) & F.col("_spread") & (F.col("_sd") > 0) & finite
    z = F.when(F.coalesce(ok, F.lit(False)), raw).otherwise(F.lit(0.0))
    return joined.select(*[c for c in SCORE_COLUMNS if c != "z_score"], z.alias("z_score"))


def outliers(scored: DataFrame, sigma: float = SIGMA) -> DataFrame:
    """Rows with ``abs(z_score) > sigma`` in either tail."""
    return scored.filter(F.abs(F.col("z_score")) > F.lit(sigma)).withColumn("is_outlier", F.lit(True))


def outlier_rate(scored: DataFrame, sigma: float = SIGMA) -> DataFrame:
    out = F.count_if(F.abs(F.col("z_score")) > F.lit(sigma))
    return scored.agg(F.count(F.lit(1)).alias("total_rows"), out.alias("outlier_rows")).select(
        "total_rows", "outlier_rows",
        F.try_divide(F.col("outlier_rows") * F.lit(100.0), F.col("total_rows")).cast("double").alias("outlier_pct"))


def outliers_by_label(found: DataFrame) -> DataFrame:
    label = F.when(F.col("is_fraud"), F.lit("Fraud")).otherwise(F.lit("Normal"))
    return found.groupBy(label.alias("label")).agg(F.count(F.lit(1)).alias("outlier_count"))


def outlier_hotspots(found: DataFrame, k: int = 10) -> DataFrame:
    return (found.filter(F.col("location").isNotNull()).groupBy("location")
            .agg(F.count(F.lit(1)).alias("outlier_count"))
            .orderBy(F.col("outlier_count").desc(), F.col("location").asc()).limit(k))


def priority_outliers(found: DataFrame, k: int = 5) -> DataFrame:
    return (found.orderBy(F.col("amount").desc(), F.col("transaction_id").asc_nulls_last(),
                          "source_partition", "source_offset")
            .limit(k)
            .select("source_partition", "source_offset", "transaction_id", "user_id", "amount", "z_score"))


def outlier_alert(found: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    return found.agg(F.count(F.lit(1)).alias("outlier_count")).select(
        "outlier_count", (F.col("outlier_count") > F.lit(threshold)).alias("alert"))


def outlier_log_rows(found: DataFrame, as_of=None) -> DataFrame:
    """Log rows for this run: z to four places, unreviewed, no notes."""
    return found.select(
        "transaction_id", "user_id", "amount",
        F.round(F.col("z_score").cast("decimal(38,18)"), 4).cast("decimal(10,4)").alias("z_score"),
        ntz(as_of_time(as_of)).alias("detection_timestamp"),
        F.lit(False).alias("is_reviewed"),
        F.lit(None).cast("string").alias("notes"),
    )
