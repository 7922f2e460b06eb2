"""Gold marts: daily, hourly and per-location fraud aggregates, and keyed upserts.

All three share ``total_transactions``, ``fraud_transactions``, ``total_amount``
and ``fraud_rate`` = round(100 * fraud / total, 2).  Aggregations combine
map-side before the shuffle; modal values are found from per-(key, value)
counts rather than by buffering values per group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlens.functions import rules as R
from txnlens.functions.times import as_of_time, ntz
from txnlens.operators.skew import MAX_BROADCAST_KEYS
from txnlens.sources import storage

# Type of summed amounts; pass WIDE_MONEY where sums may pass ten trillion.
MONEY = "decimal(15,2)"
WIDE_MONEY = "decimal(25,2)"

DAILY_COLUMNS = (
    "summary_date", "total_transactions", "fraud_transactions", "fraud_rate", "total_amount",
    "fraud_amount", "avg_risk_score", "top_fraud_location", "top_fraud_hour", "unique_users_affected",
)
HOURLY_COLUMNS = (
    "hour_start", "hour_end", "total_transactions", "fraud_transactions", "fraud_rate", "total_amount",
)
LOCATION_COLUMNS = (
    "location", "total_transactions", "fraud_transactions", "fraud_rate", "total_amount", "risk_level",
)


def shared_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(F.col("is_fraud")).alias("fraud_transactions"),
        F.sum("amount").alias("total_amount"),
    ]


def with_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("fraud_rate", R.rounded_rate(F.col("fraud_transactions"), F.col("total_transactions")))


def since(silver: DataFrame, cutoff: Column) -> DataFrame:
    """Rows at or after ``cutoff`` with no upper bound (a pushed-down literal range)."""
    return silver.filter(F.col("timestamp") >= cutoff)


def modal_value(rows: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Most frequent non-null ``value`` per ``keys``; ties go to the smallest value.

    Counts per (keys, value) are combined map-side, then the winner per key is a
    ``min_by`` over (-count, value), also combined map-side.
    """
    counts = rows.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(*keys).agg(
        F.min_by(F.col(value), F.struct((-F.col("_n")).alias("n"), F.col(value).alias("v"))).alias(out))


def _half_up(total: Column, count: Column) -> Column:
    """``total / count`` rounded half up to two places; null for no count.

    ``total`` has two places and isn't negative.  Whole hundredths are divided, so that the mean
    rounds only once.
    """
    doubled = (total * 200).cast("bigint") + count
    whole = (doubled - doubled % (2 * count)) / (2 * count)
    return F.when(count > 0, (whole / 100).cast("decimal(5,2)"))


def daily_summaries(silver: DataFrame, dates: Column | None = None, money: str = MONEY) -> DataFrame:
    """One summary row per event date among ``silver`` rows (rows without a timestamp are left out)."""
    rows = silver.filter(F.col("timestamp").isNotNull()).withColumn("summary_date", F.to_date("timestamp"))
    if dates is not None:
        rows = rows.filter(dates)
    base = rows.groupBy("summary_date").agg(
        *shared_measures(),
        F.sum(F.when(F.col("is_fraud"), F.col("amount"))).alias("fraud_amount"),
        F.sum("risk_score").alias("risk_sum"), F.count("risk_score").alias("risk_count"),
        F.count_distinct("user_id").alias("unique_users_affected"),
    )
    loc = modal_value(rows, ["summary_date"], "location", "top_fraud_location")
    hour = modal_value(rows, ["summary_date"], "hour_of_day", "top_fraud_hour")
    out = (base.join(loc, "summary_date", "left").join(hour, "summary_date", "left")
           .withColumn("fraud_amount", F.coalesce(F.col("fraud_amount"), F.lit(0)).cast(money))
           .withColumn("avg_risk_score", _half_up(F.col("risk_sum"), F.col("risk_count")))
           .withColumn("total_amount", F.col("total_amount").cast(money))
           .withColumn("top_fraud_hour", F.col("top_fraud_hour").cast("int")))
    return with_rate(out).select(*DAILY_COLUMNS)


def daily_summary(silver: DataFrame, as_of=None, money: str = MONEY) -> DataFrame:
    """The summary for the date of ``as_of`` (no row when that date has no rows).

    The date becomes a literal range on ``timestamp`` so it reaches the scan.
    """
    day = as_of_time(as_of).date()
    return backfill_daily_summary(silver, day, day, money)


def backfill_daily_summary(silver: DataFrame, from_date="2024-01-01", to_date="2024-01-30",
                           money: str = MONEY) -> DataFrame:
    """Daily summaries for every date in ``[from_date, to_date]`` that has rows."""
    start = as_of_time(from_date).replace(hour=0, minute=0, second=0, microsecond=0)
    end = as_of_time(to_date).replace(hour=0, minute=0, second=0, microsecond=0) + dt.timedelta(days=1)
    rows = silver.filter((F.col("timestamp") >= ntz(start)) & (F.col("timestamp") < ntz(end)))
    return daily_summaries(rows, money=money)


def hour_floor(ts: Column) -> Column:
    """Start of the clock hour of a naive timestamp (stays ``timestamp_ntz``)."""
    return F.window(ts, "1 hour").start


def hourly_trends(silver: DataFrame, as_of=None, hours: int = 24, align: bool = False,
                  money: str = MONEY) -> DataFrame:
    """Shared measures per clock hour over rows at or after ``as_of - hours``.

    With ``align`` the cutoff is floored to the hour, so every hour present is complete.
    """
    cutoff = as_of_time(as_of) - dt.timedelta(hours=hours)
    if align:
        cutoff = cutoff.replace(minute=0, second=0, microsecond=0)
    rows = since(silver, ntz(cutoff)).withColumn("hour_start", hour_floor(F.col("timestamp")))
    out = rows.groupBy("hour_start").agg(*shared_measures())
    out = (with_rate(out)
           .withColumn("hour_end", F.col("hour_start") + F.expr("INTERVAL 1 HOUR"))
           .withColumn("total_amount", F.col("total_amount").cast(money)))
    return out.select(*HOURLY_COLUMNS)


def location_risk(silver: DataFrame, as_of=None, days: int = 7, money: str = MONEY) -> DataFrame:
    """Shared measures per location over rows at or after ``as_of - days``, with a risk level."""
    cutoff = as_of_time(as_of) - dt.timedelta(days=days)
    out = since(silver, ntz(cutoff)).groupBy("location").agg(*shared_measures())
    out = (with_rate(out)
           .withColumn("total_amount", F.col("total_amount").cast(money))
           .withColumn("risk_level", R.rate_level(F.col("fraud_transactions"), F.col("total_transactions"))))
    return out.select(*LOCATION_COLUMNS)


def upsert(target: DataFrame, updates: DataFrame, keys: list[str], null_safe: bool = False) -> DataFrame:
    """Keyed merge: target rows without a matching update, plus every update row.

    Never deletes.  With ``null_safe`` a null key matches a null key.  The result
    depends only on the inputs, so applying the same updates twice is harmless.
    """
    updates = updates.select(*target.columns)
    if null_safe:
        cond = None
        for k in keys:
            c = target[k].eqNullSafe(updates[k])
            cond = c if cond is None else cond & c
        kept = target.join(updates, cond, "left_anti")
    else:
        kept = target.join(updates, keys, "left_anti")
    return kept.unionByName(updates)


def stamp(df: DataFrame, column: str, as_of=None) -> DataFrame:
    return df.withColumn(column, ntz(as_of_time(as_of)))


def _small(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= MAX_BROADCAST_KEYS else table


def compliance_view(silver: DataFrame, daily: DataFrame, locations: DataFrame) -> DataFrame:
    """Enriched rows with their day's fraud rate and their location's risk level; no personal data.

    A location saved several times counts with its latest row.  Both gold tables are computed
    first and counted: up to ``MAX_BROADCAST_KEYS`` rows are broadcast, so the enriched table isn't
    shuffled; more are joined by a shuffle.
    """
    order = [F.col(c) for c in ("last_updated", "risk_level") if c in locations.columns]
    locations = locations.groupBy("location").agg(F.max_by("risk_level", F.struct(*order)).alias("risk_level"))
    d = daily.select(F.col("summary_date").alias("_d"), F.col("fraud_rate").alias("daily_fraud_rate"))
    loc = locations.filter(F.col("location").isNotNull()).select(
        F.col("location").alias("_l"), F.col("risk_level").alias("location_risk_trend"))
    d, loc = (_small(storage.checkpoint(x)) for x in (d, loc))
    out = (silver.join(d, F.to_date(silver["timestamp"]) == d["_d"], "left")
           .join(loc, silver["location"] == loc["_l"], "left"))
    return out.select(
        "source_partition", "source_offset", "transaction_id", "amount", "location", "timestamp",
        "is_fraud", "risk_score", "location_risk_level", "hour_of_day", "day_of_week",
        "daily_fraud_rate", "location_risk_trend")


def fraud_spikes(silver: DataFrame, as_of=None, days: int = 7, deviations: float = 3.0) -> DataFrame:
    """Hours whose fraud rate lies far above that of the hours with traffic in the days before.

    The window runs over one row per hour, not over transactions, so it stays small.
    """
    hours = (silver.where(F.col("timestamp") <= ntz(as_of_time(as_of)))
             .groupBy(hour_floor(F.col("timestamp")).alias("hour_start"))
             .agg(F.count(F.lit(1)).alias("total_transactions"), F.count_if("is_fraud").alias("fraud_transactions"))
             .withColumn("fraud_rate", 100.0 * F.col("fraud_transactions") / F.col("total_transactions"))
             .withColumn("_hour", F.timestamp_diff("HOUR", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("hour_start"))))
    before = Window.orderBy("_hour").rangeBetween(-24 * days, -1)
    rate = F.col("fraud_rate")
    varies = F.max(rate).over(before) > F.min(rate).over(before)
    baseline = hours.withColumns({
        "baseline_rate": F.avg(rate).over(before),
        "baseline_stddev": F.when(F.count(rate).over(before) > 1, F.when(varies, F.stddev_samp(rate).over(before)).otherwise(0.0)),
        "_varies": varies})
    spike = F.col("_varies") & (rate > F.col("baseline_rate") + deviations * F.col("baseline_stddev"))
    return baseline.withColumn("is_spike", F.coalesce(spike, F.lit(False))).drop("_hour", "_varies")
