"""Spending habits that are kept up to date day by day and slowly forget older spending.

What is known of a customer is one row: number of transactions, and weighted mean and squared
deviations of the log amounts, as of the last day that counted.  All of them can be added up, so new days
never need old transactions, and any split into runs gives the same scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HALF_LIFE_DAYS = 7.0
SIGMA = 3.0
SCHEMA = "user_id string, day date, n bigint, weight double, mean double, squares double, low double, high double"

SCORE_SCHEMA = ("source_partition int, source_offset bigint, user_id string, amount decimal(15,2), history_rows bigint, "
                "usual double, spread double, z_score double, is_unusual boolean")


def _log_amount() -> Column:
    return F.log1p(F.col("amount").cast("double"))


def _added_up(half_life: float, upto: Column, w=None) -> dict[str, Column]:
    """Totals of several parts, each weighing half for every ``half_life`` days before ``upto``."""
    age = F.pow(F.lit(2.0), F.date_diff(F.col("day"), F.col("first_day")) / half_life)
    weight, away = F.col("weight") * age, F.col("mean") - F.col("origin")
    sums = {"n": F.sum("n"), "weight": F.sum(weight), "away": F.sum(weight * away),
            "squares": F.sum(age * F.col("squares") + weight * away * away), "low": F.min("low"), "high": F.max("high")}
    if w is not None:
        sums = {name: c.over(w) for name, c in sums.items()}
    mean = sums["away"] / sums["weight"]
    scale = F.pow(F.lit(2.0), F.date_diff(upto, F.col("first_day")) / half_life)
    return {"n": sums["n"], "weight": sums["weight"] / scale, "mean": F.col("origin") + mean,
            "squares": F.greatest(sums["squares"] - mean * sums["away"], F.lit(0.0)) / scale,
            "low": sums["low"], "high": sums["high"]}


def daily_parts(rows: DataFrame, habits: DataFrame) -> DataFrame:
    """Totals per customer and day of ``rows``, after what ``habits`` knows from earlier days."""
    x = rows.select("user_id", F.to_date("timestamp").alias("day"), _log_amount().alias("x"))
    parts = x.groupBy("user_id", "day").agg(
        F.count("x").alias("n"), F.count("x").cast("double").alias("weight"), F.avg("x").alias("mean"),
        (F.var_pop("x") * F.count("x")).alias("squares"), F.min("x").alias("low"), F.max("x").alias("high"))
    own = Window.partitionBy("user_id").orderBy("day")
    return parts.unionByName(habits).withColumns({"origin": F.first("mean").over(own), "first_day": F.first("day").over(own)})


def scores(rows: DataFrame, parts: DataFrame, half_life: float = HALF_LIFE_DAYS, sigma: float = SIGMA) -> DataFrame:
    """Score each row against its customer's days before its own."""
    before = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = {f"past_{name}": c for name, c in _added_up(half_life, F.col("day"), before).items()}
    past = parts.select("user_id", "day", *[c.alias(name) for name, c in known.items()])
    # A customer's rows meet their history day by day, so a busy one is spread over many tasks.
    both = rows.withColumn("day", F.to_date("timestamp")).join(past, ["user_id", "day"])
    spread = F.when(F.col("past_low") == F.col("past_high"), 0.0).otherwise(F.sqrt(F.col("past_squares") / F.col("past_weight")))
    return both.withColumns({"history_rows": F.coalesce("past_n", F.lit(0)), "spread": spread}).withColumn(
        "z_score", F.when(F.col("spread") > 0, (_log_amount() - F.col("past_mean")) / F.col("spread"))).select(
        "source_partition", "source_offset", "user_id", "amount", "history_rows", F.col("past_mean").alias("usual"), "spread",
        "z_score", F.coalesce(F.abs("z_score") > sigma, F.lit(False)).alias("is_unusual"))


def updated(parts: DataFrame, half_life: float = HALF_LIFE_DAYS) -> DataFrame:
    """Each customer's habits with the new days included, as of the last day with transactions."""
    last = parts.withColumn("last_day", F.max("day").over(Window.partitionBy("user_id")))
    added = _added_up(half_life, F.max("last_day"))
    return last.groupBy("user_id", "origin", "first_day", F.col("last_day").alias("_last")).agg(
        *[c.alias(name) for name, c in added.items()]).withColumnRenamed("_last", "day").select(
        "user_id", "day", "n", "weight", "mean", "squares", "low", "high")
