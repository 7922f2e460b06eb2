"""How far the raw data of a day lies from that of the days before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlens.functions import payload as P
from txnlens.operators.ingest import bronze_payload
from txnlens.operators.ranks import running_totals
from txnlens.sources import storage

TEXT_FIELDS = ("location", "merchant", "category")
THRESHOLD = 0.1


def _text(field: str) -> Column:
    """The member's text; null for all others."""
    payload = F.col("payload")
    return F.when(P.member_kind(payload, field) == F.lit("STRING"), P.text_member(payload, field))


def _against_days_before(counts: DataFrame, dates: DataFrame, days: int) -> DataFrame:
    """``today`` and ``earlier``: rows with each value on a date and on the ``days`` dates before.

    Every date's counts are passed on to the dates that they matter for, so no row is read again.
    """
    later = F.explode(F.sequence(F.lit(0), F.lit(days))).alias("ahead")
    passed = counts.select("*", later).withColumn("profile_date", F.date_add("day", F.col("ahead"))) \
        .join(F.broadcast(dates), "profile_date", "left_semi")
    n = F.col("n")
    return passed.groupBy("profile_date", "field", "value").agg(
        F.sum(F.when(F.col("ahead") == 0, n).otherwise(0)).alias("today"),
        F.sum(F.when(F.col("ahead") > 0, n).otherwise(0)).alias("earlier"))


def profile_drift(bronze: DataFrame, days: int = 7, threshold: float = THRESHOLD) -> DataFrame:
    """Distance of each day's locations, merchants, categories and amounts from the ``days`` dates before.

    For texts it is half the sum of the differences between the values' shares, for amounts the
    largest difference between the shares up to any amount.  Null if either side has no values.
    """
    rows = bronze_payload(bronze).select(
        F.to_date("ingestion_timestamp").alias("day"), *[_text(f).alias(f) for f in TEXT_FIELDS],
        P.amount_number(F.col("payload")).alias("amount"))
    none = F.lit(None)
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("text"), none.cast("double").alias("number")) for f in TEXT_FIELDS],
                     F.struct(F.lit("amount").alias("field"), none.cast("string").alias("text"), F.col("amount").alias("number")))
    # Texts and amounts are counted together, so that each message is parsed only once.
    counts = storage.checkpoint(rows.select("day", F.inline(fields)).where("field != 'amount' or number is not null")
                                .groupBy("day", "field", "text", "number").agg(F.count(F.lit(1)).alias("n")))
    is_amount = F.col("field") == F.lit("amount")
    texts, amounts = (counts.where(kind).select("day", "field", F.col(c).alias("value"), "n") for c, kind in (("text", ~is_amount), ("number", is_amount)))
    dates = texts.where(F.col("field") == TEXT_FIELDS[0]).select(F.col("day").alias("profile_date")).distinct()
    key = ["profile_date", "field"]
    totals = [F.sum("today").alias("all_today"), F.sum("earlier").alias("all_earlier")]

    texts = _against_days_before(texts, dates, days)
    shares = F.abs(F.col("today") / F.col("all_today") - F.col("earlier") / F.col("all_earlier"))
    filled = "all_today > 0 and all_earlier > 0"
    text_distance = texts.join(texts.groupBy(*key).agg(*totals).where(filled), key).groupBy(*key).agg((F.sum(shares) / 2).alias("distance"))

    amounts = _against_days_before(amounts, dates, days)
    up_to = running_totals(amounts, "value", ["today", "earlier"], key)
    gap = F.abs((F.col("before_today") + F.col("today")) / F.col("all_today") - (F.col("before_earlier") + F.col("earlier")) / F.col("all_earlier"))
    amount_distance = up_to.join(amounts.groupBy(*key).agg(*totals).where(filled), key).groupBy(*key).agg(F.max(gap).alias("distance"))

    grid = dates.select("profile_date", F.explode(F.array(*[F.lit(f) for f in (*TEXT_FIELDS, "amount")])).alias("field"))
    return grid.join(text_distance.unionByName(amount_distance), key, "left") \
        .withColumn("drifted", F.coalesce(F.col("distance") > threshold, F.lit(False)))
