"""Reconciliation of repeated data: resent messages, batches landed twice, stale gold rows.

Copies are found by grouping on a SHA-256 digest of the exact bytes together
with the bytes' length; the per-copy-group aggregates combine map-side, so a
payload resent very many times reduces to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlens.operators import marts, skew

RESEND_COLUMNS = ("first_received_date", "payloads", "resent_payloads", "extra_copies")
DUPLICATE_BATCH_COLUMNS = ("batch_id", "flushed_at", "original_batch_id", "original_flushed_at", "copies")
DRIFT_COLUMNS = (
    "summary_date", "saved_total_transactions", "recomputed_total_transactions", "transaction_diff",
    "saved_fraud_transactions", "recomputed_fraud_transactions", "saved_fraud_rate", "recomputed_fraud_rate",
    "saved_total_amount", "recomputed_total_amount", "amount_diff",
)


def content_key(col) -> list:
    """Grouping columns that identify exact content: a SHA-256 digest and the length."""
    c = F.col(col) if isinstance(col, str) else col
    return [F.sha2(c.cast("binary"), 256).alias("_digest"), F.octet_length(c).alias("_len")]


def resend_report(messages: DataFrame) -> DataFrame:
    """Per date of first receipt: distinct payloads, payloads sent more than once, and extra copies.

    A message is a copy when its bytes equal those of another message; the
    copy received first (ties by partition and offset) is the original.
    """
    rows = messages.filter(F.col("msg_value").isNotNull()).select(
        *content_key("msg_value"), F.struct("received_at", "topic_partition", "msg_offset").alias("_first"))
    per_payload = rows.groupBy("_digest", "_len").agg(
        F.count(F.lit(1)).alias("_copies"), F.min("_first").alias("_first"))
    return (per_payload.groupBy(F.to_date(F.col("_first.received_at")).alias("first_received_date"))
            .agg(F.count(F.lit(1)).alias("payloads"),
                 F.count_if(F.col("_copies") > 1).alias("resent_payloads"),
                 F.sum(F.col("_copies") - 1).alias("extra_copies"))
            .select(*RESEND_COLUMNS))


def duplicate_batches(batches: DataFrame, max_broadcast_keys: int = skew.MAX_BROADCAST_KEYS) -> DataFrame:
    """Each batch whose body equals an earlier-landed batch's body, with that original batch.

    The original of a body is its first landing (by ``flushed_at``, then
    ``batch_id``); every later landing is listed, one row each.
    """
    keyed = batches.select("batch_id", "flushed_at", *content_key("body")).withColumn(
        "_key", F.concat_ws(":", F.col("_digest"), F.col("_len").cast("string")))
    firsts = keyed.groupBy("_key").agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.struct("flushed_at", "batch_id")).alias("_orig"))
    repeated = firsts.filter(F.col("_n") > 1)
    joined = skew.join_key_stats(keyed.select("batch_id", "flushed_at", "_key"), repeated, "_key",
                                 max_broadcast_keys)
    later = joined.filter(F.col("_orig").isNotNull() & (F.col("batch_id") != F.col("_orig.batch_id")))
    return later.select("batch_id", "flushed_at", F.col("_orig.batch_id").alias("original_batch_id"),
                        F.col("_orig.flushed_at").alias("original_flushed_at"),
                        F.col("_n").cast("bigint").alias("copies"))


def gold_drift(saved_daily: DataFrame, silver: DataFrame) -> DataFrame:
    """Saved daily summary rows next to the same dates recomputed from silver, with differences.

    Only dates present in both appear.  Both sides hold one row per date.
    """
    dates = saved_daily.agg(F.min("summary_date").alias("lo"), F.max("summary_date").alias("hi")).first()
    if dates is None or dates["lo"] is None:
        recomputed = marts.daily_summaries(silver.limit(0))
    else:
        recomputed = marts.backfill_daily_summary(silver, dates["lo"], dates["hi"])
    s = saved_daily.select("summary_date", "total_transactions", "fraud_transactions", "fraud_rate", "total_amount")
    r = recomputed.select(
        "summary_date", F.col("total_transactions").alias("r_total"), F.col("fraud_transactions").alias("r_fraud"),
        F.col("fraud_rate").alias("r_rate"), F.col("total_amount").alias("r_amount"))
    j = s.join(r, "summary_date", "inner")
    return j.select(
        "summary_date",
        F.col("total_transactions").alias("saved_total_transactions"),
        F.col("r_total").alias("recomputed_total_transactions"),
        (F.col("r_total") - F.col("total_transactions")).alias("transaction_diff"),
        F.col("fraud_transactions").alias("saved_fraud_transactions"),
        F.col("r_fraud").alias("recomputed_fraud_transactions"),
        F.col("fraud_rate").alias("saved_fraud_rate"),
        F.col("r_rate").alias("recomputed_fraud_rate"),
        F.col("total_amount").alias("saved_total_amount"),
        F.col("r_amount").alias("recomputed_total_amount"),
        (F.col("r_amount") - F.col("total_amount")).cast("decimal(16,2)").alias("amount_diff"),
    )
