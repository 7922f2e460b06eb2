"""Gold refresh: recompute the marts over their lookbacks and merge them into the gold tables.

The aggregates include exact distinct counts and modes, which streaming
aggregation cannot maintain, so each refresh batch-reads the lookback window of
the silver table, aggregates it and upserts the result as a new snapshot of
each gold table.  A refresh is idempotent: repeating one gives the same tables.
It runs on a timer (every five minutes) or after each micro-batch of new
silver rows (:func:`refresh_on_stream`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.functions.times import as_of_time
from txnlens.operators import marts
from txnlens.sources import storage

GOLD_TABLES = ("gold_fraud_daily_summary", "gold_hourly_fraud_trends", "gold_location_risk")


def refresh_gold(silver: DataFrame, gold_root: str, as_of=None, seed: dict[str, DataFrame] | None = None,
                 money: str = marts.MONEY) -> DataFrame:
    """Upsert the three marts; returns ``(table, rows, snapshot)`` for each.

    ``seed`` gives starting tables for gold tables that have no snapshot yet.
    """
    spark = silver.sparkSession
    t = as_of_time(as_of)
    updates = {
        "gold_fraud_daily_summary": (marts.stamp(marts.daily_summary(silver, t, money), "updated_at", t), ["summary_date"], False),
        "gold_hourly_fraud_trends": (marts.hourly_trends(silver, t, align=True, money=money), ["hour_start"], False),
        "gold_location_risk": (marts.stamp(marts.location_risk(silver, t, money=money), "last_updated", t), ["location"], True),
    }
    report = []
    for name, (upd, keys, null_safe) in updates.items():
        folder = f"{gold_root.rstrip('/')}/{name}"
        target = storage.read_snapshot(spark, folder)
        if target is None:
            target = (seed or {}).get(name)
        merged = upd if target is None else marts.upsert(target, upd, keys, null_safe)
        snap = storage.write_snapshot(merged, folder)
        report.append((name, spark.read.parquet(snap).count(), snap))
    return spark.createDataFrame(report, "table string, row_count bigint, snapshot string")


REPORT_COLUMNS = {
    "mart": "string", "summary_date": "date", "hour_start": "timestamp_ntz", "hour_end": "timestamp_ntz",
    "location": "string", "total_transactions": "bigint", "fraud_transactions": "bigint",
    "fraud_rate": "decimal(5,2)", "total_amount": marts.WIDE_MONEY, "fraud_amount": marts.WIDE_MONEY,
    "avg_risk_score": "decimal(5,2)", "top_fraud_location": "string", "top_fraud_hour": "int",
    "unique_users_affected": "bigint", "risk_level": "string", "updated_at": "timestamp_ntz",
}


def gold_rows(spark: SparkSession, gold_root: str) -> DataFrame:
    """Every row of the three gold tables in one frame; columns that a table lacks are null."""
    daily, hourly, location = (storage.read_snapshot(spark, f"{gold_root.rstrip('/')}/{name}") for name in GOLD_TABLES)
    tables = {"daily": daily, "hourly": hourly, "location": location.withColumnRenamed("last_updated", "updated_at")}
    rows = [t.select(*[F.lit(mart).alias(c) if c == "mart" else
                       (F.col(c) if c in t.columns else F.lit(None)).cast(kind).alias(c)
                       for c, kind in REPORT_COLUMNS.items()]) for mart, t in tables.items()]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def refresh_on_stream(silver_stream: DataFrame, silver: Callable[[], DataFrame], gold_root: str, checkpoint: str,
                      as_of=None, seed: dict[str, DataFrame] | None = None, available_now: bool = True):
    """After each micro-batch of new silver rows, refresh the gold tables from what ``silver()`` reads."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        refresh_gold(silver(), gold_root, as_of, seed)

    writer = silver_stream.select(F.lit(1).alias("_tick")).writeStream.foreachBatch(on_batch).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()
