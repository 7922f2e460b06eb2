"""Applying changed fraud rules to past days of the enriched table.

The table is partitioned by event date, so a change to some days replaces only their files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.functions import rules as R
from txnlens.functions.times import as_of_time
from txnlens.sources import storage

DAY = "event_date"


def by_day(silver: DataFrame) -> DataFrame:
    """Enriched rows with the date that the table is partitioned by (null without a timestamp)."""
    return silver.withColumn(DAY, F.to_date("timestamp"))


def amount_rules(silver: DataFrame) -> DataFrame:
    """The rows with fraud flag, reason and risk score by the unrounded amount alone."""
    fraud = F.coalesce(R.amount_only_fraud(F.col("amount")), F.lit(False))
    return silver.withColumns({
        "is_fraud": fraud, "fraud_reason": F.when(fraud, F.lit(R.HIGH_AMOUNT_REASON)),
        "risk_score": R.risk_score(F.col("amount"))})


def rescore(spark: SparkSession, table: str, schema, dates: Sequence, rules=amount_rules) -> DataFrame:
    """Apply ``rules`` to the rows of ``dates`` in ``table``; one row per date tells what changed.

    Days on which the rules change nothing keep their files, as do all other days, so a second run
    writes nothing.  The report is stored before anything is replaced.
    """
    rows = spark.read.schema(schema).parquet(table)
    dates = [as_of_time(str(d)).date() for d in dates]
    scores = ("is_fraud", "fraud_reason", "risk_score")
    kept = rows.withColumn("_before", F.struct(*scores))
    listed = F.coalesce(F.col(DAY).isin(dates), F.lit(False))
    after = rules(kept).withColumn("_after", F.when(listed, F.struct(*scores)).otherwise(F.col("_before")))
    changed = [~F.col(f"_before.{c}").eqNullSafe(F.col(f"_after.{c}")) for c in scores]
    report = storage.checkpoint(after.groupBy(DAY).agg(
        F.count(F.lit(1)).alias("transactions"), F.count_if("_before.is_fraud").alias("fraud_before"),
        F.count_if("_after.is_fraud").alias("fraud_after"), F.count_if(changed[0] | changed[2]).alias("changed"),
        F.count_if(changed[0] | changed[1] | changed[2]).alias("_rewritten")))
    days = [r[DAY] for r in report.where("_rewritten > 0").select(DAY).collect()]
    if days:
        storage.replace_partitions(rules(rows.where(F.col(DAY).isin(days))), table, DAY)
    return report.select(DAY, listed.alias("replaced"), "transactions", "fraud_before", "fraud_after", "changed")
