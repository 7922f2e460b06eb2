"""Pipeline health: raw-to-enriched latency, its service level, and load-run reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlens.functions import payload as P
from txnlens.functions.times import epoch_millis
from txnlens.operators import stats
from txnlens.operators.ingest import bronze_payload
from txnlens.sources import storage

SLA_MS = 2000
LATEST_N = 1000
LATENCY_COLUMNS = ("transaction_id", "bronze_partition", "bronze_offset", "silver_partition", "silver_offset",
                   "ingestion_time", "processed_time", "latency_ms")


def _ingested(bronze: DataFrame) -> DataFrame:
    found = P.text_member(F.col("payload"), "transaction_id", F.col("raw_payload"))
    return (bronze_payload(bronze).select("*", P.evaluated_once(transaction_id=found))
            .select("transaction_id",
                    F.col("source_partition").alias("bronze_partition"),
                    F.col("source_offset").alias("bronze_offset"),
                    F.col("ingestion_timestamp").alias("ingestion_time"))
            .filter(F.col("transaction_id").isNotNull()))


def _processed(silver: DataFrame) -> DataFrame:
    return (silver.filter(F.col("transaction_id").isNotNull())
            .select("transaction_id",
                    F.col("source_partition").alias("silver_partition"),
                    F.col("source_offset").alias("silver_offset"),
                    F.col("silver_processed_time").alias("processed_time")))


def _pairs(ingested: DataFrame, processed: DataFrame) -> DataFrame:
    latency = epoch_millis(F.col("processed_time")) - epoch_millis(F.col("ingestion_time"))
    return processed.join(ingested, "transaction_id").select(
        *LATENCY_COLUMNS[:-1], latency.cast("bigint").alias("latency_ms"))


def layer_latency(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Every (bronze row, silver row) pair with the same non-null transaction id, and the
    whole milliseconds from the bronze row's ingestion to the silver row's processing.

    A resent id fans out into every pair, as the definition asks.  The join is a
    shuffle on the id; adaptive execution splits a partition that a heavily
    resent id makes oversized.  The shuffle is asked for by a hint: Spark takes ids read
    from JSON texts for much smaller than they are and would broadcast the whole raw table.
    """
    return _pairs(_ingested(bronze).hint("merge"), _processed(silver))


def latest_latencies(bronze: DataFrame, silver: DataFrame, n: int = LATEST_N) -> DataFrame:
    """The ``n`` most recently ingested pairs of :func:`layer_latency` (a top-k, not a sample).

    Each raw row that has a partner gives at least one pair, so the ``n`` newest of those hold
    them all, and only these few are joined.  The result is stored, as reports read it repeatedly.
    """
    raw_order = [F.col("ingestion_time").desc(), F.col("transaction_id").asc(), "bronze_partition", "bronze_offset"]
    processed = _processed(silver)
    newest = _ingested(bronze).join(processed, "transaction_id", "left_semi").orderBy(*raw_order).limit(n)
    return storage.checkpoint(_pairs(F.broadcast(newest), processed)
                              .orderBy(*raw_order, "silver_partition", "silver_offset").limit(n))


def latency_histogram(latest: DataFrame, bins: int = 30) -> DataFrame:
    return stats.histogram(latest, "latency_ms", bins)


def latency_box_stats(latest: DataFrame) -> DataFrame:
    return stats.box_stats(latest, "latency_ms")


def latency_sla(latest: DataFrame, sla_ms: float = SLA_MS) -> DataFrame:
    """Sample size, mean and interpolated p95 latency; the level is met when p95 < ``sla_ms``."""
    spark = latest.sparkSession
    schema = "sample_size bigint, mean_latency_ms double, p95_latency_ms double, sla_met boolean"
    p95 = stats.exact_quantiles(latest, "latency_ms", [0.95]).get(())
    if p95 is None:
        return spark.createDataFrame([], schema)
    agg = latest.agg(F.count(F.lit(1)).alias("sample_size"), F.avg(F.col("latency_ms").cast("double")).alias("m"))
    return agg.select(
        F.col("sample_size").cast("bigint"), F.col("m").alias("mean_latency_ms"),
        F.lit(p95[0]).cast("double").alias("p95_latency_ms"),
        (F.lit(p95[0]) < F.lit(sla_ms)).alias("sla_met"))


def approx_latency_quantiles(joined: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p95/p99 in bounded memory plus the exact row count."""
    x = F.col("latency_ms").cast("double")
    q = joined.agg(F.percentile_approx(x, [0.5, 0.95, 0.99], accuracy).alias("_q"),
                   F.count(F.lit(1)).alias("row_count"))
    return q.select(F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"),
                    F.col("row_count").cast("bigint"))


def reconcile_layers(messages: DataFrame, bronze: DataFrame, silver: DataFrame, sent: int | None = None,
                     target: int | None = None, seconds: float = 130.0) -> DataFrame:
    """Rows per layer, distinct ids, throughput = sent / seconds and success = 100 * silver / target.

    ``sent`` defaults to the number of messages and ``target`` to ``sent``.
    Each count is a one-row aggregate; the rows are combined on a constant key.
    """
    m = messages.agg(F.count(F.lit(1)).alias("_messages"))
    b = (bronze_payload(bronze)
         .agg(F.count(F.lit(1)).alias("bronze_rows"),
              F.count_distinct(P.text_member(F.col("payload"), "transaction_id", F.col("raw_payload")))
              .alias("distinct_bronze_ids")))
    s = silver.agg(F.count(F.lit(1)).alias("silver_rows"),
                   F.count_distinct("transaction_id").alias("distinct_silver_ids"))
    row = m.withColumn("_k", F.lit(1)).join(b.withColumn("_k", F.lit(1)), "_k").join(s.withColumn("_k", F.lit(1)), "_k")
    sent_c = F.col("_messages") if sent is None else F.lit(sent)
    target_c = sent_c if target is None else F.lit(target)
    success = F.when(target_c == 0, F.lit(0.0)).otherwise(F.col("silver_rows") * F.lit(100.0) / target_c)
    return row.select(
        sent_c.cast("bigint").alias("sent"), F.col("bronze_rows").cast("bigint"), F.col("silver_rows").cast("bigint"),
        F.col("distinct_bronze_ids").cast("bigint"), F.col("distinct_silver_ids").cast("bigint"),
        (sent_c / F.lit(float(seconds))).cast("double").alias("throughput"),
        success.cast("double").alias("success_rate"))
