"""How long messages wait for enrichment, followed live from two streams.

Messages and the log of the enriching job are joined as streams.  A message is remembered only as
long as its enrichment may still count: then the watermarks of both streams have passed it and
Spark drops it from the join's state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.functions.times import epoch_micros, epoch_millis
from txnlens.operators import marts
from txnlens.operators.health import SLA_MS
from txnlens.sources import storage
from txnlens.streaming.versions import Versions

KEY = ("topic_partition", "msg_offset")
WAIT_MINUTES = 10
DISORDER = "10 minutes"  # how far rows of one stream may be out of order
MATCHES = "topic_partition int, msg_offset bigint, received_at timestamp_ntz, latency_ms bigint"
HOURS = "hour_start timestamp_ntz, messages bigint"


def _instant(naive: Column) -> Column:
    """The event time of a watermark, the same in every session time zone."""
    return F.timestamp_micros(epoch_micros(naive))


def match_enriched(messages: DataFrame, log: DataFrame, matches: str, checkpoint: str, wait_minutes: int = WAIT_MINUTES,
                   trigger: dict | None = None):
    """Start the stream that writes each message with each of its log rows within ``wait_minutes``."""
    received = messages.select(*KEY, "received_at", _instant(F.col("received_at")).alias("received")) \
        .withWatermark("received", DISORDER)
    processed = log.select(*[F.col(k).alias(f"log_{k}") for k in KEY], "processed_at",
                           _instant(F.col("processed_at")).alias("processed")).withWatermark("processed", DISORDER)
    same = [F.col(k) == F.col(f"log_{k}") for k in KEY]
    in_reach = F.col("processed").between(F.col("received"), F.col("received") + F.make_dt_interval(mins=F.lit(wait_minutes)))
    latency = epoch_millis(F.col("processed_at")) - epoch_millis(F.col("received_at"))
    joined = received.join(processed, same[0] & same[1] & in_reach).select(*KEY, "received_at", latency.alias("latency_ms"))
    writer = joined.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return writer.trigger(**(trigger or {"availableNow": True})).start(matches)


def count_messages(messages: DataFrame, table: str, checkpoint: str, trigger: dict | None = None):
    """Start the stream that counts all messages by the hour in which they were received."""
    hours = Versions(messages.sparkSession, table, HOURS)

    def process(batch: DataFrame, batch_id: int) -> None:
        new = batch.groupBy(marts.hour_floor(F.col("received_at")).alias("hour_start")).agg(F.count(F.lit(1)).alias("messages"))
        hours.write(hours.before(batch_id).unionByName(new).groupBy("hour_start").agg(F.sum("messages").alias("messages")), batch_id)

    writer = messages.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def hourly_latency(spark: SparkSession, matches: str, table: str, sla_ms: float = SLA_MS) -> DataFrame:
    """Per hour: messages, how many were enriched in time or are overdue, and whether the service level was met.

    The earliest log row of a message counts.  Latencies are whole milliseconds within the waiting
    time, so an exact percentile holds few distinct values however many messages an hour has.
    """
    first = storage.read_if_any(spark, MATCHES, matches).groupBy(*KEY, "received_at").agg(F.min("latency_ms").alias("latency_ms"))
    timed = first.groupBy(marts.hour_floor(F.col("received_at")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("processed"), F.avg("latency_ms").alias("mean_latency_ms"),
        F.percentile("latency_ms", F.lit(0.95)).alias("p95_latency_ms"))
    processed = F.coalesce("processed", F.lit(0))
    return Versions(spark, table, HOURS).latest().join(timed, "hour_start", "left").select(
        "hour_start", "messages", processed.alias("processed"), (F.col("messages") - processed).alias("overdue"),
        "mean_latency_ms", "p95_latency_ms", (F.col("p95_latency_ms") < F.lit(sla_ms)).alias("sla_met"))
