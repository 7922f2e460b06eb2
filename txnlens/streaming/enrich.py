"""Incremental enrichment and de-duplication of the enriched stream.

``stream_silver`` reads the bronze sink folder as a stream: the file source
tracks which committed files it has processed in its checkpoint, so each
trigger enriches only new bronze rows, a trigger without new files writes
nothing, and a restart neither skips nor repeats rows.

``dedupe_stream`` removes resent transactions from the enriched stream with
JVM-side batch operators per micro-batch and a table of recorded ids as its
state (see its docstring).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.operators import enrich
from txnlens.sources import storage
from txnlens.streaming.ingest import BRONZE

DEDUPE_WINDOW_SECONDS = 3600


def read_bronze_stream(spark: SparkSession, sink: str, schema) -> DataFrame:
    return (spark.readStream.format("parquet").schema(schema).load(sink)
            .filter(F.col("outcome") == F.lit(BRONZE)))


def stream_silver(bronze_stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                  processing_time: str = "1 minute"):
    """Enrich new bronze rows into the silver sink; the processing stamp is each batch's run time."""
    silver = enrich.to_silver(bronze_stream, processed_at=None)
    writer = silver.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start(sink)


LIVE_SCHEMA = "batch_id bigint, latest timestamp_ntz"


def dedupe_stream(silver_stream: DataFrame, out_dir: str, state_dir: str, checkpoint: str,
                  window_seconds: int = DEDUPE_WINDOW_SECONDS, trigger: dict | None = None):
    """Drop resent transaction ids from an enriched stream, keeping the first arrival.

    Each micro-batch keeps its earliest-ingested row per id (a map-side combined ``min``; Spark's
    own streaming de-duplication would keep any copy of a batch), then drops ids that batches
    of the last ``window_seconds`` have recorded.  The state is one small table of ids per batch
    and, for each batch, a record of the batches that still matter.  A batch reads the record of the
    one before and only the tables it lists, so neither reads nor state grow with the
    age of the stream; tables that fall out of the window are deleted if this run wrote them.
    Rows without an id pass.  Output and state carry their batch's number, so a batch repeated
    after a failure replaces its own files.  Returns the ``StreamingQuery``.
    """
    spark = silver_stream.sparkSession
    written_here: set[int] = set()
    outdated: list[int] = []  # dropped by the last batch, which might have been repeated until now

    def ids_of(batch_id: int) -> str:
        return f"{state_dir}/ids/batch_id={batch_id}"

    def process(batch: DataFrame, batch_id: int) -> None:
        while outdated:
            storage.delete_folder(spark, ids_of(outdated.pop()))
        live = storage.read_json_if_any(spark, LIVE_SCHEMA, f"{state_dir}/live/batch_id={batch_id - 1}")
        live = [] if live is None else [(r["batch_id"], r["latest"]) for r in live.collect()]
        firsts = enrich.dedupe_transactions(batch.filter(F.col("transaction_id").isNotNull()))
        if live:
            seen = spark.read.schema("transaction_id string").parquet(*[ids_of(b) for b, _ in live])
            firsts = firsts.join(seen, "transaction_id", "left_anti").select(*batch.columns)
        firsts.unionByName(batch.filter(F.col("transaction_id").isNull())).write.mode("overwrite").parquet(
            f"{out_dir}/batch_id={batch_id}")
        out = spark.read.schema(batch.schema).parquet(f"{out_dir}/batch_id={batch_id}")
        out.where("transaction_id is not null").select("transaction_id").write.mode("overwrite").parquet(ids_of(batch_id))
        written_here.add(batch_id)
        latest = batch.agg(F.max("bronze_ingestion_time")).first()[0]
        live += [(batch_id, latest)] if latest is not None else []
        kept = [(b, t) for b, t in live if t + dt.timedelta(seconds=window_seconds) >= max(live, key=lambda x: x[1])[1]]
        spark.createDataFrame(kept, LIVE_SCHEMA).coalesce(1).write.mode("overwrite").json(
            f"{state_dir}/live/batch_id={batch_id}")
        outdated.extend(written_here.intersection(b for b, _ in live) - {b for b, _ in kept})

    writer = silver_stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_deduped(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    return storage.read_if_any(spark, schema, f"{out_dir}/batch_id=*")
