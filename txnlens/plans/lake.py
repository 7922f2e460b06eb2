"""The layered tables of one input folder: messages -> bronze -> silver.

Bronze and silver are written once per session, state of the input and as-of
time, into the shared work folder (``spark.checkpoint.dir``), and read back for
every job that needs them.  Each is one write partitioned by outcome: the
message log becomes bronze rows and decode rejects, bronze becomes silver rows,
enrichment dead letters and rows filtered out.  That mirrors how the layers are
separate tables in production, parses each JSON text once per layer, and cuts
the lineage so a lost executor only recomputes from the written table.
A job that needs no bronze table gets its silver rows from the log in one pass,
in which each message is parsed once for both steps.
A layer is always read with its known schema, so one without rows reads as an empty table.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnlens.functions.times import as_of_time
from txnlens.operators import enrich, ingest
from txnlens.sources import storage, tables

DEFAULT_AS_OF = "2024-01-30 23:59:59"

_lock = threading.RLock()
_built: dict[tuple, tuple[str, StructType]] = {}


class Lake:
    """Access to the layers derived from one folder of input tables."""

    def __init__(self, spark: SparkSession, root: str, as_of=DEFAULT_AS_OF):
        self.spark = spark
        self.root = root.rstrip("/")
        self.as_of = as_of_time(as_of)

    # --- inputs ---------------------------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.root, name)

    def messages(self) -> DataFrame:
        return tables.read_messages(self.spark, self.root)

    def parsed(self) -> DataFrame:
        """Messages with ``payload`` (variant), ``msg_text`` and ``reject_reason``."""
        return ingest.parse_messages(self.messages())

    def parsed_accepted(self) -> DataFrame:
        return ingest.accepted(self.parsed())

    # --- layers ---------------------------------------------------------------------------
    def _key(self, name: str) -> tuple:
        return (self.spark.sparkContext.applicationId, self.root, self.as_of.isoformat(), name,
                tables.table_state(self.spark, self.root, tables.MESSAGES))

    def _materialized(self, name: str, build) -> tuple[str, StructType]:
        """Folder and schema of a table written by outcome."""
        key = self._key(name)
        with _lock:
            if key not in _built:
                rows = build()
                path = storage.new_folder(self.spark, name)
                rows.write.partitionBy("outcome").parquet(path)
                _built[key] = path, rows.schema
            return _built[key]

    def enriched_table(self) -> tuple[str, StructType]:
        """Folder and schema of every bronze row's enrichment outcome, partitioned by ``outcome``."""
        return self._materialized("enriched", lambda: enrich.enrichment_outcomes(self._bronze_to_enrich(), self.as_of))

    def _bronze_to_enrich(self) -> DataFrame:
        """The written bronze table, or its rows straight from the log if it isn't written yet."""
        if self._key("ingest") in _built:
            return self.bronze()
        return ingest.to_bronze(self.parsed(), self.as_of, keep_payload=True)

    def enriched(self) -> DataFrame:
        path, schema = self.enriched_table()
        return self.spark.read.schema(schema).parquet(path)

    def outcomes(self) -> DataFrame:
        """Every message's outcome, partitioned by ``outcome`` (bronze / rejected).

        One pass over the log writes the bronze rows and the dead letters of rejected messages.
        """
        path, schema = self._materialized("ingest", lambda: ingest.message_outcomes(self.messages(), self.as_of))
        return self.spark.read.schema(schema).parquet(path)

    def bronze(self) -> DataFrame:
        """The written bronze table."""
        return ingest.bronze_columns(self.outcomes().filter(F.col("outcome") == F.lit(ingest.BRONZE_OUTCOME)))

    def rejected(self) -> DataFrame:
        """Dead letters of messages that could not be decoded."""
        return self.outcomes().filter(F.col("outcome") == F.lit(ingest.REJECTED_OUTCOME)).select(
            F.col("source_partition").alias("topic_partition"), F.col("source_offset").alias("msg_offset"),
            "raw_value", F.col("ingestion_timestamp").alias("received_at"), "reason")

    def bronze_with_payload(self) -> DataFrame:
        """Bronze rows plus ``payload``, the variant parsed from ``raw_payload`` (once per row)."""
        return ingest.bronze_payload(self.bronze())

    def silver(self, processed_at=None) -> DataFrame:
        """Enriched rows; ``silver_processed_time`` is ``processed_at`` (default: the as-of time)."""
        stamp = self.as_of if processed_at is None else processed_at
        silver = enrich.silver_rows(self.enriched())
        if processed_at is not None:
            silver = silver.withColumn("silver_processed_time", F.lit(str(stamp)).cast("timestamp_ntz"))
        return silver

    def silver_stream(self) -> DataFrame:
        """The enriched rows as a stream."""
        path, schema = self.enriched_table()
        return enrich.silver_rows(self.spark.readStream.schema(schema).parquet(path))

    def untyped(self) -> DataFrame:
        """Enrichment dead letters: bronze rows whose amount or timestamp cannot be typed."""
        return self.enriched().filter(F.col("outcome") == F.lit(enrich.UNTYPED_OUTCOME)).select(
            "source_partition", "source_offset", "raw_payload",
            F.col("bronze_ingestion_time").alias("ingestion_timestamp"), "reason")

    def typed(self) -> DataFrame:
        """Accepted messages with typed fields, raw amount, sender label and ``untyped_reason``."""
        return enrich.with_typed(self.parsed_accepted())

    def typed_ok(self) -> DataFrame:
        return self.typed().filter(F.col("untyped_reason").isNull())

    def kept(self) -> DataFrame:
        """Typed rows whose whole-unit amount is positive."""
        return enrich.positive_amounts(self.typed_ok())
