"""Input tables, each one Parquet dataset ``<root>/<name>.parquet``.

Readers only name columns; Spark prunes the rest and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MESSAGES = "txn_messages"
ACCOUNT_DETAILS = "account_details"
ENRICH_LOG = "enrich_log"
FLUSH_BATCHES = "flush_batches"
QUERY_HISTORY = "query_history"
DAILY_SUMMARY = "daily_summary_prior"
HOURLY_TRENDS = "hourly_trends_prior"
LOCATION_RISK = "location_risk_prior"

# Schema of a message read off the topic (or a folder with the same columns).
MESSAGE_SCHEMA = (
    "msg_offset bigint, topic_partition int, msg_key string, msg_value binary, received_at timestamp_ntz"
)
ENRICH_LOG_SCHEMA = "msg_offset bigint, topic_partition int, processed_at timestamp_ntz"
QUERY_LOG_SCHEMA = (
    "query_id bigint, user_name string, role_name string, query_text string, start_time timestamp_ntz, "
    "rows_produced bigint, execution_status string, execution_time bigint"
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def table_state(spark: SparkSession, root: str, name: str) -> tuple[int, int, int]:
    """Files, bytes and time of change of a table; differs once rows have been added or replaced."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(path):
        return 0, 0, 0
    content = store.getContentSummary(path)
    return content.getFileCount(), content.getLength(), store.getFileStatus(path).getModificationTime()


def spread(df: DataFrame) -> DataFrame:
    """Use every core when a table arrives in fewer splits than the cluster has slots.

    Parsing JSON dominates the cost of a message, so a log stored in a few
    large files is spread round-robin before parsing.  Large inputs already
    have more splits than slots and are left as they are (no shuffle).
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    """The message log: ``(msg_offset, topic_partition, msg_key, msg_value, received_at)``."""
    return spread(read_table(spark, root, MESSAGES))


def read_query_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, QUERY_HISTORY)


def read_flush_batches(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, FLUSH_BATCHES))
