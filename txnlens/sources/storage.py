"""Where jobs write: a shared work folder, snapshot tables and JSON reports.

The work folder is the cluster's ``spark.checkpoint.dir``, which must be shared
storage (HDFS, object store) on a cluster.  Only when a session has none (a
local run or a test) is a local temporary folder created and registered.

Tables that are replaced (the gold marts, the outlier log) are written as a new
complete snapshot folder; a small commit record published afterwards makes
the snapshot visible, so readers never see a half-written table and re-running
a job with the same inputs yields the same content.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def work_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local folder only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current is None:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="txnlens-"))
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder path under the work root that no earlier run has used."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/txnlens/{name}/{stamp}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage by a reliable checkpoint into the shared checkpoint folder."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the work root and read it back, for rows that several passes need."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_snapshot(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as a new complete snapshot of the table at ``table_dir``; return its path.

    The data is written first; the commit record that publishes it is written
    only after the data write has succeeded.
    """
    spark = df.sparkSession
    snap = f"{table_dir.rstrip('/')}/snapshots/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(snap)
    record = spark.createDataFrame(
        [(snap, dt.datetime.now(dt.timezone.utc).isoformat())], "snapshot string, committed_at string")
    record.coalesce(1).write.mode("append").json(f"{table_dir.rstrip('/')}/_commits")
    return snap


def read_json_if_any(spark: SparkSession, schema: str, path: str) -> DataFrame | None:
    """The JSON files below ``path``, or None if the path doesn't exist; other errors are raised."""
    try:
        return spark.read.schema(schema).json(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_if_any(spark: SparkSession, schema, path: str) -> DataFrame:
    """The Parquet files below ``path``, or no rows if the path doesn't exist; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def latest_snapshot(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the most recently committed snapshot, or None for a table never written."""
    commits = read_json_if_any(spark, "snapshot string, committed_at string", f"{table_dir.rstrip('/')}/_commits")
    if commits is None:
        return None
    row = commits.orderBy(F.col("committed_at").desc(), F.col("snapshot").desc()).select("snapshot").first()
    return None if row is None else row[0]


def read_snapshot(spark: SparkSession, table_dir: str) -> DataFrame | None:
    path = latest_snapshot(spark, table_dir)
    return None if path is None else spark.read.parquet(path)


def append_table(df: DataFrame, table_dir: str) -> None:
    """Append rows to an append-only table."""
    df.write.mode("append").parquet(table_dir)


def exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def replace_partitions(df: DataFrame, table_dir: str, by: str | list[str]) -> None:
    """Replace the partitions of a table that ``df`` has rows for; all others keep their files."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(table_dir)
    df.sparkSession.catalog.refreshByPath(table_dir)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder; callers pass only folders that the same run has written."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def write_json_report(df: DataFrame, path: str) -> None:
    """Save a (small) report DataFrame as one JSON document per row."""
    df.coalesce(1).write.mode("errorifexists").json(path)
