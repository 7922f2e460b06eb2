"""Outliers flagged as transactions arrive, each scored against its user's history so far.

What a user's history adds up to is kept in one small table per micro-batch: number, mean and
squared deviations of the log amounts, and their range.  A batch reads the table that the batch
before it left, so it never looks at old transactions again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnlens.functions.times import epoch_millis
from txnlens.operators.enrich import ARRIVAL_ORDER
from txnlens.operators.outliers import SIGMA
from txnlens.sources import storage

HISTORY_SCHEMA = "user_id string, n bigint, mean double, squares double, low double, high double"
LOG_SCHEMA = ("source_partition int, source_offset bigint, transaction_id string, user_id string, "
              "amount decimal(15,2), z_score double")
LOG_COLUMNS = ("source_partition", "source_offset", "transaction_id", "user_id", "amount")


def _minute() -> Column:
    """Minute of arrival; rows without an arrival time come before all others."""
    return F.coalesce(F.floor(epoch_millis(F.col("bronze_ingestion_time")) / 60_000), F.lit(-(1 << 62)))


def _totals(w=None) -> dict[str, Column]:
    """Number, mean, squared deviations and range of ``x``, as aggregates or over a window."""
    found = {"n": F.count("x"), "mean": F.avg("x"), "squares": F.var_pop("x"), "low": F.min("x"), "high": F.max("x")}
    if w is not None:
        found = {name: c.over(w) for name, c in found.items()}
    return found | {"squares": found["squares"] * found["n"]}


def _added_up(w=None) -> dict[str, Column]:
    """Totals of several parts from the parts' totals; ``origin`` is any value near their means."""
    away = F.col("mean") - F.col("origin")
    parts = {"n": F.sum("n"), "away": F.sum(F.col("n") * away),
             "squares": F.sum(F.col("squares") + F.col("n") * away * away), "low": F.min("low"), "high": F.max("high")}
    if w is not None:
        parts = {name: c.over(w) for name, c in parts.items()}
    return {"n": parts["n"], "away": parts["away"] / parts["n"],  # from the origin to the mean
            "squares": F.greatest(parts["squares"] - parts["away"] * parts["away"] / parts["n"], F.lit(0.0)),
            "low": parts["low"], "high": parts["high"]}


def minute_totals(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Totals per user and minute of arrival, with ``history`` as each user's first part (null minute)."""
    x = rows.where("user_id is not null").select("user_id", _minute().alias("minute"),
                                                 F.log1p(F.col("amount").cast("double")).alias("x"))
    parts = x.groupBy("user_id", "minute").agg(*[c.alias(name) for name, c in _totals().items()])
    parts = parts.unionByName(history.withColumn("minute", F.lit(None).cast("bigint")))
    return parts.withColumn("origin", F.first("mean").over(Window.partitionBy("user_id").orderBy("minute")))


def running_scores(rows: DataFrame, totals: DataFrame) -> DataFrame:
    """``LOG_COLUMNS`` and ``z_score`` of each row with a user, against the history up to and with that row.

    A score is 0 if the history is one row or all its amounts are equal.  Rows are put in order
    within each minute only, and start from the totals of the minutes before, so a user with a
    large share of all rows is spread over many tasks.
    """
    earlier = Window.partitionBy("user_id").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("user_id", "minute", "origin", *[c.alias(f"past_{name}") for name, c in _added_up(earlier).items()]) \
        .where("minute is not null")
    so_far = Window.partitionBy("user_id", "minute").orderBy(*ARRIVAL_ORDER) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    timed = rows.where("user_id is not null").select(
        *LOG_COLUMNS, "bronze_ingestion_time", _minute().alias("minute"), F.log1p(F.col("amount").cast("double")).alias("x"))
    both = timed.join(before, ["user_id", "minute"]).withColumns(_totals(so_far))
    past, n = F.coalesce("past_n", F.lit(0)), F.coalesce("past_n", F.lit(0)) + F.col("n")
    gap = F.when(past > 0, F.col("mean") - F.col("origin") - F.col("past_away")).otherwise(0.0)
    squares = F.col("squares") + F.coalesce("past_squares", F.lit(0.0)) + gap * gap * past * F.col("n") / n
    score = (F.col("x") - F.col("mean") + gap * past / n) / F.sqrt(squares / (n - 1))
    varied = (n > 1) & (F.least("low", "past_low") < F.greatest("high", "past_high")) & (squares > 0)
    return both.select(*LOG_COLUMNS, F.when(varied, score).otherwise(0.0).alias("z_score"))


def new_history(totals: DataFrame) -> DataFrame:
    """Each user's totals with the new rows included."""
    added = _added_up()
    return totals.groupBy("user_id").agg(F.first("origin").alias("origin"), *[c.alias(k) for k, c in added.items()]) \
        .select("user_id", "n", (F.col("origin") + F.col("away")).alias("mean"), "squares", "low", "high")


def log_outliers(silver: DataFrame, tables: str, checkpoint: str, sigma: float = SIGMA, trigger: dict | None = None):
    """Start the stream that appends outliers to ``{tables}/outlier_log``; returns the ``StreamingQuery``.

    ``silver`` must bring enriched rows in order of arrival from one micro-batch to the next;
    within a batch their order is free.  Each batch writes its outliers and the users' history
    under its own number, so a batch repeated after a failure replaces its own rows.  History of
    earlier batches stays on disk until storage clean-up removes it.
    """
    spark = silver.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        history = spark.read.schema(HISTORY_SCHEMA).parquet(f"{tables}/history/batch_id={batch_id - 1}") if batch_id \
            else spark.createDataFrame([], HISTORY_SCHEMA)
        totals = minute_totals(batch, history).persist()
        try:
            scores = running_scores(batch, totals)
            scores.where(F.abs("z_score") > sigma).write.mode("overwrite").parquet(f"{tables}/outlier_log/batch_id={batch_id}")
            new_history(totals).write.mode("overwrite").parquet(f"{tables}/history/batch_id={batch_id}")
        finally:
            totals.unpersist()

    writer = silver.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def outlier_log(spark: SparkSession, tables: str) -> DataFrame:
    """All outliers logged so far."""
    return storage.read_if_any(spark, LOG_SCHEMA, f"{tables}/outlier_log/batch_id=*")
