"""From raw (bronze) rows to the typed, scored enriched (silver) table.

One ``filter`` and one projection over the parsed payload; no shuffle.  Rows
whose amount or timestamp cannot be typed are excluded here and kept by
:func:`txnlens.operators.ingest.dead_letters` instead of failing the batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlens.functions import payload as P
from txnlens.functions import rules as R
from txnlens.functions.times import ntz
from txnlens.operators.ingest import bronze_payload, untyped_reason

TYPED_FIELDS = (
    "transaction_id", "user_id", "name", "credit_card", "amount", "location",
    "timestamp", "device_id", "ip_address", "merchant", "category",
)

SILVER_COLUMNS = (
    "source_partition", "source_offset", "transaction_id", "user_id", "name", "credit_card", "amount",
    "location", "timestamp", "device_id", "ip_address", "merchant", "category", "is_fraud",
    "fraud_reason", "risk_score", "location_risk_level", "hour_of_day", "day_of_week",
    "bronze_ingestion_time", "silver_processed_time", "data_quality_score",
)


def with_typed(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add typed fields plus ``raw_amount`` (full precision), ``is_fraud_simulated`` and
    ``untyped_reason`` (null when the row can be typed)."""
    p = F.col(payload)
    source = F.col("raw_payload" if "raw_payload" in df.columns else "msg_text")
    read = df.select("*", P.evaluated_once(
        _texts=P.member_texts(p, P.STRING_FIELDS), _money=P.amount_money(p), _event=P.event_time(p), raw_amount=P.amount_raw(p)))
    typed = {f: P.text_member(p, f, source, F.col("_texts")[f]) for f in P.STRING_FIELDS}
    typed |= {"amount": F.col("_money"), "timestamp": F.col("_event")}
    return read.select(
        *df.columns, *[typed[f].alias(f) for f in TYPED_FIELDS],
        "raw_amount",
        P.simulated_flag(p).alias("is_fraud_simulated"),
        untyped_reason(p, F.col("_money"), F.col("_event")).alias("untyped_reason"),
    )


def extract_payload_fields(parsed_accepted: DataFrame) -> DataFrame:
    """Typed fields of every accepted message whose amount and timestamp can be cast."""
    typed = with_typed(parsed_accepted).filter(F.col("untyped_reason").isNull())
    return typed.select("topic_partition", "msg_offset", *TYPED_FIELDS)


def positive_amounts(typed: DataFrame) -> DataFrame:
    """Keep rows whose amount, rounded to a whole unit, is positive (null drops)."""
    return typed.filter(R.whole_units(F.col("raw_amount")) > 0)


def scored(typed: DataFrame) -> DataFrame:
    """Add fraud label and reason, risk score, location level, hour and weekday."""
    whole = R.whole_units(F.col("raw_amount"))
    is_fraud, reason = R.fraud_label(whole, F.col("is_fraud_simulated"))
    return typed.select(
        "*",
        is_fraud.alias("is_fraud"),
        reason.alias("fraud_reason"),
        R.risk_score(whole).alias("risk_score"),
        R.location_risk_level(F.col("location")).alias("location_risk_level"),
        R.hour_of_day(F.col("timestamp")).alias("hour_of_day"),
        R.day_of_week(F.col("timestamp")).alias("day_of_week"),
    )


def to_silver(bronze: DataFrame, processed_at=None) -> DataFrame:
    """Enriched rows from bronze rows: typed, positive amounts only, scored and stamped.

    ``processed_at`` is a literal time, a Column, or None for the clock.
    """
    typed = with_typed(bronze_payload(bronze)).filter(F.col("untyped_reason").isNull())
    out = scored(positive_amounts(typed)).select(
        *SILVER_COLUMNS[:19],
        F.col("ingestion_timestamp").alias("bronze_ingestion_time"),
        ntz(processed_at).alias("silver_processed_time"),
        R.quality_score(F.col("data_quality_flags")).alias("data_quality_score"),
    )
    return out


SILVER_OUTCOME = "silver"
UNTYPED_OUTCOME = "untyped"
FILTERED_OUTCOME = "filtered"


def enrichment_outcomes(bronze: DataFrame, processed_at=None, keep: Sequence[str] = ()) -> DataFrame:
    """Every bronze row, parsed once, with ``outcome``: ``silver`` (kept and scored),
    ``untyped`` (dead letter: ``raw_payload`` and ``reason`` kept) or ``filtered``
    (amount not positive in whole units, or absent).

    Writing it partitioned by ``outcome`` fills the enriched table and the
    enrichment dead letters in one pass over bronze.  ``keep`` names further bronze columns to carry along.
    """
    typed = with_typed(bronze_payload(bronze))
    untyped = F.col("untyped_reason").isNotNull()
    outcome = (F.when(untyped, F.lit(UNTYPED_OUTCOME))
               .when(F.coalesce(R.whole_units(F.col("raw_amount")) > 0, F.lit(False)), F.lit(SILVER_OUTCOME))
               .otherwise(F.lit(FILTERED_OUTCOME)))
    return scored(typed).select(
        *keep, *SILVER_COLUMNS[:19],
        F.col("ingestion_timestamp").alias("bronze_ingestion_time"),
        ntz(processed_at).alias("silver_processed_time"),
        R.quality_score(F.col("data_quality_flags")).alias("data_quality_score"),
        F.when(untyped, F.col("raw_payload")).alias("raw_payload"),
        F.col("untyped_reason").alias("reason"),
        outcome.alias("outcome"),
    )


def silver_rows(outcomes: DataFrame) -> DataFrame:
    """The enriched rows among :func:`enrichment_outcomes`."""
    return outcomes.filter(F.col("outcome") == F.lit(SILVER_OUTCOME)).select(*SILVER_COLUMNS)


def amount_only_scoring(typed: DataFrame) -> DataFrame:
    """Fraud flag and risk score from the unrounded amount alone (no sender label)."""
    amount = F.col("raw_amount")
    return (typed.filter(amount.isNotNull())
            .select("topic_partition", "msg_offset",
                    R.amount_only_fraud(amount).alias("is_fraud"),
                    R.risk_score(amount).alias("risk_score")))


ARRIVAL_ORDER = ("bronze_ingestion_time", "source_partition", "source_offset")


def dedupe_transactions(silver: DataFrame, arrival: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Keep the first row of each transaction id in ``arrival`` order; rows without an id all stay.

    The winner per id is found by a ``min`` over a struct led by the ordering
    keys.  That aggregate is combined map-side, so a heavily resent id costs
    one row per task before the shuffle rather than one task holding all copies.
    """
    keyed = silver.filter(F.col("transaction_id").isNotNull())
    order = list(arrival)
    rest = [c for c in silver.columns if c not in order and c != "transaction_id"]
    best = keyed.groupBy("transaction_id").agg(
        F.min(F.struct(*[F.col(c) for c in order + rest])).alias("w"))
    winners = best.select("transaction_id", "w.*").select(*silver.columns)
    return winners.unionByName(silver.filter(F.col("transaction_id").isNull()))


def merged_sources(topic: DataFrame, loaded: DataFrame) -> DataFrame:
    """Bronze rows of the topic and of the older loader's batches in one frame, told apart by ``source``."""
    topic = topic.withColumns({"source": F.lit("topic"), "batch_id": F.lit(None).cast("bigint"),
                               "position": F.lit(None).cast("int")})
    return topic.unionByName(loaded.withColumn("source", F.lit("batch")))


def dedupe_sources(silver: DataFrame) -> DataFrame:
    """One row per transaction id over both sources: the first to arrive, the topic's on a tie.

    Offsets of the two sources are unrelated, so further ties go to the place within the source:
    partition and offset on the topic, batch and position for the loader.
    """
    topic = F.col("source") == F.lit("topic")
    ranked = silver.withColumns({
        "_late": ~topic,
        "_major": F.when(topic, F.col("source_partition")).otherwise(F.col("batch_id")),
        "_minor": F.when(topic, F.col("source_offset")).otherwise(F.col("position"))})
    return dedupe_transactions(ranked, ("bronze_ingestion_time", "_late", "_major", "_minor")).select(*silver.columns)
