"""From raw message bytes to the append-only raw (bronze) table.

Each message is parsed exactly once.  The parsed ``variant`` is produced by a
generator, which Catalyst does not inline into later filters; without it the
filter on "accepted" would be pushed below the projection and the JSON text
parsed twice per row.  All checks after that read members of the binary
variant and stay in whole-stage generated code.  Nothing here shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlens.functions import payload as P
from txnlens.functions.times import micros_between, ntz

MISSING = "MISSING"
NON_POSITIVE = "INVALID_VALUE_NON_POSITIVE"
INVALID_FORMAT = "INVALID_FORMAT"
FUTURE_DATE = "FUTURE_DATE"
BRONZE_STAGE = "BRONZE"
BRONZE_OUTCOME = "bronze"
REJECTED_OUTCOME = "rejected"

BRONZE_COLUMNS = (
    "source_partition", "source_offset", "raw_payload", "ingestion_timestamp",
    "data_quality_flags", "processing_stage",
)


def with_parsed(df: DataFrame, text: Column, name: str = "payload") -> DataFrame:
    """Add ``name`` = the text parsed as one JSON value, evaluated once per row."""
    return df.select("*", P.parsed_once(text, name))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Messages with ``msg_text`` (the bytes as text), ``payload`` (variant) and ``reject_reason``.

    ``reject_reason`` is null for accepted messages and otherwise one of
    NULL_VALUE, INVALID_UTF8, INVALID_JSON, NOT_OBJECT.
    """
    text = F.col("msg_value").cast("string")
    parsed = with_parsed(messages.select("*", text.alias("msg_text")), F.col("msg_text"))
    return parsed.withColumn(
        "reject_reason", P.decode_status(F.col("msg_value"), F.col("msg_text"), F.col("payload")))


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reject_reason").isNull())


def decode_messages(messages: DataFrame) -> DataFrame:
    """Accepted messages as ``(topic_partition, msg_offset, msg_key, payload, received_at)``."""
    return accepted(parse_messages(messages)).select(
        "topic_partition", "msg_offset", "msg_key", F.col("msg_text").alias("payload"), "received_at")


# --- quality flags -------------------------------------------------------------------------

def missing_code(payload: Column, field: str) -> Column:
    return F.when(P.is_missing(payload, field), F.lit(MISSING))


def amount_code(payload: Column) -> Column:
    """Non-positive when the amount is absent, JSON false or a number <= 0; else MISSING for JSON null.

    Most amounts are positive, which settles the matter before their kind is looked at.
    """
    positive = F.coalesce(F.try_variant_get(payload, "$.amount", "double") > F.lit(0), F.lit(False))
    kind = P.member_kind(payload, "amount")
    is_false = (kind == F.lit("BOOLEAN")) & (F.try_variant_get(payload, "$.amount", "boolean") == F.lit(False))
    non_positive = P.is_number(kind) & (F.try_variant_get(payload, "$.amount", "double") <= F.lit(0))
    bad = kind.isNull() | F.coalesce(is_false, F.lit(False)) | F.coalesce(non_positive, F.lit(False))
    code = F.when(bad, F.lit(NON_POSITIVE)).otherwise(missing_code(payload, "amount"))
    return F.when(~positive, code)


def timestamp_code(payload: Column, as_of=None, event: Column | None = None) -> Column:
    """Malformed (absent, null, non-text, not ISO without zone) or later than ``as_of``.

    ``event`` is the payload's event time if already read.
    """
    event = P.event_time(payload) if event is None else event
    return F.when(event.isNull(), F.lit(INVALID_FORMAT)).when(event > ntz(as_of), F.lit(FUTURE_DATE))


def quality_flags(payload: Column, as_of=None, event: Column | None = None) -> Column:
    """``map<field, code>`` of the ingest checks; empty for a clean payload."""
    codes = {
        "transaction_id": missing_code(payload, "transaction_id"),
        "user_id": missing_code(payload, "user_id"),
        "amount": amount_code(payload),
        "timestamp": timestamp_code(payload, as_of, event),
    }
    entries = F.array(*[F.struct(F.lit(k).alias("key"), v.alias("value")) for k, v in codes.items()])
    return F.map_from_entries(F.filter(entries, lambda e: e["value"].isNotNull()))


def missing_field_flags(parsed_accepted: DataFrame) -> DataFrame:
    """One row per accepted message and required field that is absent or JSON null."""
    p = F.col("payload")
    fields = F.array(*[F.when(P.is_missing(p, f), F.lit(f)) for f in P.REQUIRED_FIELDS])
    return (parsed_accepted
            .select("topic_partition", "msg_offset", F.explode(F.filter(fields, lambda x: x.isNotNull())).alias("field"))
            .withColumn("code", F.lit(MISSING)))


def amount_flags(parsed_accepted: DataFrame) -> DataFrame:
    code = amount_code(F.col("payload"))
    return (parsed_accepted.select("topic_partition", "msg_offset", code.alias("code"))
            .filter(F.col("code") == F.lit(NON_POSITIVE)))


def timestamp_flags(parsed_accepted: DataFrame, as_of=None) -> DataFrame:
    code = timestamp_code(F.col("payload"), as_of)
    return parsed_accepted.select("topic_partition", "msg_offset", code.alias("code")).filter(F.col("code").isNotNull())


# --- latency and counters --------------------------------------------------------------------

def latency_ms(payload: Column, received_at: Column, event: Column | None = None) -> Column:
    """Milliseconds (microsecond precision) from event time to ingestion; 0.0 if the time is invalid."""
    event = P.event_time(payload) if event is None else event
    return F.coalesce(micros_between(event, received_at) / F.lit(1000.0), F.lit(0.0))


def ingest_latency(parsed_accepted: DataFrame) -> DataFrame:
    return parsed_accepted.select(
        "topic_partition", "msg_offset", latency_ms(F.col("payload"), F.col("received_at")).alias("latency_ms"))


def ingest_counters(parsed: DataFrame) -> DataFrame:
    """Partial counters of one batch: consumed, errors, positive-latency sum and count."""
    parsed = parsed.select("*", P.evaluated_once(_latency=latency_ms(F.col("payload"), F.col("received_at"))))
    ok, lat = F.col("reject_reason").isNull(), F.col("_latency")
    positive = ok & (lat > 0)
    return parsed.agg(
        F.count(F.lit(1)).alias("consumed"),
        F.count_if(~ok).alias("errors"),
        F.sum(F.when(positive, lat)).alias("latency_sum"),
        F.count_if(positive).alias("latency_count"),
    )


def finish_counters(counters: DataFrame) -> DataFrame:
    """Turn summed counters into ``(consumed, errors, avg_latency_ms)``."""
    return counters.select(
        F.col("consumed").cast("bigint").alias("consumed"),
        F.col("errors").cast("bigint").alias("errors"),
        F.coalesce(F.try_divide(F.col("latency_sum"), F.col("latency_count")), F.lit(0.0))
        .cast("double").alias("avg_latency_ms"),
    )


def ingest_stats(messages: DataFrame) -> DataFrame:
    """One row: messages consumed, rejected, and mean strictly positive latency (0.0 if none)."""
    counters = ingest_counters(parse_messages(messages))
    return finish_counters(counters.select(
        F.coalesce("consumed", F.lit(0)).alias("consumed"), F.coalesce("errors", F.lit(0)).alias("errors"),
        "latency_sum", "latency_count"))


# --- bronze -----------------------------------------------------------------------------------

def to_bronze(parsed: DataFrame, as_of=None, ingested_at: Column | None = None,
              keep_payload: bool = False) -> DataFrame:
    """Accepted messages as bronze rows: payload text, lineage, flags, ingestion time, stage.

    ``ingested_at`` defaults to the time each message was read (``received_at``).
    With ``keep_payload`` the parsed variant rides along as ``payload`` for
    enrichment in the same job.  Written tables leave it out: storing the text
    alone is cheaper, and re-parsing it once on read costs less than reading a
    stored variant.
    """
    ingested = F.col("received_at") if ingested_at is None else ingested_at
    cols = [
        F.col("topic_partition").alias("source_partition"),
        F.col("msg_offset").alias("source_offset"),
        F.col("msg_text").alias("raw_payload"),
        ingested.cast("timestamp_ntz").alias("ingestion_timestamp"),
        quality_flags(F.col("payload"), as_of).alias("data_quality_flags"),
        F.lit(BRONZE_STAGE).alias("processing_stage"),
    ]
    if keep_payload:
        cols.append(F.col("payload"))
    return accepted(parsed).select(*cols)


def bronze_columns(bronze: DataFrame) -> DataFrame:
    return bronze.select(*BRONZE_COLUMNS)


def bronze_payload(bronze: DataFrame) -> DataFrame:
    """Bronze rows with the parsed ``payload`` variant (parsing ``raw_payload`` if needed).

    Only accepted messages become bronze rows, so their texts aren't checked again.
    """
    if "payload" in bronze.columns:
        return bronze
    return bronze.select("*", P.parsed_again(F.col("raw_payload"), "payload"))


def message_outcomes(messages: DataFrame, as_of=None) -> DataFrame:
    """Every message as one row, parsed once: ``outcome`` = ``bronze`` with the bronze columns
    (and ``latency_ms``) for accepted messages, ``rejected`` with raw bytes and reason otherwise.

    Writing this frame partitioned by ``outcome`` fills the raw table and the
    dead-letter output in a single pass over the log.
    """
    parsed = parse_messages(messages)
    parsed = parsed.select("*", P.evaluated_once(event_time=P.event_time(F.col("payload"))))
    ok, event = F.col("reject_reason").isNull(), F.col("event_time")
    return parsed.select(
        F.col("topic_partition").alias("source_partition"),
        F.col("msg_offset").alias("source_offset"),
        F.when(ok, F.col("msg_text")).alias("raw_payload"),
        F.col("received_at").alias("ingestion_timestamp"),
        F.when(ok, quality_flags(F.col("payload"), as_of, event)).alias("data_quality_flags"),
        F.when(ok, F.lit(BRONZE_STAGE)).alias("processing_stage"),
        F.when(ok, latency_ms(F.col("payload"), F.col("received_at"), event)).alias("latency_ms"),
        F.when(~ok, F.col("msg_value")).alias("raw_value"),
        F.col("reject_reason").alias("reason"),
        F.when(ok, F.lit(BRONZE_OUTCOME)).otherwise(F.lit(REJECTED_OUTCOME)).alias("outcome"),
    )


# --- dead letters -----------------------------------------------------------------------------

def untyped_reason(payload: Column, money: Column | None = None, event: Column | None = None) -> Column:
    """Why an accepted payload cannot be typed, or null; ``money`` and ``event`` are its typed values if known."""
    money = P.amount_money(payload) if money is None else money
    event = P.event_time(payload) if event is None else event
    return (F.when(money.isNull() & ~P.is_missing(payload, "amount"), F.lit(P.UNCASTABLE_AMOUNT))
            .when(event.isNull() & ~P.is_missing(payload, "timestamp"), F.lit(P.UNCASTABLE_TIMESTAMP)))


def dead_letters(parsed: DataFrame) -> DataFrame:
    """Every message that cannot be ingested or typed, with its raw bytes and a reason."""
    reason = F.coalesce(F.col("reject_reason"), untyped_reason(F.col("payload")))
    return (parsed.select("topic_partition", "msg_offset", F.col("msg_value").alias("raw_value"),
                          "received_at", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


# --- republishing -----------------------------------------------------------------------------

ENCODE_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def encode_transactions(typed: DataFrame, key: str = "user_id") -> DataFrame:
    """Typed rows as keyed UTF-8 JSON messages; null members are omitted.

    Expects the typed payload fields plus ``is_fraud_simulated`` and keeps
    ``topic_partition`` / ``msg_offset`` for lineage.
    """
    body = F.struct(*[F.col(f) for f in P.PAYLOAD_FIELDS])
    value = F.to_json(body, {"timestampNTZFormat": ENCODE_TS_FORMAT, "ignoreNullFields": "true"})
    return typed.select("topic_partition", "msg_offset", F.col(key).cast("string").alias("key"),
                        F.encode(value, "UTF-8").alias("value"))
