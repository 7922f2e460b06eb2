"""Jobs over one folder of input tables, each ``(spark, root) -> DataFrame``.

``root`` holds ``txn_messages``, ``flush_batches``, ``query_history`` and the
saved gold tables as ``<name>.parquet``.  Jobs that maintain tables write them
under the shared work folder and return what they wrote, read back.  The
as-of time defaults to the end of the event span so that lookbacks over
the sample data are not empty; pass ``as_of=None`` for the clock.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.functions.masking import mask_card, mask_card_strict, mask_ip, mask_name
from txnlens.functions.rules import quality_score
from txnlens.functions.times import as_of_time, ntz
from txnlens.operators import (analysis, audit, batches, drift, enrich, erasure, habits, health, ingest, marts, outliers,
                               profile, ranks, reconcile, rescore, rings, stats, summaries, views)
from txnlens.plans.lake import DEFAULT_AS_OF, Lake
from txnlens.sources import storage, tables

PII_COLUMNS = ("name", "credit_card", "ip_address")

_log = logging.getLogger("txnlens.jobs")


def _lake(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> Lake:
    return Lake(spark, root, as_of)


def _written(df: DataFrame, folder: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to ``folder`` and read it back; its schema is passed on, as no rows leave no files."""
    writer = df.write.mode("errorifexists")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


# --- ingest -----------------------------------------------------------------------------------

def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Accepted messages with their JSON payload text and lineage."""
    return ingest.decode_messages(_lake(spark, root).messages())


def dead_letter_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages that cannot be ingested or typed, written to their own folder."""
    lake = _lake(spark, root)
    return _written(ingest.dead_letters(lake.parsed()), storage.new_folder(spark, "dead_letters"))


def missing_field_flags(spark: SparkSession, root: str) -> DataFrame:
    return ingest.missing_field_flags(_lake(spark, root).parsed_accepted())


def amount_flags(spark: SparkSession, root: str) -> DataFrame:
    return ingest.amount_flags(_lake(spark, root).parsed_accepted())


def timestamp_flags(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    lake = _lake(spark, root, as_of)
    return ingest.timestamp_flags(lake.parsed_accepted(), lake.as_of)


def ingest_latency_per_message(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_latency(_lake(spark, root).parsed_accepted())


def ingest_stats(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_stats(_lake(spark, root).messages())


def ingest_messages_to_bronze(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Bronze table from the message log; rejects land in the same pass as dead letters.

    The number of rejected messages, per reason, is logged.
    """
    lake = _lake(spark, root, as_of)
    bronze = lake.bronze()
    counts = {r["reason"]: r["n"] for r in lake.rejected().groupBy("reason").agg(F.count(F.lit(1)).alias("n")).collect()}
    _log.info("bronze ingest of %s: rejected messages by reason %s", root, counts)
    return bronze


def unnest_flush_batches(spark: SparkSession, root: str) -> DataFrame:
    return batches.unnest_flush_batches(tables.read_flush_batches(spark, root))


def load_flush_batches_to_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows from the older loader's batches, appended to a bronze folder.

    Bodies that are not JSON arrays and envelopes without an object payload are
    skipped; their numbers are logged.
    """
    raw = tables.read_flush_batches(spark, root)
    unnested = batches.unnest_flush_batches(raw)
    folder = storage.new_folder(spark, "bronze_from_batches")
    storage.append_table(batches.flush_batches_to_bronze(unnested), folder)
    skipped = batches.flush_batch_counts(raw, unnested).first()
    _log.info("loaded batches of %s: skipped %d bodies and %d envelopes", root,
              skipped["skipped_bodies"], skipped["skipped_envelopes"])
    return spark.read.parquet(folder)


def encode_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Typed transactions re-serialised as keyed JSON messages, written to a folder."""
    typed = _lake(spark, root).typed_ok()
    return _written(ingest.encode_transactions(typed), storage.new_folder(spark, "encoded_messages"))


# --- enrichment -------------------------------------------------------------------------------

def extract_payload_fields(spark: SparkSession, root: str) -> DataFrame:
    return enrich.extract_payload_fields(_lake(spark, root).parsed_accepted())


def positive_amount_filter(spark: SparkSession, root: str) -> DataFrame:
    return _lake(spark, root).kept().select("topic_partition", "msg_offset", "amount")


def fraud_rule_labels(spark: SparkSession, root: str) -> DataFrame:
    return enrich.scored(_lake(spark, root).kept()).select("topic_partition", "msg_offset", "is_fraud", "fraud_reason")


def amount_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    return enrich.scored(_lake(spark, root).kept()).select("topic_partition", "msg_offset", "risk_score")


def location_risk_levels(spark: SparkSession, root: str) -> DataFrame:
    return enrich.scored(_lake(spark, root).kept()).select(
        "topic_partition", "msg_offset", "location", "location_risk_level")


def event_time_parts(spark: SparkSession, root: str) -> DataFrame:
    return enrich.scored(_lake(spark, root).kept()).select(
        "topic_partition", "msg_offset", "hour_of_day", "day_of_week")


def row_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    return _lake(spark, root).bronze().select(
        "source_partition", "source_offset", quality_score(F.col("data_quality_flags")).alias("data_quality_score"))


def amount_only_scoring(spark: SparkSession, root: str) -> DataFrame:
    return enrich.amount_only_scoring(_lake(spark, root).typed_ok())


def bronze_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """The enriched table; untypeable rows land as dead letters in the same pass."""
    return _lake(spark, root).silver()


def dedupe_transactions(spark: SparkSession, root: str) -> DataFrame:
    return enrich.dedupe_transactions(_lake(spark, root).silver())


def merge_sources_to_silver(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Topic messages and the older loader's batches in one enriched table, each transaction once.

    Rows of either source that can't be typed are kept beside the table as dead letters.
    """
    lake = _lake(spark, root, as_of)
    loaded = batches.flush_batches_to_bronze(batches.envelopes(tables.read_flush_batches(spark, root)), "sent")
    out = storage.new_folder(spark, "merged_silver")
    place = ("source", "batch_id", "position")
    enriched = _written(enrich.enrichment_outcomes(enrich.merged_sources(lake.bronze(), loaded), lake.as_of, place),
                        f"{out}/enriched", "outcome")
    silver = enriched.where(F.col("outcome") == F.lit(enrich.SILVER_OUTCOME))
    columns = ["source", "source_partition", "source_offset", "batch_id", "position", *enrich.SILVER_COLUMNS[2:]]
    return _written(enrich.dedupe_sources(silver.select(*columns)), f"{out}/silver")


def rescore_days(spark: SparkSession, root: str, dates=tuple(f"2024-01-{d}" for d in range(24, 31)),
                 table: str | None = None) -> DataFrame:
    """Apply the amount-only fraud rules to some days of the enriched table and report what changed.

    The table lies at ``table``, partitioned by event date; one that isn't there yet starts with
    the enriched rows of the message log.
    """
    folder = table or storage.new_folder(spark, "silver_by_day")
    silver = rescore.by_day(_lake(spark, root).silver())
    if not storage.exists(spark, folder):
        storage.replace_partitions(silver, folder, rescore.DAY)
    return rescore.rescore(spark, folder, silver.schema, dates)


# --- gold -------------------------------------------------------------------------------------

def daily_fraud_summary(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    lake = _lake(spark, root, as_of)
    return marts.daily_summary(lake.silver(), lake.as_of)


def backfill_daily_summary(spark: SparkSession, root: str, from_date="2024-01-01",
                           to_date="2024-01-30") -> DataFrame:
    return marts.backfill_daily_summary(_lake(spark, root).silver(), from_date, to_date)


def hourly_fraud_trends(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    lake = _lake(spark, root, as_of)
    return marts.hourly_trends(lake.silver(), lake.as_of)


def location_fraud_risk(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    lake = _lake(spark, root, as_of)
    return marts.location_risk(lake.silver(), lake.as_of)


def _upsert_snapshot(spark, saved: DataFrame, updates: DataFrame, keys, name: str, table: str | None,
                     null_safe=False) -> DataFrame:
    """Merge into the table at ``table``, which starts as ``saved``; without ``table``, into a new one."""
    folder = table or storage.new_folder(spark, name)
    current = storage.read_snapshot(spark, folder)
    merged = marts.upsert(saved if current is None else current, updates, list(keys), null_safe)
    storage.write_snapshot(merged, folder)
    return storage.read_snapshot(spark, folder)


def daily_updates(lake: Lake) -> DataFrame:
    return marts.stamp(marts.daily_summary(lake.silver(), lake.as_of), "updated_at", lake.as_of)


def hourly_updates(lake: Lake) -> DataFrame:
    return marts.hourly_trends(lake.silver(), lake.as_of, align=True)


def location_updates(lake: Lake) -> DataFrame:
    return marts.stamp(marts.location_risk(lake.silver(), lake.as_of), "last_updated", lake.as_of)


def upsert_daily_summary(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, table: str | None = None) -> DataFrame:
    lake = _lake(spark, root, as_of)
    return _upsert_snapshot(spark, lake.table(tables.DAILY_SUMMARY), daily_updates(lake), ["summary_date"],
                            "gold_daily_summary", table)


def upsert_hourly_trends(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, table: str | None = None) -> DataFrame:
    lake = _lake(spark, root, as_of)
    return _upsert_snapshot(spark, lake.table(tables.HOURLY_TRENDS), hourly_updates(lake), ["hour_start"],
                            "gold_hourly_trends", table)


def upsert_location_risk(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, table: str | None = None) -> DataFrame:
    lake = _lake(spark, root, as_of)
    return _upsert_snapshot(spark, lake.table(tables.LOCATION_RISK), location_updates(lake), ["location"],
                            "gold_location_risk", table, null_safe=True)


def compliance_eda_view(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Enriched rows joined to the merged daily fraud rate and location risk level."""
    lake = _lake(spark, root, as_of)
    daily = marts.upsert(lake.table(tables.DAILY_SUMMARY), daily_updates(lake), ["summary_date"])
    locations = marts.upsert(lake.table(tables.LOCATION_RISK), location_updates(lake), ["location"], null_safe=True)
    return marts.compliance_view(lake.silver(), daily, locations)


def end_to_end_location_risk(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Messages -> bronze -> silver -> seven-day location risk, writing every layer.

    Two passes over the data, each parsing JSON once: the log becomes bronze rows
    and decode rejects (one write partitioned by outcome), and bronze becomes
    silver rows and enrichment dead letters (likewise).
    """
    lake = _lake(spark, root, as_of)
    out = storage.new_folder(spark, "end_to_end")
    ingested = _written(ingest.message_outcomes(lake.messages(), lake.as_of), f"{out}/ingest", "outcome")
    bronze = ingest.bronze_columns(ingested.where(F.col("outcome") == F.lit(ingest.BRONZE_OUTCOME)))
    silver = enrich.silver_rows(_written(enrich.enrichment_outcomes(bronze, lake.as_of), f"{out}/enriched", "outcome"))
    storage.write_snapshot(marts.location_risk(silver, lake.as_of), f"{out}/location_risk")
    return storage.read_snapshot(spark, f"{out}/location_risk")


# --- profiling --------------------------------------------------------------------------------

def bronze_basic_stats(spark: SparkSession, root: str) -> DataFrame:
    return profile.basic_stats(_lake(spark, root).bronze_with_payload())


def bronze_null_percentages(spark: SparkSession, root: str) -> DataFrame:
    return profile.null_percentages(_lake(spark, root).bronze_with_payload())


def bronze_amount_distribution(spark: SparkSession, root: str) -> DataFrame:
    return profile.amount_distribution(_lake(spark, root).bronze_with_payload())


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return profile.approx_amount_quantiles(_lake(spark, root).bronze_with_payload())


def bronze_location_totals(spark: SparkSession, root: str) -> DataFrame:
    return profile.location_totals(_lake(spark, root).bronze_with_payload())


def top_locations(spark: SparkSession, root: str) -> DataFrame:
    return profile.top_locations(_lake(spark, root).bronze_with_payload())


def top_locations_array(spark: SparkSession, root: str) -> DataFrame:
    return profile.top_locations_array(_lake(spark, root).bronze_with_payload())


def bronze_flag_summary(spark: SparkSession, root: str) -> DataFrame:
    return profile.flag_summary(_lake(spark, root).bronze())


def _profile_members(lake: Lake) -> DataFrame:
    return _written(profile.profile_members(lake.bronze_with_payload()), storage.new_folder(lake.spark, "profile_members"))


def bronze_profile_snapshot(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, table: str | None = None) -> DataFrame:
    """Today's profile row, appended to the profile history at ``table`` (by default a new one)."""
    lake = _lake(spark, root, as_of)
    folder = table or storage.new_folder(spark, "bronze_data_profile")
    storage.append_table(profile.profile_snapshot(_profile_members(lake), lake.as_of), folder)
    return spark.read.parquet(folder)


def bronze_profile_history(spark: SparkSession, root: str, dates=None, table: str | None = None) -> DataFrame:
    """One profile per date, each of the raw table as it stood at the end of that day.

    ``dates`` defaults to every date on which messages arrived.  The JSON texts are parsed once
    for all dates; each date's row is appended to the lasting profile table at ``table``.
    """
    members = _profile_members(_lake(spark, root))
    if dates is None:
        dates = [r[0] for r in members.select(F.to_date("ingestion_timestamp").alias("d")).distinct().orderBy("d").collect()]
    folder = table or storage.new_folder(spark, "bronze_data_profile")
    for date in sorted(as_of_time(str(d)).date() for d in dates):
        night = dt.datetime.combine(date, dt.time(23, 59, 59))
        arrived = members.where(F.col("ingestion_timestamp") < ntz(night + dt.timedelta(seconds=1)))
        storage.append_table(profile.profile_snapshot(arrived, night), folder)
    return storage.read_if_any(spark, profile.SNAPSHOT_SCHEMA, folder)


def quality_expectations(spark: SparkSession, root: str) -> DataFrame:
    return profile.quality_expectations(_lake(spark, root).bronze_with_payload())


# --- masking ----------------------------------------------------------------------------------

def _masked_column(spark, root, column, mask, out):
    return _lake(spark, root).silver().select("source_partition", "source_offset", mask(F.col(column)).alias(out))


def mask_cards(spark: SparkSession, root: str) -> DataFrame:
    return _masked_column(spark, root, "credit_card", mask_card, "masked_card")


def mask_names(spark: SparkSession, root: str) -> DataFrame:
    return _masked_column(spark, root, "name", mask_name, "masked_name")


def mask_ips(spark: SparkSession, root: str) -> DataFrame:
    return _masked_column(spark, root, "ip_address", mask_ip, "masked_ip")


def strict_card_masks(spark: SparkSession, root: str) -> DataFrame:
    return _masked_column(spark, root, "credit_card", mask_card_strict, "masked_card")


def role_masked_view(spark: SparkSession, root: str, role: str | None = "FRAUD_ANALYST") -> DataFrame:
    return views.role_masked_view(_lake(spark, root).silver(), role)


def masking_sample(spark: SparkSession, root: str, role: str | None = "FRAUD_ANALYST", n: int = 10) -> DataFrame:
    return views.masking_sample(_lake(spark, root).silver(), role, n)


def masked_exports_by_role(spark: SparkSession, root: str, roles=views.EXPORT_ROLES) -> DataFrame:
    """One masked copy per role, written as one folder per role."""
    back = _written(views.masked_exports(_lake(spark, root).silver(), roles), storage.new_folder(spark, "masked_exports"), "role")
    return back.select("role", "source_partition", "source_offset", "transaction_id", "name", "credit_card",
                       "ip_address", "location")


def erase_user_data(spark: SparkSession, root: str, user_ids=("USER_987654",), tables_at: str | None = None) -> DataFrame:
    """Rewrite the raw, enriched, dead-letter and outlier tables without some customers' rows.

    The tables lie in the folder ``tables_at``; one that isn't there yet starts with the rows that
    the message log gives it.  Returns how many rows each had, lost and kept.  Readers see the new
    snapshot at once.  Replaced snapshots still hold the erased rows: those that this run wrote are
    deleted, the paths of older ones are logged for the storage's own clean-up.
    """
    lake = _lake(spark, root)
    base = (tables_at or storage.new_folder(spark, "erasure")).rstrip("/")
    erased = storage.new_folder(spark, "erased_messages")
    gone = _written(erasure.messages_of(lake.parsed(), user_ids), erased)
    starts = {
        "bronze": lake.bronze, "dead_letters": lambda: ingest.dead_letters(lake.parsed()), "silver": lake.silver,
        "outlier_log": lambda: outliers.outlier_log_rows(outliers.outliers(_scores(spark, root)), lake.as_of)}
    report = []
    for name, start in starts.items():
        folder = f"{base}/{name}"
        replaced = storage.latest_snapshot(spark, folder)
        own = storage.write_snapshot(start(), folder) if replaced is None else None
        table = storage.read_snapshot(spark, folder)
        if name == "outlier_log":  # only rows with a user are ever outliers
            left = table.where(~erasure.is_listed(F.col("user_id"), user_ids))
        elif name == "dead_letters":
            left = erasure.without_messages(table, gone, "topic_partition", "msg_offset")
        else:
            left = erasure.without_messages(table, gone)
        storage.write_snapshot(left, folder)
        before, after = table.count(), storage.read_snapshot(spark, folder).count()
        report.append((name, before, before - after, after))
        if own is not None:
            storage.delete_folder(spark, own)
        elif after < before:
            _log.warning("erased customers' rows are still in the replaced snapshot %s", replaced)
    storage.delete_folder(spark, erased)
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_erased bigint, rows_left bigint")


# --- audit ------------------------------------------------------------------------------------

def query_log_window(spark: SparkSession, root: str, start="2024-01-30 00:00:00", end=None) -> DataFrame:
    return audit.query_log_window(tables.read_query_history(spark, root), start, end)


def sensitive_query_filter(spark: SparkSession, root: str, include=audit.PII_PATTERNS, exclude=()) -> DataFrame:
    return audit.sensitive_queries(tables.read_query_history(spark, root), include, exclude).select(*audit.TRAIL_COLUMNS)


def pii_access_trail(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return audit.pii_access_trail(tables.read_query_history(spark, root), as_of)


def sensitive_access_by_day(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return audit.sensitive_access_by_day(tables.read_query_history(spark, root), as_of)


def compliance_audit_report(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The 24-hour access report, saved as a JSON document and returned as one row."""
    report = audit.compliance_report(tables.read_query_history(spark, root), as_of)
    folder = storage.new_folder(spark, "compliance_report")
    storage.write_json_report(report, folder)
    return spark.read.schema(report.schema).json(folder)


# --- outliers ---------------------------------------------------------------------------------

def _scores(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    lake = _lake(spark, root, as_of)
    return outliers.user_zscores(lake.silver(), lake.as_of)


def user_amount_zscores(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _scores(spark, root, as_of)


def amount_outliers(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return outliers.outliers(_scores(spark, root, as_of))


def outlier_rate(spark: SparkSession, root: str) -> DataFrame:
    return outliers.outlier_rate(_scores(spark, root))


def outliers_by_label(spark: SparkSession, root: str) -> DataFrame:
    return outliers.outliers_by_label(outliers.outliers(_scores(spark, root)))


def zscore_histogram(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    return stats.histogram(_scores(spark, root), "z_score", bins)


def amount_box_stats(spark: SparkSession, root: str) -> DataFrame:
    scored = _scores(spark, root).withColumn("is_outlier", F.abs(F.col("z_score")) > F.lit(outliers.SIGMA))
    return stats.box_stats(scored, "amount", ["is_outlier"])


def outlier_hotspots(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return outliers.outlier_hotspots(outliers.outliers(_scores(spark, root)), k)


def priority_outliers(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return outliers.priority_outliers(outliers.outliers(_scores(spark, root)), k)


def outlier_alert(spark: SparkSession, root: str, threshold: int = outliers.ALERT_THRESHOLD) -> DataFrame:
    return outliers.outlier_alert(outliers.outliers(_scores(spark, root)), threshold)


def write_outlier_log(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, table: str | None = None) -> DataFrame:
    """Replace the outlier log at ``table`` (by default a new one) with this run's outliers."""
    found = outliers.outliers(_scores(spark, root, as_of))
    folder = table or storage.new_folder(spark, "silver_outlier_log")
    storage.write_snapshot(outliers.outlier_log_rows(found, as_of), folder)
    return storage.read_snapshot(spark, folder)


def outlier_detection_run(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                          threshold: int = outliers.ALERT_THRESHOLD, table: str | None = None) -> DataFrame:
    """Score, keep outliers, replace the log, and raise the alert with the top five when it fires."""
    found = storage.checkpoint(outliers.outliers(_scores(spark, root, as_of)))
    folder = table or storage.new_folder(spark, "silver_outlier_log")
    storage.write_snapshot(outliers.outlier_log_rows(found, as_of), folder)
    alert = outliers.outlier_alert(found, threshold).first()
    if alert is not None and alert["alert"]:
        top = [r.asDict() for r in outliers.priority_outliers(found, 5).collect()]
        _log.warning(
            "outlier alert: %d outliers (threshold %d); largest: %s", alert["outlier_count"], threshold, top)
    return storage.read_snapshot(spark, folder)


# --- analysis ---------------------------------------------------------------------------------

def feature_correlations(spark: SparkSession, root: str) -> DataFrame:
    return analysis.feature_correlations(_lake(spark, root).silver())


def fraud_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Train the fraud classifier on the enriched table; one row of held-out metrics."""
    _, metrics = analysis.fraud_classifier(_lake(spark, root).silver())
    return metrics


def fraud_classifier_metrics(spark: SparkSession, root: str, split="2024-01-24 00:00:00",
                             until=DEFAULT_AS_OF) -> DataFrame:
    """Train on transactions before ``split`` and measure on those from then up to ``until``."""
    rows = analysis.labelled_features(dedupe_transactions(spark, root)).where(F.col("timestamp") <= ntz(as_of_time(until)))
    rows = _written(rows, storage.new_folder(spark, "fraud_features"))
    early = F.col("timestamp") < ntz(as_of_time(split))
    return analysis.evaluate_fraud_model(rows.where(early), rows.where(~early))[1]


# --- health -----------------------------------------------------------------------------------

def load_test_reconcile(spark: SparkSession, root: str, sent=None, target=None, seconds: float = 130.0) -> DataFrame:
    lake = _lake(spark, root)
    return health.reconcile_layers(lake.messages(), lake.bronze_with_payload(), lake.silver(), sent, target, seconds)


# --- reconciliation ---------------------------------------------------------------------------

def resend_report(spark: SparkSession, root: str) -> DataFrame:
    """Messages resent byte for byte, per date of first receipt."""
    return reconcile.resend_report(_lake(spark, root).messages())


def duplicate_flush_batches(spark: SparkSession, root: str) -> DataFrame:
    """Loader batches landed more than once, each later landing with its original."""
    return reconcile.duplicate_batches(tables.read_flush_batches(spark, root))


def gold_daily_drift(spark: SparkSession, root: str) -> DataFrame:
    """Saved daily summaries compared with the same dates recomputed from the enriched table."""
    lake = _lake(spark, root)
    return reconcile.gold_drift(lake.table(tables.DAILY_SUMMARY), lake.silver())


def loader_offset_runs(spark: SparkSession, root: str) -> DataFrame:
    """Show where the older loader lost messages: unbroken runs of landed offsets per partition."""
    return batches.offset_runs(unnest_flush_batches(spark, root))


def hourly_fraud_spikes(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Find hours whose fraud rate jumped above its level of the preceding week."""
    return marts.fraud_spikes(_lake(spark, root, as_of).silver(), as_of)


def masking_exposure_audit(spark: SparkSession, root: str, roles=views.EXPORT_ROLES) -> DataFrame:
    """Count the personal values that each reader role can still read in full."""
    return views.exposure_audit(_lake(spark, root).silver(), roles)


# --- watching and comparing -------------------------------------------------------------------

def raw_profile_drift(spark: SparkSession, root: str, threshold: float = drift.THRESHOLD) -> DataFrame:
    """Warn when a day's raw data looks different from that of the week before."""
    return drift.profile_drift(_lake(spark, root).bronze_with_payload(), threshold=threshold)


def feature_rank_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Correlate transaction features by rank, so that a few huge amounts don't hide how they move."""
    return ranks.rank_correlations(_lake(spark, root).silver())


def fraud_threshold_curve(spark: SparkSession, root: str) -> DataFrame:
    """What the amount rule would catch, and at which price, for every possible threshold."""
    typed = enrich.with_typed(_lake(spark, root).bronze_with_payload()).where("untyped_reason is null")
    rows = enrich.positive_amounts(typed).select(
        "source_partition", "source_offset", "transaction_id", "amount", F.col("is_fraud_simulated").alias("labelled"),
        F.col("ingestion_timestamp").alias("bronze_ingestion_time"))
    return ranks.threshold_curve(enrich.dedupe_transactions(rows))


def busiest_sources(spark: SparkSession, root: str, share: float = 0.001, floor: float = 0.0005) -> DataFrame:
    """Customers, devices, addresses and merchants behind more than ``share`` of all transactions."""
    return summaries.busiest(_lake(spark, root).silver(), ("user_id", "device_id", "ip_address", "merchant"), share, floor)


def rolling_week_report(spark: SparkSession, root: str, first="2024-01-01", last="2024-01-30") -> DataFrame:
    """Active and returning customers and typical amounts of each week, from stored daily summaries."""
    daily = _written(summaries.daily_summaries(_lake(spark, root).silver()), storage.new_folder(spark, "daily_sketches"))
    return summaries.rolling_report(daily, first, last)


def recent_habit_scores(spark: SparkSession, root: str, half_life: float = habits.HALF_LIFE_DAYS, days_per_run: int = 31,
                        table: str | None = None) -> DataFrame:
    """Score transactions against their customer's habits, which each run brings up to date.

    Habits and scores lie at ``table``; days up to the last one that the habits know are done.  The
    rest is taken ``days_per_run`` days at a time, which changes no score.
    """
    known = ("source_partition", "source_offset", "user_id", "amount", "timestamp")
    rows = dedupe_transactions(spark, root).where("user_id is not null and timestamp is not null").select(*known)
    rows = _written(rows, storage.new_folder(spark, "habit_rows"))
    folder = table or storage.new_folder(spark, "habits")
    run = F.floor(F.date_diff(F.to_date("timestamp"), F.lit("1970-01-01").cast("date")) / days_per_run)
    for (number,) in rows.select(run.alias("run")).distinct().orderBy("run").collect():
        kept = storage.read_snapshot(spark, f"{folder}/habits")
        kept = spark.createDataFrame([], habits.SCHEMA) if kept is None else kept
        done = kept.agg(F.max("day")).first()[0]
        new = rows.where((run == number) & (F.lit(True) if done is None else F.to_date("timestamp") > F.lit(done)))
        if new.isEmpty():
            continue
        parts = storage.checkpoint(habits.daily_parts(new, kept))
        # Named by what the run builds on: one that is repeated after a failure replaces its own scores.
        habits.scores(new, parts, half_life).write.mode("overwrite").parquet(f"{folder}/scores/after={done or 'start'}")
        storage.write_snapshot(habits.updated(parts, half_life), f"{folder}/habits")
    return storage.read_if_any(spark, habits.SCORE_SCHEMA, f"{folder}/scores/after=*")


def fraud_rings(spark: SparkSession, root: str) -> DataFrame:
    """Rings of customers who share registered details, and what each cost in fraud; writes their members."""
    links = rings.shared_details(tables.read_table(spark, root, tables.ACCOUNT_DETAILS))
    members = _written(rings.rings(links), storage.new_folder(spark, "ring_members"))
    return rings.ring_report(members, dedupe_transactions(spark, root))


def unmasked_reads(spark: SparkSession, root: str, exempt=views.EXEMPT_ROLES) -> DataFrame:
    """Who read personal data without masks, by user, role and layer."""
    return audit.unmasked_reads(tables.read_query_history(spark, root), exempt)
