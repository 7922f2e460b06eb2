"""A new deployment starts with an empty message log; a broken sender fills it with rejected messages."""

import datetime as dt
import os

import pytest

from helpers import messages
from txnlens.plans import jobs
from txnlens.sources import tables

NO_ROWS = [
    "ingest_messages_to_bronze", "bronze_to_silver", "daily_fraud_summary", "hourly_fraud_trends", "location_fraud_risk",
    "backfill_daily_summary", "end_to_end_location_risk", "dedupe_transactions", "compliance_eda_view", "bronze_location_totals",
    "bronze_flag_summary", "top_locations", "amount_box_stats", "zscore_histogram", "user_amount_zscores", "outlier_hotspots",
    "write_outlier_log", "masked_exports_by_role", "masking_sample", "hourly_fraud_spikes", "bronze_profile_history",
]
ONE_ROW = {
    "bronze_basic_stats": (0, 0, 0, None, None),
    "bronze_amount_distribution": (None,) * 10,
    "approx_amount_quantiles": (None,) * 6,
    "outlier_rate": (0, 0, None),
    "outlier_alert": (0, False),
    "top_locations_array": ([],),
}


@pytest.fixture(scope="module", params=["empty", "rejected"])
def root(request, spark, data_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp(request.param))
    for name in (tables.DAILY_SUMMARY, tables.HOURLY_TRENDS, tables.LOCATION_RISK):
        os.symlink(tables.table_path(f"{data_dir}/odd", name), tables.table_path(folder, name))
    log = messages(spark, [] if request.param == "empty" else [b"oops", None, b"[1]"])
    log.write.parquet(tables.table_path(folder, tables.MESSAGES))
    return folder


@pytest.mark.parametrize("name", NO_ROWS)
def test_no_rows(spark, root, name):
    assert getattr(jobs, name)(spark, root).collect() == []


@pytest.mark.parametrize("name", ONE_ROW)
def test_one_row(spark, root, name):
    assert [tuple(r) for r in getattr(jobs, name)(spark, root).collect()] == [ONE_ROW[name]]


def test_shares_of_nothing_are_null(spark, root):
    assert {r["null_pct"] for r in jobs.bronze_null_percentages(spark, root).collect()} == {None}
    assert {r["correlation"] for r in jobs.feature_correlations(spark, root).collect()} == {None}


def test_profile_of_nothing(spark, root):
    r = jobs.bronze_profile_snapshot(spark, root).first()
    assert (r["profile_date"], r["total_records"], r["top_locations"]) == (dt.date(2024, 1, 30), 0, [])
    assert set(r["null_percentage"]) == set(r["amount_stats"]) == {None}


def test_saved_marts_stay(spark, root):
    saved = spark.read.parquet(tables.table_path(root, tables.DAILY_SUMMARY))
    assert jobs.upsert_daily_summary(spark, root).count() == saved.count()
