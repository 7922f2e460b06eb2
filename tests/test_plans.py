"""Physical-plan checks: one JSON parse per row, no Python evaluation on the hot path,
time filters and column pruning reaching the scan, and partial aggregation."""

import datetime as dt

from helpers import messages, payload
from txnlens.operators import enrich, ingest, marts, outliers
from txnlens.plans.lake import Lake
from txnlens.sources import storage, tables

AS_OF = "2024-01-30 23:59:59"


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_bronze_parses_each_message_once(spark):
    bronze = ingest.to_bronze(ingest.parse_messages(messages(spark, [payload(), b"[1]"])), AS_OF)
    p = plan(bronze.filter("size(data_quality_flags) >= 0"))
    assert p.count("parseJson") == 1
    assert "PythonUDF" not in p and "EvalPython" not in p


def test_silver_parses_once_without_python(spark, scratch):
    msgs = messages(spark, [payload(), payload(amount=0.2)])
    ingest.to_bronze(ingest.parse_messages(msgs), AS_OF).write.parquet(f"{scratch}/bronze")
    silver = enrich.to_silver(spark.read.parquet(f"{scratch}/bronze"), AS_OF)
    p = plan(silver)
    assert p.count("parseJson") == 1
    assert "EvalPython" not in p


def test_lookback_filter_and_pruning_reach_the_scan(spark, scratch):
    rows = [(0, 1, "T", "u", 5, "A", dt.datetime(2024, 1, 29), True, 10, 1)]
    spark.createDataFrame(rows, "source_partition int, source_offset bigint, transaction_id string, user_id string, "
                                "amount int, location string, timestamp timestamp_ntz, is_fraud boolean, "
                                "risk_score int, hour_of_day int").write.parquet(f"{scratch}/silver")
    silver = spark.read.parquet(f"{scratch}/silver")
    p = plan(marts.location_risk(silver, AS_OF))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp," in p
    assert "ReadSchema: struct<amount:int,location:string,timestamp:timestamp_ntz,is_fraud:boolean>" in p
    assert "partial_count" in p


def test_zscore_statistics_are_partially_aggregated_and_broadcast(spark, scratch):
    rows = [(0, i, f"T{i}", "u", 5 + i, "A", False, dt.datetime(2024, 1, 29)) for i in range(5)]
    spark.createDataFrame(rows, "source_partition int, source_offset bigint, transaction_id string, user_id string, "
                                "amount int, location string, is_fraud boolean, timestamp timestamp_ntz"
                          ).write.parquet(f"{scratch}/silver")
    p = plan(outliers.user_zscores(spark.read.parquet(f"{scratch}/silver"), AS_OF))
    assert "partial_stddev_samp" in p or "partial_avg" in p
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p


def test_enriched_rows_come_from_the_log_in_one_pass(spark, scratch, monkeypatch):
    log = messages(spark, [payload(), payload(amount=0.2), payload(amount="much"), b"[1]"])
    log.write.parquet(tables.table_path(scratch, tables.MESSAGES))
    written = []
    new_folder = storage.new_folder
    monkeypatch.setattr(storage, "new_folder", lambda s, name: written.append(name) or new_folder(s, name))
    direct = Lake(spark, scratch, AS_OF)
    rows = direct.enriched().collect()
    assert written == ["enriched"] and {r["outcome"] for r in rows} == {"silver", "filtered", "untyped"}
    stored = enrich.enrichment_outcomes(direct.bronze(), direct.as_of).select(*direct.enriched().columns)
    assert sorted(map(str, stored.collect())) == sorted(map(str, rows))
    assert written == ["enriched", "ingest"]
