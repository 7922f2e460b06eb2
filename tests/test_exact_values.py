"""Stated outcomes for texts, numbers and groups at the edge of what a rule accepts."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from txnlens.functions import payload as P
from txnlens.functions.times import parse_iso_naive
from txnlens.operators import  enrich, ingest, marts, outliers, profile, stats
from txnlens.plans.lake import Lake
from txnlens.sources import storage

# Deliberately corrupted messages, made up for this test, and why each is rejected (None: accepted).
MESSAGES = {
    '{"amount":1}': None, ' {"a":"}{"} \n': None, '{"a":"],[1"}': None, "{}": None,
    '{"amount":1}}': P.INVALID_JSON, '{"amount":1},{"b":2}': P.INVALID_JSON, '{"amount":1} junk }': P.INVALID_JSON,
    '{"a":1}{"b":2}': P.INVALID_JSON, '{"a":1}],[{"b":2}': P.INVALID_JSON, "12 apples": P.INVALID_JSON,
    "[1] x": P.INVALID_JSON, '"a" b': P.INVALID_JSON, '{"a":NaN}': P.INVALID_JSON, '{"a":1,"a":2}': P.INVALID_JSON,
    "": P.INVALID_JSON, "{": P.INVALID_JSON, '{"a":1},"end"],[1': P.INVALID_JSON,
    "[1]": P.NOT_OBJECT, "7": P.NOT_OBJECT, "null": P.NOT_OBJECT, '"text"': P.NOT_OBJECT,
}


def test_message_acceptance(spark):
    rows = [(k, 0, None, t.encode(), dt.datetime(2024, 1, 1)) for k, t in enumerate(MESSAGES)]
    df = spark.createDataFrame(rows, "msg_offset long, topic_partition int, msg_key string, msg_value binary, "
                                     "received_at timestamp_ntz")
    got = {r["msg_text"]: r["reject_reason"] for r in ingest.parse_messages(df).collect()}
    assert got == MESSAGES


def test_only_decimal_numbers_are_amounts(spark):
    texts = ['"12.5"', '" -3e2 "', "7", '"NaN"', '"Infinity"', '"10d"', '"0x10p0"', '"1\\u0000"', "true", '""']
    df = spark.createDataFrame([(0, k, f'{{"amount":{t}}}', dt.datetime(2024, 1, 1), {}, "RAW") for k, t in enumerate(texts)],
                               "source_partition int, source_offset long, raw_payload string, "
                               "ingestion_timestamp timestamp_ntz, data_quality_flags map<string,string>, processing_stage string")
    assert sorted(r[0] for r in profile.amount_values(df).collect()) == [-300.0, 7.0, 12.5]


def test_numbers_in_text_fields_keep_their_digits(spark):
    sent = {"1.50": "1.50", "1e3": "1e3", "1" * 44: "1" * 44, "-7": "-7", '"9.10"': "9.10", "true": "true", "null": None}
    rows = [(0, k, '{"extra":{"user_id":4.20},"user_id": %s,"amount":5}' % t, dt.datetime(2024, 1, 1), {}, "RAW")
            for k, t in enumerate(sent)]
    df = spark.createDataFrame(rows, "source_partition int, source_offset long, raw_payload string, "
                                     "ingestion_timestamp timestamp_ntz, data_quality_flags map<string,string>, processing_stage string")
    got = enrich.to_silver(df, "2024-01-01").orderBy("source_offset").collect()
    assert [r["user_id"] for r in got] == list(sent.values())


def test_timestamp_with_a_trailing_newline(spark):
    df = spark.createDataFrame([("2024-01-01T10:00:00",), ("2024-01-01T10:00:00\n",)], "t string")
    assert [r[0] for r in df.select(parse_iso_naive(F.col("t"))).collect()] == [dt.datetime(2024, 1, 1, 10), None]


@pytest.mark.parametrize("in_memory", [100_000, 0])
def test_quantiles_of_a_null_group(spark, in_memory):
    df = spark.createDataFrame([(g, float(x)) for g in (None, "a") for x in range(11)], "g string, x double")
    assert stats.exact_quantiles(df, "x", [0.25, 0.5], ["g"], in_memory) == {(None,): [2.5, 5.0], ("a",): [2.5, 5.0]}


def test_compliance_view_keeps_one_row_per_transaction(spark, data_dir):
    silver = Lake(spark, f"{data_dir}/odd").silver()
    days = spark.createDataFrame([], "summary_date date, fraud_rate decimal(5,2)")
    places = spark.createDataFrame([("Jakarta", "LOW", dt.datetime(2024, 1, 1)), ("Jakarta", "HIGH", dt.datetime(2024, 1, 2))],
                                   "location string, risk_level string, last_updated timestamp_ntz")
    view = marts.compliance_view(silver, days, places)
    assert view.count() == silver.count()
    assert {r[0] for r in view.where("location = 'Jakarta'").select("location_risk_trend").distinct().collect()} == {"HIGH"}


def test_failed_read_is_not_an_absent_table(spark, scratch):
    assert storage.latest_snapshot(spark, f"{scratch}/none") is None
    with pytest.raises(AnalysisException):
        storage.read_json_if_any(spark, "a no_such_type", f"{scratch}/none")


def test_layers_follow_their_input(spark, data_dir, scratch):
    log = spark.read.parquet(f"{data_dir}/sf0.001/txn_messages.parquet").orderBy("received_at", "topic_partition", "msg_offset")
    log.limit(100).write.parquet(f"{scratch}/txn_messages.parquet")
    before = Lake(spark, scratch).bronze().count()
    log.limit(300).write.mode("append").parquet(f"{scratch}/txn_messages.parquet")
    assert Lake(spark, scratch).bronze().count() > 2 * before
