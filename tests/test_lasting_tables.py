"""Jobs that keep tables from run to run build on what the run before left."""

import datetime as dt

from helpers import messages, payload
from pyspark.sql import functions as F

from txnlens.operators import enrich, erasure, ingest
from txnlens.plans import jobs
from txnlens.plans.lake import Lake

DAILY = "summary_date date, " + ", ".join(f"{c} {t}" for c, t in {
    "total_transactions": "bigint", "fraud_transactions": "bigint", "fraud_rate": "decimal(5,2)",
    "total_amount": "decimal(15,2)", "fraud_amount": "decimal(15,2)", "avg_risk_score": "decimal(5,2)",
    "top_fraud_location": "string", "top_fraud_hour": "int", "unique_users_affected": "bigint",
    "updated_at": "timestamp_ntz"}.items())


def test_profiles_are_appended(spark, data_dir, scratch):
    root, table = f"{data_dir}/sf0.001", f"{scratch}/profiles"
    days = [dt.date(2024, 1, 3), dt.date(2024, 1, 2)]
    history = jobs.bronze_profile_history(spark, root, days, table).orderBy("profile_date").collect()
    arrived = Lake(spark, root).bronze().groupBy(F.to_date("ingestion_timestamp").alias("d")).count()
    arrived = {r["d"]: r["count"] for r in arrived.collect()}
    assert [r["total_records"] for r in history] == [
        sum(n for d, n in arrived.items() if d <= day) for day in sorted(days)]
    assert jobs.bronze_profile_snapshot(spark, root, table=table).count() == 3


def test_upserts_and_logs_keep_their_table(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    jobs.upsert_daily_summary(spark, root, "2024-01-29 12:00:00", f"{scratch}/daily")
    both = jobs.upsert_daily_summary(spark, root, table=f"{scratch}/daily")
    stamps = {r["summary_date"]: r["updated_at"] for r in both.collect()}
    assert stamps[dt.date(2024, 1, 29)] == dt.datetime(2024, 1, 29, 12)
    assert stamps[dt.date(2024, 1, 30)] == dt.datetime(2024, 1, 30, 23, 59, 59)
    n = jobs.write_outlier_log(spark, root, table=f"{scratch}/log").count()
    assert jobs.write_outlier_log(spark, root, table=f"{scratch}/log").count() == n


def test_merged_sources_hold_each_transaction_once(spark):
    when = [dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)]
    rows = [("topic", 1, 5, None, None, "a", when[1]), ("batch", 0, 1, 7, 0, "a", when[1]),
            ("batch", 9, 9, 7, 2, "b", when[0]), ("batch", 0, 0, 7, 3, "b", when[0]), ("topic", 0, 0, None, None, "b", when[1]),
            ("topic", 0, 1, None, None, None, when[0]), ("batch", 0, 1, 8, 0, None, when[0])]
    df = spark.createDataFrame(rows, "source string, source_partition int, source_offset bigint, batch_id bigint, "
                                     "position int, transaction_id string, bronze_ingestion_time timestamp_ntz")
    got = {(r["transaction_id"], r["source"], r["position"]) for r in enrich.dedupe_sources(df).collect()}
    assert got == {("a", "topic", None), ("b", "batch", 2), (None, "topic", None), (None, "batch", 0)}


def test_messages_of_a_user(spark):
    # Made-up messages: named in the payload, only by key, by neither, and a rejected one with a key.
    values = [("k", payload(user_id="USER_1")), ("user_1", payload(user_id=...)), ("USER_1", payload(user_id="other")),
              ("USER_1", b"{bad"), (None, None), ("USER_12", payload(user_id=None))]
    df = messages(spark, [v for _, v in values]).drop("msg_key")
    keys = spark.createDataFrame([(k, key) for k, (key, _) in enumerate(values)], "msg_offset long, msg_key string")
    parsed = ingest.parse_messages(df.join(keys, "msg_offset"))
    assert sorted(r["msg_offset"] for r in erasure.messages_of(parsed, ["User_1"]).collect()) == [0, 1, 3]


def test_second_erasure_finds_nothing(spark, data_dir, scratch):
    first, second = ({r["table_name"]: r for r in jobs.erase_user_data(
        spark, f"{data_dir}/sf0.001", tables_at=scratch).collect()} for _ in range(2))
    assert first["bronze"]["rows_erased"] > 0 and first["silver"]["rows_erased"] > 0
    for name, row in second.items():
        assert row["rows_erased"] == 0 and row["rows_before"] == first[name]["rows_left"]
