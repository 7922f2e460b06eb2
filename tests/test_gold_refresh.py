import datetime as dt
from decimal import Decimal

from txnlens.sources import storage
from txnlens.streaming import gold

SILVER = ("source_partition int, source_offset bigint, transaction_id string, user_id string, amount decimal(15,2), "
          "location string, timestamp timestamp_ntz, is_fraud boolean, risk_score decimal(5,2), hour_of_day int")


def silver(spark, times):
    rows = [(0, i, f"T{i}", "u", Decimal("10.00"), loc, ts, False, Decimal(10), ts.hour)
            for i, (loc, ts) in enumerate(times)]
    return spark.createDataFrame(rows, SILVER)


def tables(spark, root):
    return {name: sorted(map(tuple, storage.read_snapshot(spark, f"{root}/{name}").collect()), key=repr)
            for name in gold.GOLD_TABLES}


def test_refresh_is_idempotent_and_keeps_whole_hours(spark, scratch):
    times = [("A", dt.datetime(2024, 1, 29, 10, 5)), ("A", dt.datetime(2024, 1, 29, 10, 50)),
             (None, dt.datetime(2024, 1, 30, 9, 0)), ("B", dt.datetime(2024, 1, 30, 9, 30))]
    s = silver(spark, times)
    gold.refresh_gold(s, scratch, "2024-01-30 10:30:00")
    first = tables(spark, scratch)
    gold.refresh_gold(s, scratch, "2024-01-30 10:30:00")
    assert tables(spark, scratch) == first
    # A later refresh whose cutoff falls inside the 10:00 hour keeps that hour whole.
    gold.refresh_gold(s, scratch, "2024-01-30 10:40:00")
    hourly = {r["hour_start"]: r["total_transactions"]
              for r in storage.read_snapshot(spark, f"{scratch}/gold_hourly_fraud_trends").collect()}
    assert hourly[dt.datetime(2024, 1, 29, 10)] == 2
    locations = storage.read_snapshot(spark, f"{scratch}/gold_location_risk").collect()
    assert sorted((r["location"] or "", r["total_transactions"]) for r in locations) == [("", 1), ("A", 2), ("B", 1)]
    daily = storage.read_snapshot(spark, f"{scratch}/gold_fraud_daily_summary").collect()
    assert [(r["summary_date"], r["total_transactions"]) for r in daily] == [(dt.date(2024, 1, 30), 2)]
