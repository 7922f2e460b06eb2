import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from txnlens.operators import marts

SILVER = ("source_partition int, source_offset bigint, transaction_id string, user_id string, amount decimal(15,2), "
          "location string, timestamp timestamp_ntz, is_fraud boolean, risk_score decimal(5,2), hour_of_day int")
AS_OF = "2024-01-30 23:59:59"


def silver(spark, rows):
    full = []
    for i, (user, amount, loc, ts, fraud, score) in enumerate(rows):
        full.append((0, i, f"T{i}", user, Decimal(str(amount)), loc, ts, fraud, Decimal(score), ts.hour if ts else None))
    return spark.createDataFrame(full, SILVER)


def test_location_levels_from_unrounded_rate(spark):
    rows = []
    ts = dt.datetime(2024, 1, 29, 12)
    for loc, frauds in [("A", 2), ("B", 5), ("C", 10), ("D", 11)]:
        rows += [("u", 10, loc, ts, i < frauds, 10) for i in range(100)]
    out = {r["location"]: r for r in marts.location_risk(silver(spark, rows), AS_OF).collect()}
    assert [out[k]["risk_level"] for k in "ABCD"] == ["LOW", "MEDIUM", "HIGH", "CRITICAL"]
    assert out["D"]["fraud_rate"] == Decimal("11.00")


def test_location_lookback_and_null_group(spark):
    rows = [("u", 10, None, dt.datetime(2024, 1, 29), False, 10),
            ("u", 10, "A", dt.datetime(2024, 1, 1), True, 10),
            ("u", 10, "A", dt.datetime(2024, 3, 1), True, 10)]
    out = marts.location_risk(silver(spark, rows), AS_OF).collect()
    assert sorted((r["location"] or "", r["total_transactions"]) for r in out) == [("", 1), ("A", 1)]


def test_daily_summary_modes_and_amounts(spark):
    d = dt.datetime(2024, 1, 30)
    rows = [("u1", 100, "Bandung", d.replace(hour=3), True, 95), ("u2", 50, "Anyer", d.replace(hour=3), False, 10),
            ("u2", 25.5, "Bandung", d.replace(hour=5), False, 10), ("u3", 10, "Anyer", d.replace(hour=5), False, 40),
            (None, 1, None, d.replace(hour=7), False, 10),
            ("u9", 1, "X", dt.datetime(2024, 1, 29), True, 10)]
    r = marts.daily_summary(silver(spark, rows), AS_OF).collect()
    assert len(r) == 1
    r = r[0]
    assert (r["total_transactions"], r["fraud_transactions"], r["fraud_rate"]) == (5, 1, Decimal("20.00"))
    assert (r["total_amount"], r["fraud_amount"]) == (Decimal("186.50"), Decimal("100.00"))
    assert r["avg_risk_score"] == Decimal("33.00")
    assert (r["top_fraud_location"], r["top_fraud_hour"], r["unique_users_affected"]) == ("Anyer", 3, 3)


def test_daily_summary_empty_day(spark):
    rows = [("u", 1, "A", dt.datetime(2024, 1, 2), False, 10)]
    assert marts.daily_summary(silver(spark, rows), AS_OF).count() == 0
    back = marts.backfill_daily_summary(silver(spark, rows), "2024-01-01", "2024-01-30").collect()
    assert [r["summary_date"] for r in back] == [dt.date(2024, 1, 2)]


def test_hourly_cutoff_literal_and_aligned(spark):
    rows = [("u", 1, "A", dt.datetime(2024, 1, 29, 23, 30), False, 10),
            ("u", 1, "A", dt.datetime(2024, 1, 30, 0, 0), True, 10),
            ("u", 1, "A", dt.datetime(2024, 2, 2, 1, 0), False, 10)]
    lit = {r["hour_start"]: r["total_transactions"] for r in marts.hourly_trends(silver(spark, rows), AS_OF).collect()}
    assert lit == {dt.datetime(2024, 1, 30): 1, dt.datetime(2024, 2, 2, 1): 1}
    al = {r["hour_start"]: r for r in marts.hourly_trends(silver(spark, rows), AS_OF, align=True).collect()}
    assert al[dt.datetime(2024, 1, 29, 23)]["total_transactions"] == 1
    assert al[dt.datetime(2024, 1, 29, 23)]["hour_end"] == dt.datetime(2024, 1, 30)


def test_upsert_updates_inserts_keeps_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "old"), (2, "keep"), (None, "nullold"), (None, "nullold2")], "k int, v string")
    updates = spark.createDataFrame([(1, "new"), (3, "ins"), (None, "nullnew")], "k int, v string")
    once = marts.upsert(target, updates, ["k"], null_safe=True)
    twice = marts.upsert(once, updates, ["k"], null_safe=True)
    expected = [(1, "new"), (2, "keep"), (3, "ins"), (None, "nullnew")]
    key = lambda t: (t[0] is None, t[0] or 0)
    assert sorted(map(tuple, once.collect()), key=key) == expected
    assert sorted(map(tuple, twice.collect()), key=key) == expected
    plain = marts.upsert(target, updates, ["k"])
    assert sorted(r["v"] for r in plain.collect()) == ["ins", "keep", "new", "nullnew", "nullold", "nullold2"]


def test_compliance_view_joins(spark):
    rows = [("u", 1, "A", dt.datetime(2024, 1, 29, 5), False, 10), ("u", 1, None, dt.datetime(2024, 1, 28), False, 10)]
    daily = spark.createDataFrame([(dt.date(2024, 1, 29), Decimal("1.50"))], "summary_date date, fraud_rate decimal(5,2)")
    loc = spark.createDataFrame([("A", "HIGH"), (None, "LOW")], "location string, risk_level string")
    s = silver(spark, rows).withColumns({"location_risk_level": F.lit("LOW"), "day_of_week": F.lit(1)})
    out = {r["source_offset"]: r for r in marts.compliance_view(s, daily, loc).collect()}
    assert (out[0]["daily_fraud_rate"], out[0]["location_risk_trend"]) == (Decimal("1.50"), "HIGH")
    assert (out[1]["daily_fraud_rate"], out[1]["location_risk_trend"]) == (None, None)


def test_mean_risk_rounds_once(spark):
    ts = F.lit(dt.datetime(2024, 1, 30)).cast("timestamp_ntz")
    # 20,029 scores with a mean of 30.34499975...: rounding to six places first would give 30.35.
    total = round(30.34499975 * 20_029)
    rows = spark.range(20_029).select(
        F.lit("u").alias("user_id"), F.lit("A").alias("location"), F.lit(1).cast("decimal(15,2)").alias("amount"), ts.alias("timestamp"),
        F.lit(False).alias("is_fraud"), F.lit(0).alias("hour_of_day"),
        F.when(F.col("id") < total % 20_029, total // 20_029 + 1).otherwise(total // 20_029).cast("decimal(5,2)").alias("risk_score"))
    assert marts.daily_summaries(rows).first()["avg_risk_score"] == Decimal("30.34")


def test_spikes_keep_clock_hours_apart(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # its clocks skipped 02:00 to 03:00 that day
    try:
        rows = [("u", 10, "A", dt.datetime(2024, 3, 10, h, 30), False, 10) for h in (1, 2, 3)]
        assert marts.fraud_spikes(silver(spark, rows), "2024-03-31").count() == 3
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
