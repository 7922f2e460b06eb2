"""Answers from bounded summaries lie within their stated error of the exact ones."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from txnlens.operators import summaries
from txnlens.plans import jobs


def test_rolling_weeks_against_exact_numbers(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    silver = jobs.bronze_to_silver(spark, root).where("timestamp is not null")
    rows = silver.select(F.to_date("timestamp").alias("day"), "user_id", F.col("amount").cast("double").alias("x")).toPandas()
    report = jobs.rolling_week_report(spark, root).collect()
    assert len(report) == 30
    for r in report:
        age = rows["day"].map(lambda d, end=r["week_end"]: (end - d).days)
        week, before = rows[(age >= 0) & (age < 7)], rows[(age >= 7) & (age < 14)]
        users, earlier = set(week["user_id"].dropna()), set(before["user_id"].dropna())
        assert r["transactions"] == len(week)
        assert abs(r["active_users"] - len(users)) <= 0.05 * len(users)
        assert abs(r["returning_users"] - len(users & earlier)) <= 0.05 * len(users | earlier)
        x = np.sort(week["x"])
        for q, found in ((0.5, r["median_amount"]), (0.95, r["p95_amount"])):
            first, last = np.searchsorted(x, found), np.searchsorted(x, found, "right")
            assert first < last and first <= q * len(x) + 0.02 * len(x) + 1 and last >= q * len(x) - 0.02 * len(x) - 1


def test_few_rows_and_empty_names(spark):
    rows = [(dt.datetime(2024, 1, d, 5), u, 7.0) for d, u in ((1, ""), (1, None), (2, "a"), (9, ""), (9, "b"))]
    daily = summaries.daily_summaries(spark.createDataFrame(rows, "timestamp timestamp_ntz, user_id string, amount double"))
    got = {r["week_end"].day: tuple(r)[1:] for r in summaries.rolling_report(daily, "2024-01-01", "2024-01-31").collect()}
    assert got[1] == (2, 1, 0, 7.0, 7.0) and got[8] == (1, 1, 0, 7.0, 7.0) and got[9] == (2, 2, 1, 7.0, 7.0)
    assert got[15] == (2, 2, 0, 7.0, 7.0) and 16 not in got


def test_busiest_values(spark):
    """A few busy values among very many rare ones, which a sketch of limited size can't all hold."""
    n = 400_000
    busy = [0.3, 0.02, 0.0011, 0.00101]
    rng = np.random.default_rng(1)
    value = rng.choice(len(busy) + 1, n, p=[*busy, 1 - sum(busy)])
    names = [f"busy{v}" if v < len(busy) else f"rare{i}" for i, v in enumerate(value)]
    rows = spark.createDataFrame([(name, None) for name in names], "a string, b string")
    got = {r["value"]: r["estimated_rows"] for r in summaries.busiest(rows.repartition(16), ["a", "b"]).collect()}
    true = np.bincount(value)
    assert {f"busy{v}" for v in range(len(busy)) if true[v] > 0.001 * n} <= set(got) <= {f"busy{v}" for v in range(len(busy))}
    assert all(abs(got[k] - true[int(k[4:])]) <= 0.0005 * n for k in got)


def test_busiest_values_of_a_table(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    silver = jobs.bronze_to_silver(spark, root)
    n = silver.count()
    got = {(r["field"], r["value"]): r["estimated_rows"] for r in jobs.busiest_sources(spark, root).collect()}
    for field in ("user_id", "device_id", "ip_address", "merchant"):
        true = {r[field]: r["count"] for r in silver.where(F.col(field).isNotNull()).groupBy(field).count().collect()}
        found = {v: c for (f, v), c in got.items() if f == field}
        assert {v for v, c in true.items() if c > 0.001 * n} <= set(found)
        assert all(true[v] >= 0.0005 * n and abs(c - true[v]) <= 0.0005 * n for v, c in found.items())
