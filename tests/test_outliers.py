import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pytest

from txnlens.operators import outliers

SCHEMA = ("source_partition int, source_offset bigint, transaction_id string, user_id string, amount decimal(15,2), "
          "location string, is_fraud boolean, timestamp timestamp_ntz")
TS = dt.datetime(2024, 1, 20)


def frame(spark, users_amounts):
    rows = [(0, i, f"T{i}", u, Decimal(str(a)), "L", False, TS) for i, (u, a) in enumerate(users_amounts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_known_zscores(spark):
    nine = [("a", 10_000)] * 9 + [("a", 100_000_000)]
    ten = [("b", 10_000)] * 10 + [("b", 100_000_000)]
    z = {r["source_offset"]: r["z_score"] for r in outliers.user_zscores(frame(spark, nine + ten), "2024-01-30").collect()}
    assert round(z[9], 4) == 2.8460
    assert round(z[20], 4) == 3.0151
    found = outliers.outliers(outliers.user_zscores(frame(spark, nine + ten), "2024-01-30")).collect()
    assert [r["source_offset"] for r in found] == [20]


def test_degenerate_users_score_zero(spark):
    rows = [("one", 5)] + [("flat", 7)] * 4 + [(None, 1), (None, 1_000_000)]
    z = [r["z_score"] for r in outliers.user_zscores(frame(spark, rows), "2024-01-30").collect()]
    assert z == [0.0] * 7


@pytest.mark.parametrize("bound", [0, 10_000])
def test_heavy_user_split_matches_pandas_rule(spark, bound):
    rng = np.random.default_rng(7)
    rows = [("hot", float(a)) for a in rng.integers(1, 10**7, 400)]
    rows += [(f"u{i % 17}", float(a)) for i, a in enumerate(rng.integers(1, 10**6, 300))]
    got = {r["source_offset"]: r["z_score"] for r in
           outliers.user_zscores(frame(spark, rows), "2024-01-30", max_broadcast_keys=bound).collect()}
    by_user = {}
    for i, (u, a) in enumerate(rows):
        by_user.setdefault(u, []).append((i, math.log1p(a)))
    for u, items in by_user.items():
        xs = np.array([x for _, x in items])
        for (i, x) in items:
            assert got[i] == pytest.approx((x - xs.mean()) / xs.std(ddof=1), rel=1e-9, abs=1e-12)


def test_recent_window_and_reports(spark):
    rows = [(0, 0, "T0", "a", Decimal(5), "L", True, dt.datetime(2023, 12, 31, 23)),
            (0, 1, "T1", "a", Decimal(5), "L", True, dt.datetime(2023, 12, 31))]
    df = spark.createDataFrame(rows, SCHEMA)
    assert outliers.recent(df, "2024-01-30 23:59:59").count() == 2
    assert outliers.recent(df, "2024-01-31 00:00:00").count() == 0
    empty = outliers.outlier_rate(outliers.user_zscores(df.limit(0), "2024-01-30")).first()
    assert (empty["total_rows"], empty["outlier_rows"], empty["outlier_pct"]) == (0, 0, None)


def test_alert_threshold(spark):
    df = spark.range(6).selectExpr("cast(id as int) as source_partition", "id as source_offset")
    assert outliers.outlier_alert(df.limit(5), 5).first()["alert"] is False
    assert outliers.outlier_alert(df, 5).first()["alert"] is True
