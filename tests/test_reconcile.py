import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from helpers import MESSAGE_SCHEMA
from txnlens.operators import reconcile

BATCHES = "batch_id bigint, consumer_id string, flushed_at timestamp_ntz, body string"


def test_resend_report_matches_brute_force(spark):
    day = dt.datetime(2024, 1, 5)
    values = [b"a", b"b", b"a", b"a", b"c", None, b"c", b""]
    rows = [(i, i % 3, "k", bytearray(v) if v is not None else None, day + dt.timedelta(hours=10 * i))
            for i, v in enumerate(values)]
    got = {r["first_received_date"]: tuple(r)[1:] for r in
           reconcile.resend_report(spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect()}
    first = {}
    for i, v in enumerate(values):
        if v is not None and v not in first:
            first[v] = (day + dt.timedelta(hours=10 * i)).date()
    counts = Counter(v for v in values if v is not None)
    want = {}
    for v, d in first.items():
        p, r, e = want.get(d, (0, 0, 0))
        want[d] = (p + 1, r + (counts[v] > 1), e + counts[v] - 1)
    assert got == want


@pytest.mark.parametrize("bound", [0, 1000])
def test_duplicate_batches(spark, bound):
    t = dt.datetime(2024, 1, 1)
    rows = [(1, "a", t, "[1]"), (2, "a", t + dt.timedelta(hours=1), "[2]"),
            (3, "b", t + dt.timedelta(hours=2), "[1]"), (4, "b", t + dt.timedelta(hours=3), "[1]"),
            (5, "b", t - dt.timedelta(hours=1), "[3]"), (6, "b", t + dt.timedelta(hours=5), "[3]")]
    got = sorted(tuple(r) for r in reconcile.duplicate_batches(spark.createDataFrame(rows, BATCHES), bound).collect())
    assert got == [(3, t + dt.timedelta(hours=2), 1, t, 3), (4, t + dt.timedelta(hours=3), 1, t, 3),
                   (6, t + dt.timedelta(hours=5), 5, t - dt.timedelta(hours=1), 2)]


def test_gold_drift(spark):
    saved = spark.createDataFrame(
        [(dt.date(2024, 1, 2), 5, 1, Decimal("20.00"), Decimal("10.00")),
         (dt.date(2024, 1, 3), 1, 0, Decimal("0.00"), Decimal("1.00"))],
        "summary_date date, total_transactions bigint, fraud_transactions bigint, fraud_rate decimal(5,2), "
        "total_amount decimal(15,2)")
    silver = spark.createDataFrame(
        [("u", Decimal("4.00"), "A", dt.datetime(2024, 1, 2, 5), True, Decimal(95), 5),
         ("u", Decimal("2.50"), "A", dt.datetime(2024, 1, 2, 6), False, Decimal(10), 6),
         ("u", Decimal("9.00"), "A", dt.datetime(2024, 1, 9, 6), False, Decimal(10), 6)],
        "user_id string, amount decimal(15,2), location string, timestamp timestamp_ntz, is_fraud boolean, "
        "risk_score decimal(5,2), hour_of_day int")
    rows = reconcile.gold_drift(saved, silver).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["saved_total_transactions"], r["recomputed_total_transactions"], r["transaction_diff"]) == (5, 2, -3)
    assert (r["recomputed_fraud_rate"], r["amount_diff"]) == (Decimal("50.00"), Decimal("-3.50"))
