import numpy as np
import pytest

from helpers import messages, payload
from txnlens.operators import drift, ingest, profile
from txnlens.sources import storage

AS_OF = "2024-01-30 23:59:59"


def bronze(spark, vals):
    return ingest.to_bronze(ingest.parse_messages(messages(spark, vals)), AS_OF, keep_payload=True)


def test_null_percentages_count_absent_only(spark):
    b = bronze(spark, [payload(), payload(location=...), payload(location=None), payload(user_id=...)])
    got = {r["field"]: r["null_pct"] for r in profile.null_percentages(b).collect()}
    assert got == {"transaction_id": 0.0, "user_id": 25.0, "amount": 0.0, "location": 25.0}


def test_amount_distribution_and_locations(spark):
    amounts = [10.0, 20.0, 35.5, 1000.0, "7", "abc", None, True]
    b = bronze(spark, [payload(amount=a, location=loc) for a, loc in
                       zip(amounts, ["A", "A", "B", " A", None, 5, "B", "A"])])
    nums = [10.0, 20.0, 35.5, 1000.0, 7.0]
    r = profile.amount_distribution(b).first()
    assert [r[k] for k in ["p25", "median", "p75", "p90", "p95", "p99"]] == pytest.approx(
        list(np.percentile(nums, [25, 50, 75, 90, 95, 99])))
    assert (r["min"], r["max"]) == (7.0, 1000.0)
    assert r["stddev"] == pytest.approx(np.std(nums, ddof=1))
    loc = {r["location"]: (r["transaction_count"], r["total_amount"]) for r in profile.location_totals(b).collect()}
    assert loc == {"A": (3, 30.0), "B": (2, 35.5), " A": (1, 1000.0), None: (2, 7.0)}
    top = profile.top_locations_array(b).first()["top_locations"]
    assert [(e["location"], e["count"]) for e in top] == [("A", 3), ("B", 2), (None, 2), (" A", 1)]


def test_top_locations_null_last_on_ties(spark):
    b = bronze(spark, [payload(location=x) for x in ["B", None, "A", "B", None, "A"]])
    assert [r["location"] for r in profile.top_locations(b).collect()] == ["A", "B", None]
    top = profile.top_locations_array(b).first()["top_locations"]
    assert [e["location"] for e in top] == ["A", "B", None]


def test_flag_summary_and_expectations(spark):
    # Made-up card numbers: only the first passes the Luhn check (the default one fails it).
    b = bronze(spark, [payload(credit_card="4111-1111-1111-1111"), payload(credit_card="4111 1111 1111 1112"),
                       payload(credit_card="12", amount=-5), payload(location="jakarta", timestamp="soon")])
    fs = {(r["amount_issue"], r["timestamp_issue"]): r["record_count"] for r in profile.flag_summary(b).collect()}
    assert fs == {(None, None): 2, ("INVALID_VALUE_NON_POSITIVE", None): 1, (None, "INVALID_FORMAT"): 1}
    q = {r["rule"]: (r["passed"], r["failed"]) for r in profile.quality_expectations(b).collect()}
    assert q["valid_card"] == (1, 3)
    assert q["accuracy"] == (3, 1)
    assert q["known_location"] == (3, 1)
    assert q["completeness"] == (4, 0)
    assert q["timeliness"] == (3, 1)


def test_basic_stats_and_snapshot(spark):
    b = bronze(spark, [payload(), payload(), payload(transaction_id="TXN-2"), payload(user_id=None)])
    s = profile.basic_stats(b).first()
    assert (s["total_records"], s["unique_transactions"], s["unique_users"]) == (4, 2, 1)
    snap = profile.profile_snapshot(profile.profile_members(b), AS_OF).first()
    assert snap["total_records"] == 4 and float(snap["quality_score"]) == 95.0
    assert snap["null_percentage"]["user_id"] == 0.0
    assert snap["amount_stats"]["p95"] == 12500000.0


def test_drift_parses_each_message_once(spark, monkeypatch):
    parsed = ingest.parse_messages(messages(spark, [payload(), payload(amount="x")]))
    raw = ingest.to_bronze(parsed, AS_OF).localCheckpoint()
    plans, store = [], storage.checkpoint
    monkeypatch.setattr(storage, "checkpoint", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or store(df))
    assert drift.profile_drift(raw).count() == 4
    assert sum("parseJson" in plan for plan in plans) == 1
