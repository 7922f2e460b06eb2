import datetime as dt
import statistics
from collections import defaultdict

import pytest

from txnlens.operators import marts, views
from txnlens.plans import jobs
from txnlens.plans.lake import Lake


def test_fraud_spikes_match_plain_statistics(spark, data_dir):
    as_of = dt.datetime(2024, 1, 30, 23, 59, 59)
    silver = Lake(spark, f"{data_dir}/sf0.001").silver()
    hours = defaultdict(list)
    for r in silver.select("timestamp", "is_fraud").collect():
        if r["timestamp"] is not None and r["timestamp"] <= as_of:
            hours[r["timestamp"].replace(minute=0, second=0, microsecond=0)].append(r["is_fraud"])
    rate = {h: 100 * sum(v) / len(v) for h, v in hours.items()}
    got = {r["hour_start"]: r for r in marts.fraud_spikes(silver, as_of).collect()}
    assert set(got) == set(rate)
    for h, r in got.items():
        past = [x for k, x in rate.items() if h - dt.timedelta(days=7) <= k < h]
        mean = statistics.mean(past) if past else None
        spread = statistics.stdev(past) if len(past) > 1 else None
        assert r["fraud_rate"] == pytest.approx(rate[h]) and r["baseline_rate"] == (pytest.approx(mean) if past else None)
        assert (r["baseline_stddev"] is None) == (spread is None)
        assert r["is_spike"] == bool(spread and rate[h] > mean + 3 * spread)


def test_exposure_audit(spark, data_dir):
    # Names, cards and addresses are made up for this test.
    rows = [("A", "12", "1.2.3.4"), ("Ann", "4111111111111111", "::1"), (None, "", None)]
    df = spark.createDataFrame(rows, "name string, credit_card string, ip_address string")
    got = {(r["role"], r["column_name"]): (r["filled"], r["exposed"], r["passed"]) for r in
           views.exposure_audit(df, ["FRAUD_ANALYST", "DATA_AUDITOR"]).collect()}
    assert got["FRAUD_ANALYST", "name"] == (2, 1, False) and got["FRAUD_ANALYST", "credit_card"] == (2, 1, False)
    assert got["FRAUD_ANALYST", "ip_address"] == (2, 0, True) and got["DATA_AUDITOR", "ip_address"] == (2, 2, True)
    assert jobs.masking_exposure_audit(spark, f"{data_dir}/sf0.001").count() == 9
    assert views.exposure_audit(df.limit(0)).count() == 9
