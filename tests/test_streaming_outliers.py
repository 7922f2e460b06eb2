import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pytest

from txnlens.streaming import outliers

SCHEMA = ("source_partition int, source_offset bigint, transaction_id string, user_id string, amount decimal(15,2), "
          "bronze_ingestion_time timestamp_ntz")
START = dt.datetime(2024, 1, 20)


def rows(users_amounts, seconds=20):
    return [(0, i, f"T{i}", u, Decimal(a), START + dt.timedelta(seconds=i * seconds)) for i, (u, a) in enumerate(users_amounts)]


def logged(spark, folder, batches):
    """Run the stream anew after each batch has arrived."""
    for batch in batches:
        spark.createDataFrame(batch, SCHEMA).write.mode("append").parquet(f"{folder}/arrived")
        stream = spark.readStream.schema(SCHEMA).parquet(f"{folder}/arrived")
        outliers.log_outliers(stream, f"{folder}/tables", f"{folder}/checkpoint").awaitTermination()
    return {r["source_offset"]: r["z_score"] for r in outliers.outlier_log(spark, f"{folder}/tables").collect()}


def test_known_score_and_no_change_by_later_rows(spark, scratch):
    data = rows([("a", 10_000)] * 10 + [("a", 100_000_000)] + [("b", 10_000)] * 9 + [("b", 100_000_000)]
                + [(None, 5)] * 12 + [(None, 10**9)] + [("a", 100_000_000)] * 9)
    found = logged(spark, scratch, [data[:7], data[7:15], data[15:]])
    assert {k: round(z, 4) for k, z in found.items()} == {10: 3.0151}


@pytest.mark.parametrize("cuts", [[], [1, 150, 151, 420]])
def test_scores_equal_a_plain_loop(spark, scratch, cuts):
    rng = np.random.default_rng(3)
    amounts = np.where(rng.random(600) < 0.04, 10**9, rng.integers(50_000_000, 50_000_040, 600))
    users = np.where(rng.random(600) < 0.4, "hot", [f"u{i % 9}" for i in range(600)])
    data = rows([(str(u), int(a)) for u, a in zip(users, amounts)])
    want, past = {}, {}
    for i, (u, a) in enumerate(zip(users, amounts)):
        x = past.setdefault(u, [])
        x.append(math.log1p(a))
        if len(set(x)) > 1 and abs(z := (x[-1] - np.mean(x)) / np.std(x, ddof=1)) > 3:
            want[i] = z
    assert len(want) > 5
    bounds = [0, *cuts, len(data)]
    found = logged(spark, scratch, [data[a:b] for a, b in zip(bounds[:-1], bounds[1:])])
    assert found == pytest.approx(want, rel=1e-6)
