"""Tables that are kept day by day: rescored days and spending habits."""

import datetime as dt
import glob
import math
import os

import pytest
from pyspark.sql import functions as F

from txnlens.operators import ranks, rings
from txnlens.plans import jobs
from txnlens.sources import storage


def files(table):
    return {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{table.removeprefix('file:')}/event_date=*/*.parquet")}


def test_rescoring_leaves_other_days_alone(spark, data_dir, scratch):
    table, root = f"{scratch}/silver", f"{data_dir}/sf0.001"
    first = jobs.rescore_days(spark, root, [], table).collect()
    assert all(r["changed"] == 0 and not r["replaced"] for r in first)
    before = files(table)
    report = {r["event_date"]: r for r in jobs.rescore_days(spark, root, ["2024-01-24", "2024-01-25"], table).collect()}
    after = files(table)
    gone = {p.split("event_date=")[1][:10] for p in before if after.get(p) != before[p]}
    changed = {str(d) for d, r in report.items() if r["changed"]}
    assert gone == changed and changed and changed <= {"2024-01-24", "2024-01-25"}
    assert spark.read.parquet(table).count() == sum(r["transactions"] for r in report.values())
    again = jobs.rescore_days(spark, root, ["2024-01-24", "2024-01-25"], table).collect()
    assert all(r["changed"] == 0 for r in again) and files(table) == after


def test_habits_forget(spark, scratch, monkeypatch):
    rows = [(0, k, "u", a, dt.datetime(2024, 1, d, 7)) for k, (d, a) in enumerate([(1, 1_000_000), (8, 10_000), (15, 100_000_000)])]
    rows += [(1, k, "same", 50, dt.datetime(2024, 1, k + 1)) for k in range(5)]
    table = spark.createDataFrame(rows, "source_partition int, source_offset bigint, user_id string, amount int, timestamp timestamp_ntz") \
        .withColumn("amount", F.col("amount").cast("decimal(15,2)"))
    monkeypatch.setattr(jobs, "dedupe_transactions", lambda *_: table)
    found = {}
    for days in (1, 5, 31):
        got = jobs.recent_habit_scores(spark, "", days_per_run=days, table=f"{scratch}/habits{days}").collect()
        found[days] = {(r["source_partition"], r["source_offset"]): r for r in got}
        again = jobs.recent_habit_scores(spark, "", days_per_run=days, table=f"{scratch}/habits{days}")
        assert again.count() == len(rows) == len(got)  # nothing new arrived
    for key, r in found[31].items():
        for days in (1, 5):
            other = found[days][key]
            assert other["history_rows"] == r["history_rows"] and other["is_unusual"] == r["is_unusual"]
            assert all(a == b or math.isclose(a, b, rel_tol=1e-9) for a, b in ((other[c], r[c]) for c in ("usual", "spread", "z_score")))
    last = found[31][0, 2]
    assert round(last["z_score"], 4) == 3.5356 and last["is_unusual"] and last["history_rows"] == 2
    assert [found[1][1, k]["spread"] for k in range(5)] == [None, 0, 0, 0, 0]


def test_running_totals_across_partitions(spark):
    rows = [(g, x, x % 7) for g in ("a", "b") for x in range(0, 3000, 3)]
    table = spark.createDataFrame(rows, "g string, x int, n int").repartition(5)
    total, want = {"a": 0, "b": 0}, {}
    for g, x, n in rows:
        want[g, x] = total[g]
        total[g] += n
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = ranks.running_totals(table, "x", ["n"], ["g"]).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {(r["g"], r["x"]): r["before_n"] for r in got} == want


@pytest.mark.parametrize("links", [
    [(f"u{i:03}", f"u{i + 1:03}") for i in range(200)],                      # a long chain
    [(f"u{i:03}", "u500") for i in range(50)] + [("v1", "v2"), ("v3", "v2")],  # many around one, and another ring
    [],
])
def test_rings(spark, links):
    root = {x: x for pair in links for x in pair}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = rings.rings(spark.createDataFrame(links, "a string, b string")).collect()
    assert len(got) == len(root) and {r["user_id"]: r["ring_id"] for r in got} == root


def test_only_given_partitions_are_replaced(spark, scratch):
    table = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "x int, k string")
    storage.replace_partitions(table, f"{scratch}/t", "k")
    storage.replace_partitions(table.where("x = 1"), f"{scratch}/t", "k")
    assert sorted(r["x"] for r in spark.read.parquet(f"{scratch}/t").collect()) == [1, 3]
