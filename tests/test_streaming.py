import datetime as dt
import os
import time

from helpers import messages, payload
from txnlens.streaming import enrich as s_enrich

AS_OF = "2024-01-30 23:59:59"


def values():
    vals = []
    for i in range(30):
        vals.append(payload(transaction_id=f"TXN-{i % 20}", amount=1000 + i))
    vals += [b"{bad", None, b"[1]", payload(amount=-1), payload(timestamp="soon")]
    return vals


def test_dedupe_state_holds_the_last_hour_only(spark, scratch):
    schema = ("transaction_id string, bronze_ingestion_time timestamp_ntz, source_partition int, source_offset bigint")
    start = dt.datetime(2024, 1, 1)

    def arrive(minutes):
        rows = [(f"T{m % 50}", start + dt.timedelta(minutes=m), 0, m) for m in minutes]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(schema).parquet(f"{scratch}/in")
        s_enrich.dedupe_stream(stream, f"{scratch}/out", f"{scratch}/state", f"{scratch}/ckpt").awaitTermination()

    for k in range(4):  # each arrival restarts the stream
        arrive(range(40 * k, 40 * k + 40))
    got = sorted(r["source_offset"] for r in s_enrich.read_deduped(spark, f"{scratch}/out", schema).collect())
    # Ids return after 50 minutes: within the hour of their last first copy they are resends, later they pass.
    assert set(range(50)) <= set(got) and not set(range(50, 80)) & set(got)
    live = spark.read.json(f"{scratch}/state/live/batch_id=3").collect()
    assert sorted(r["batch_id"] for r in live) == [2, 3]


def test_dedupe_keeps_no_batch_in_memory(spark, scratch, monkeypatch):
    rows = spark.createDataFrame([(f"T{k % 5}", dt.datetime(2024, 1, 1), 0, k) for k in range(10)],
                                 "transaction_id string, bronze_ingestion_time timestamp_ntz, source_partition int, source_offset bigint")
    rows.write.parquet(f"{scratch}/in")
    kept = []
    monkeypatch.setattr(type(rows), "persist", lambda self, *level: kept.append(self) or self)
    stream = spark.readStream.schema(rows.schema).parquet(f"{scratch}/in")
    s_enrich.dedupe_stream(stream, f"{scratch}/out", f"{scratch}/state", f"{scratch}/ckpt").awaitTermination()
    assert s_enrich.read_deduped(spark, f"{scratch}/out", rows.schema).count() == 5 and not kept
