"""Tables that streams keep current: any split into arrivals, with restarts between them, gives the same."""

import datetime as dt

import pytest

from txnlens.streaming import latency

T = dt.datetime(2024, 3, 10)  # a day on which New York's clocks skip an hour
MESSAGES = "topic_partition int, msg_offset bigint, received_at timestamp_ntz"
LOG = "topic_partition int, msg_offset bigint, processed_at timestamp_ntz"


def at(minutes):
    return T + dt.timedelta(minutes=minutes)


def latencies(spark, folder, arrivals):
    for messages, log in arrivals:
        spark.createDataFrame(messages, MESSAGES).write.mode("append").parquet(f"{folder}/messages")
        spark.createDataFrame(log, LOG).write.mode("append").parquet(f"{folder}/log")
        streams = (spark.readStream.schema(MESSAGES).parquet(f"{folder}/messages"), spark.readStream.schema(LOG).parquet(f"{folder}/log"))
        latency.match_enriched(*streams, f"{folder}/matches", f"{folder}/ckpt1").awaitTermination()
        latency.count_messages(streams[0], f"{folder}/hours", f"{folder}/ckpt2").awaitTermination()
    rows = latency.hourly_latency(spark, f"{folder}/matches", f"{folder}/hours").orderBy("hour_start").collect()
    return [tuple(r) for r in rows]


def test_live_latency(spark, scratch):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        messages = [(0, k, at(30 * k)) for k in range(8)]
        log = [(0, 0, at(0)), (0, 0, at(5)), (0, 1, at(40)), (0, 2, at(60) + dt.timedelta(seconds=2)), (0, 3, at(101)), (0, 5, at(149)),
               (1, 6, at(181)), (0, 7, at(211))]
        want = [(at(0), 2, 2, 0, 300_000.0, 570_000.0, False), (at(60), 2, 1, 1, 2000.0, 2000.0, False),
                (at(120), 2, 0, 2, None, None, None), (at(180), 2, 1, 1, 60_000.0, 60_000.0, False)]
        assert latencies(spark, f"{scratch}/once", [(messages, log)]) == want
        # The log runs late: what it has for a message arrives after the message has.
        parts = [(messages[:3], log[:2]), (messages[3:5], log[2:4]), (messages[5:], log[4:])]
        assert latencies(spark, f"{scratch}/parts", parts) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
