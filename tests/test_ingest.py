import datetime as dt

from pyspark.sql import functions as F

from helpers import messages, payload
from txnlens.operators import enrich, ingest

AS_OF = "2024-01-30 23:59:59"


def flags_of(spark, values, as_of=AS_OF):
    parsed = ingest.parse_messages(messages(spark, values))
    rows = ingest.to_bronze(parsed, as_of).orderBy("source_offset").collect()
    return [dict(r["data_quality_flags"]) for r in rows]


def test_clean_payload_has_no_flags(spark):
    assert flags_of(spark, [payload()]) == [{}]


def test_negative_amount_is_flagged(spark):
    assert flags_of(spark, [payload(amount=-1000)]) == [{"amount": "INVALID_VALUE_NON_POSITIVE"}]


def test_missing_transaction_id_is_flagged(spark):
    assert flags_of(spark, [payload(transaction_id=...)]) == [{"transaction_id": "MISSING"}]


def test_future_timestamp_is_flagged(spark):
    assert flags_of(spark, [payload(timestamp="2024-01-31T10:30:00")]) == [{"timestamp": "FUTURE_DATE"}]


def test_amount_rules(spark):
    got = flags_of(spark, [payload(amount=...), payload(amount=None), payload(amount=0), payload(amount=False),
                           payload(amount="-5"), payload(amount=True)])
    assert got == [{"amount": "INVALID_VALUE_NON_POSITIVE"}, {"amount": "MISSING"},
                   {"amount": "INVALID_VALUE_NON_POSITIVE"}, {"amount": "INVALID_VALUE_NON_POSITIVE"}, {}, {}]


def test_timestamp_rules(spark):
    bad = [payload(timestamp=...), payload(timestamp=None), payload(timestamp="2024"),
           payload(timestamp="2024-01-09T08:15:00+07:00"), payload(timestamp=20240109),
           payload(timestamp="2024-01-09T08:15:00.1234567")]
    assert flags_of(spark, bad) == [{"timestamp": "INVALID_FORMAT"}] * 6
    good = [payload(timestamp="2024-01-09"), payload(timestamp=AS_OF), payload(timestamp="2024-01-09 08:15"),
            payload(timestamp="2024-01-09T08:15:00.123456")]
    assert flags_of(spark, good) == [{}] * 4


def test_reject_reasons(spark):
    # Made-up broken messages: each is rejected for one reason.
    values = [None, b"\xff\xfe{}", b"{bad", b"", b'{"amount": NaN}', b'{"a": 1, "a": 2}', b'{"a": 1} x',
              b"[1]", b"7", b"null", b'"text"', payload(), b'{"a": 1}{"b": 2}', b'{"a": 1} \n {}',
              b'{"a": "}{"}']
    parsed = ingest.parse_messages(messages(spark, values))
    got = [r["reject_reason"] for r in parsed.orderBy("msg_offset").collect()]
    assert got == ["NULL_VALUE", "INVALID_UTF8", "INVALID_JSON", "INVALID_JSON", "INVALID_JSON", "INVALID_JSON",
                   "INVALID_JSON", "NOT_OBJECT", "NOT_OBJECT", "NOT_OBJECT", "NOT_OBJECT", None,
                   "INVALID_JSON", "INVALID_JSON", None]


def test_dead_letters_keep_bytes_and_untypeable_rows(spark):
    values = [b"{bad", payload(amount="abc"), payload(timestamp="soon"), payload()]
    dl = ingest.dead_letters(ingest.parse_messages(messages(spark, values))).orderBy("msg_offset").collect()
    assert [(r["msg_offset"], r["reason"]) for r in dl] == [
        (0, "INVALID_JSON"), (1, "UNCASTABLE_AMOUNT"), (2, "UNCASTABLE_TIMESTAMP")]
    assert bytes(dl[0]["raw_value"]) == b"{bad"


def test_latency_and_stats(spark):
    values = [payload(timestamp="2024-01-09T08:15:00"), payload(timestamp="2024-01-09T08:15:02"),
              payload(timestamp="soon"), b"[1]"]
    parsed = ingest.parse_messages(messages(spark, values))
    lat = [r["latency_ms"] for r in ingest.ingest_latency(ingest.accepted(parsed)).orderBy("msg_offset").collect()]
    assert lat == [1000.0, -1000.0, 0.0]
    st = ingest.ingest_stats(messages(spark, values)).first()
    assert (st["consumed"], st["errors"], st["avg_latency_ms"]) == (4, 1, 1000.0)


def silver_of(spark, values, as_of=AS_OF):
    parsed = ingest.parse_messages(messages(spark, values))
    return enrich.to_silver(ingest.to_bronze(parsed, as_of), as_of).orderBy("source_offset").collect()


def test_fraud_and_scores(spark):
    rows = silver_of(spark, [payload(amount=60_000_000), payload(amount=20_000_000), payload(amount=8_000_000),
                             payload(amount=1_000_000)])
    assert [r["is_fraud"] for r in rows] == [True, False, False, False]
    assert [int(r["risk_score"]) for r in rows] == [95, 70, 40, 10]
    assert rows[0]["fraud_reason"] == "High amount (>50M)"


def test_threshold_boundaries_and_rounding(spark):
    amounts = [5_000_000, 10_000_000, 50_000_000, 50_000_000.49, 50_000_000.50, 0.49, 0.495, 0.50]
    rows = silver_of(spark, [payload(amount=a) for a in amounts])
    by_offset = {r["source_offset"]: r for r in rows}
    assert sorted(by_offset) == [0, 1, 2, 3, 4, 7]
    assert [int(by_offset[i]["risk_score"]) for i in range(5)] == [10, 40, 70, 70, 95]
    assert [by_offset[i]["is_fraud"] for i in range(5)] == [False, False, False, False, True]


def test_simulated_label_and_reason_order(spark):
    rows = silver_of(spark, [payload(amount=60_000_000, is_fraud_simulated=True),
                             payload(is_fraud_simulated=True), payload(is_fraud_simulated="TRUE"),
                             payload(is_fraud_simulated=1)])
    assert [r["fraud_reason"] for r in rows] == ["High amount (>50M)", "Simulated fraud pattern",
                                                 "Simulated fraud pattern", None]


def test_locations_and_time_parts(spark):
    rows = silver_of(spark, [payload(location="Jakarta"), payload(location="Bandung"), payload(location="Denpasar"),
                             payload(location="jakarta"), payload(location=None),
                             payload(timestamp="2024-01-14T23:10:00")])
    assert [r["location_risk_level"] for r in rows] == ["HIGH", "MEDIUM", "LOW", "LOW", "LOW", "HIGH"]
    assert (rows[5]["hour_of_day"], rows[5]["day_of_week"]) == (23, 0)


def test_quality_score(spark):
    rows = silver_of(spark, [payload(), payload(transaction_id=...)])
    assert [float(r["data_quality_score"]) for r in rows] == [100.0, 90.0]


def test_amount_only_scoring_uses_unrounded_amount(spark):
    typed = enrich.with_typed(ingest.accepted(ingest.parse_messages(messages(
        spark, [payload(amount=50_000_000.49), payload(amount=-3)])))).filter(F.col("untyped_reason").isNull())
    rows = enrich.amount_only_scoring(typed).orderBy("msg_offset").collect()
    assert [(r["is_fraud"], int(r["risk_score"])) for r in rows] == [(True, 95), (False, 10)]


def test_encode_round_trip(spark):
    values = [payload(amount=12.5, timestamp="2024-01-09T08:15:00.000001"), payload(name=None)]
    typed = enrich.with_typed(ingest.accepted(ingest.parse_messages(messages(spark, values))))
    enc = ingest.encode_transactions(typed)
    back = enc.select(F.col("msg_offset"), F.col("key").alias("msg_key"), F.col("value").alias("msg_value"),
                      F.lit(0).alias("topic_partition"), F.lit(dt.datetime(2024, 1, 16)).cast("timestamp_ntz").alias("received_at"))
    retyped = enrich.with_typed(ingest.accepted(ingest.parse_messages(back)))
    cols = list(enrich.TYPED_FIELDS) + ["is_fraud_simulated"]
    assert sorted(map(tuple, typed.select("msg_offset", *cols).collect())) == sorted(
        map(tuple, retyped.select("msg_offset", *cols).collect()))
    assert b'"name"' not in bytes(enc.orderBy("msg_offset").collect()[1]["value"])


def test_event_time_is_parsed_once_per_message(spark):
    msgs = messages(spark, [payload()])
    parsed = ingest.parse_messages(msgs)
    bronze = spark.createDataFrame([], ingest.to_bronze(parsed, AS_OF).schema)
    for rows in (ingest.message_outcomes(msgs, AS_OF), ingest.ingest_counters(parsed), enrich.enrichment_outcomes(bronze, AS_OF)):
        assert rows._jdf.queryExecution().optimizedPlan().toString().count(r"^\d{4}-") == 1
