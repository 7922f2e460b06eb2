import datetime as dt

from helpers import messages, payload
from txnlens.operators import enrich, erasure, health, ingest, profile

AS_OF = "2024-01-30 23:59:59"


def layers(spark):
    msgs = messages(spark, [payload(), payload(), payload(transaction_id="T2", amount=0.2), b"[1]"])
    bronze = ingest.to_bronze(ingest.parse_messages(msgs), AS_OF)
    return msgs, bronze, enrich.to_silver(bronze, AS_OF)


def test_reconcile_counts_and_rates(spark):
    msgs, bronze, silver = layers(spark)
    r = health.reconcile_layers(msgs, bronze, silver).first()
    assert (r["sent"], r["bronze_rows"], r["silver_rows"]) == (4, 3, 2)
    assert (r["distinct_bronze_ids"], r["distinct_silver_ids"]) == (2, 1)
    assert r["throughput"] == 4 / 130.0 and r["success_rate"] == 50.0
    r = health.reconcile_layers(msgs, bronze, silver, sent=10, target=1, seconds=5).first()
    assert (r["sent"], r["throughput"], r["success_rate"]) == (10, 2.0, 200.0)
    assert health.reconcile_layers(msgs, bronze, silver, target=0).first()["success_rate"] == 0.0


def test_latency_join_never_broadcasts_the_raw_table(spark):
    _, bronze, silver = layers(spark)
    joined = health.layer_latency(bronze, silver)
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == 4  # two copies of an id in either table
    quantiles = health.approx_latency_quantiles(joined)
    assert "Broadcast" not in quantiles._jdf.queryExecution().executedPlan().toString()
    assert quantiles.first()["row_count"] == 4


def test_latency_join_of_stored_layers_is_a_shuffle(spark, scratch):
    """Spark knows the size of stored tables and underrates that of ids read from their JSON texts."""
    _, bronze, silver = layers(spark)
    stored = []
    for name, layer in (("raw", bronze), ("enriched", silver)):
        layer.write.parquet(f"{scratch}/{name}")
        stored.append(spark.read.parquet(f"{scratch}/{name}"))
    quantiles = health.approx_latency_quantiles(health.layer_latency(*stored))
    assert [r["row_count"] for r in quantiles.collect()] == [4]
    plan = quantiles._jdf.queryExecution().executedPlan().toString()  # also holds what Spark changed while running
    assert "isFinalPlan=true" in plan and "SortMergeJoin" in plan and "Broadcast" not in plan


def test_latency_reads_each_raw_id_once(spark):
    _, bronze, silver = layers(spark)
    bronze, silver = (spark.createDataFrame([], layer.schema) for layer in (bronze, silver))
    plan = health.layer_latency(bronze, silver)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all(") == 1


def test_enrichment_does_not_check_accepted_texts_again(spark):
    _, bronze, _ = layers(spark)
    plan = enrich.to_silver(spark.createDataFrame([], bronze.schema))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson(") == 1 and "xxhash64" not in plan
    event = next(line for line in plan.splitlines() if "_event, " in line)
    assert event.count("$.timestamp") == 1


def test_sla_boundary_and_empty(spark):
    rows = [(f"T{i}", 0, i, 0, i, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1), 2000) for i in range(3)]
    latest = spark.createDataFrame(rows, "transaction_id string, bronze_partition int, bronze_offset bigint, "
                                         "silver_partition int, silver_offset bigint, ingestion_time timestamp_ntz, "
                                         "processed_time timestamp_ntz, latency_ms bigint")
    r = health.latency_sla(latest).first()
    assert (r["sample_size"], r["p95_latency_ms"], r["sla_met"]) == (3, 2000.0, False)
    assert health.latency_sla(latest.limit(0)).count() == 0
    assert health.latency_box_stats(latest.limit(0)).count() == 0


def test_numeric_ids_have_one_text_in_all_layers(spark):
    """1.50 and 1.5 are different ids; a member of the same name inside another one changes neither."""
    ids = ["1.50", "1.5", "1e3", '"1.5"']
    texts = [f'{{"notes":{{"transaction_id":1.500,"x":"}}"}},"transaction_id":{i},"user_id":{i},"amount":9}}' for i in ids]
    msgs = messages(spark, texts)
    parsed = ingest.parse_messages(msgs)
    bronze = ingest.to_bronze(parsed, AS_OF)
    silver = enrich.to_silver(bronze, AS_OF)
    pairs = health.layer_latency(bronze, silver).collect()
    assert sorted((r["bronze_offset"], r["silver_offset"]) for r in pairs) == [(0, 0), (1, 1), (1, 3), (2, 2), (3, 1), (3, 3)]
    assert tuple(profile.basic_stats(bronze).first())[:3] == (4, 3, 3)
    counts = health.reconcile_layers(msgs, bronze, silver).first()
    assert counts["distinct_bronze_ids"] == counts["distinct_silver_ids"] == 3
    assert [r["msg_offset"] for r in erasure.messages_of(parsed, ["1.50"]).collect()] == [0]
