import re

import pytest

from txnlens.llm import jobs, mixing

SCHEMA = "doc_id long, text string, source string, size string"


def test_targets_reshare_the_excess():
    got = mixing.targets({"b": 100, "a": 10, None: 1000, "c": 0})
    # a (weight 3) stops at 20, b (weight 1) and null (weight 3) share the rest; c has nothing to give.
    assert got["a"] == 20 and got["c"] == 0
    assert sum(got.values()) == pytest.approx(1.5 * 1110)
    assert got["b"] == 200 and got[None] == pytest.approx(1445)


def test_balanced_over_blocks(spark):
    rows = [(i, None, f"s{i % 3}" if i % 7 else None, i * i % 997 + 1) for i in range(3000)]
    sized = spark.createDataFrame([(i, s, n) for i, _, s, n in rows], "doc_id long, source string, size long")
    runs = [mixing.attach(sized.repartition(k), mixing.mix(sized.repartition(k), block_rows=100)).collect()
            for k in (2, 5)]
    picks = [sorted((r["doc_id"], r["copies"]) for r in run) for run in runs]
    assert picks[0] == picks[1] and len(picks[0]) == 3000
    for s in {r["source"] for r in runs[0]}:
        own = [r for r in runs[0] if r["source"] == s]
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) <= 2000
        assert abs(sum(r["copies"] for r in own) - len(own) * own[0]["target"] / own[0]["source_size"]) <= 3


def test_whole_table(spark, data_dir):
    rows = jobs.source_mix(spark, f"{data_dir}/odd").collect()
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{data_dir}/odd/documents.parquet").collect()}
    assert len(rows) == len(texts)
    assert all(r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]] or "")) for r in rows)
    assert all(r["taken"] % r["size"] == 0 and r["taken"] <= 2 * r["size"] for r in rows if r["size"])


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b", None, "x"), (1, None, "s", "x"), (1, "a", "s", "x"), (1, "a", "s", "x")],
                                 SCHEMA)
    sized = mixing.sizes(docs)
    got = mixing.attach(sized, mixing.mix(sized))
    assert got.count() == 4
    assert mixing.mix(sized.limit(0)).count() == 0
