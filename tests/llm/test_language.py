import math

import numpy as np
import pyarrow as pa

from txnlens.llm import jobs, language
from txnlens.llm.text import utf8

SCHEMA = "doc_id long, text string, lang string, score string"


def plain_bits(train, text):
    """Code length of ``text`` by the same escape rule, one byte at a time from plain counts."""
    counts = {}
    for t in train:
        t = b"\n\n\n" + t.encode()
        for i in range(3, len(t)):
            for m in range(4):
                counts.setdefault(t[i - m:i], {}).setdefault(t[i], 0)
                counts[t[i - m:i]][t[i]] += 1

    def spread(context):
        seen = counts.get(context, {})
        below = spread(context[1:]) if context else [1 / 256] * 256
        if not seen:
            return below
        n, d = sum(seen.values()), len(seen)
        mass = sum(p for b, p in enumerate(below) if b not in seen)
        return [seen[b] / (n + d) if b in seen else d / (n + d) * p / mass for b, p in enumerate(below)]

    t = b"\n\n\n" + text.encode()
    return sum(-math.log2(spread(t[i - 3:i])[t[i]]) for i in range(3, len(t)))


def test_code_lengths_match_plain_counts(spark):
    texts = {"a": ["the cat sat", "the mat", ""], "b": ["der hund saß", "ß"]}
    rows = [(i, t, k, None) for i, (k, t) in enumerate((k, t) for k, v in texts.items() for t in v)]
    model = language.train(spark.createDataFrame(rows, SCHEMA))
    probes = ["the hat", "", "x", "ß", "\x00\x00", "der the \nsat", "t"]
    for chunk in (1 << 20, 5):
        language.CHUNK, kept = chunk, language.CHUNK
        got = model.code_lengths(*utf8(pa.array(probes)))
        language.CHUNK = kept
        want = [[plain_bits(v, p) for v in texts.values()] for p in probes]
        assert np.allclose(got, want, rtol=1e-4)


def test_held_out_accuracy(spark, data_dir):
    found = jobs.language_predictions(spark, f"{data_dir}/sf0.01")
    truth = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    rows = found.where("held_out").join(truth, "doc_id").where("lang is not null").collect()
    assert len(rows) > 100 and sum(r["lang"] == r["lang_pred"] for r in rows) > 0.97 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_odd_rows(spark):
    rows = [(1, None, "en", "x"), (2, "", None, "x"), (3, "12 !?", "en", "x"), (None, "abc", "en", None),
            (4, "a" * 3_000_000, None, None), (4, "abc", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r["doc_id"] or 0, r["lang_pred"], r["score"]) for r in
                 language.identify(docs, language.train(docs)).collect())
    assert got == [(0, "en", 1.0), (1, "und", 0.0), (2, "und", 0.0), (3, "und", 0.0), (4, "en", 1.0), (4, "en", 1.0)]
    assert language.identify(docs, language.train(docs.limit(0))).where("lang_pred = 'und'").count() == len(rows)
    assert language.identify(docs.limit(0), language.train(docs)).count() == 0
