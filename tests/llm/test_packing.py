import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from txnlens.llm import jobs, packing

SCHEMA = "doc_id long, text string, length string, ids string"


def check(rows, texts):
    """Each text's ids lie in exactly one piece each, and no sequence overflows or has a gap."""
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file())
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for doc, text in texts.items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        at = 0
        for r in sorted(by_doc[doc], key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == len(ids)
            at += r["length"]
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"]:at].tobytes())
        assert at == len(ids)
    for spans in by_sequence.values():
        ends = [0, *np.cumsum([n for _, n in sorted(spans)])]
        assert [o for o, _ in sorted(spans)] == ends[:-1] and ends[-1] <= 2048
    return sum(n for s in by_sequence.values() for _, n in s) / (2048 * len(by_sequence))


def test_whole_table_is_packed_tightly(spark, data_dir):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{data_dir}/odd/documents.parquet").collect()}
    rows = jobs.packed_sequences(spark, f"{data_dir}/odd").collect()
    assert check(rows, texts) > 0.985


def test_odd_texts(spark):
    rng = random.Random(5)
    alphabet = ["a", "B", "É", "é", " ", "\n", "\x1f", " ", "'s", "'", ".", "<|endoftext|>", "<|", "1", "ß",
                "İ", "中", "…", "-", "“", "　", "don't", "I'LL", "\x00", "🙂"]
    texts = {i: "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 40))) for i in range(300)}
    texts |= {1000: None, 1001: "", 1002: "word " * 30_000}
    docs = spark.createDataFrame([(i, t, None, None) for i, t in texts.items()], SCHEMA)
    check(packing.pack(docs, jobs.tokenizer_file()).collect(), texts)
    assert packing.pack(docs.limit(0), jobs.tokenizer_file()).count() == 0
    twice = docs.where("doc_id = 1001").union(docs.where("doc_id = 1001")).unionByName(
        docs.where("doc_id = 1001").withColumn("doc_id", docs["doc_id"] * None))
    assert packing.pack(twice, jobs.tokenizer_file()).count() == 3


def test_patterns_hold_the_demand():
    rng = np.random.default_rng(1)
    for capacity, n in ((256, 200), (256, 3), (64, 60)):
        demand = {int(w): int(k) for w, k in zip(rng.permutation(capacity)[:n] + 1, rng.integers(1, 5000, n))}
        found = packing.patterns(demand, capacity)
        held = {w: sum(p.get(w, 0) * k for p, k in found) for w in demand}
        assert held == demand and all(sum(w * a for w, a in p.items()) <= capacity for p, _ in found)
