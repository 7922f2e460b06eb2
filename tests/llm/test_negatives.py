import numpy as np
from pyspark.sql import functions as F

from txnlens.llm import negatives

SCHEMA = "vec_id long, label string, embedding array<double>, leaf int, score long"


def plain(rows, is_anchor):
    """All results by scoring every pair."""
    rows = [(i, label, np.array(x, np.int64)) for i, label, x, *_ in rows if i is not None and label is not None and x]
    out = set()
    for a, label, x in rows:
        if not is_anchor(a):
            continue
        ranked = sorted((-int(x @ y), i, other) for i, other, y in rows if i != a and len(y) == len(x))
        for p, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [r for r in ranked if r[2] != label and -30 * p <= -100 * r[0] <= -90 * p][:10]
            out |= {(a, positive, k + 1, i, -p, -s) for k, (s, i, _) in enumerate(fits)}
    return out


def made_up_vectors(n=1200):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 16)) * 40
    for i in range(n):
        kind = rng.integers(12)
        x = centres[kind] + rng.normal(size=16) * rng.choice([0, 5, 30])  # no noise: exact copies
        yield i, f"l{(kind + (i % 7 == 0)) % 5}", np.floor(x).tolist()
    for i in range(n, n + 400):  # one crowded place
        yield i, "l1", np.floor(centres[0]).tolist()
    yield from [(None, "l1", [1.0] * 16), (n + 500, None, [1.0] * 16), (n + 510, "l1", None), (n + 520, "l1", []),
                (n + 530, "l1", [0.0] * 16), (10_000, "l1", [1.0, 2.0]), (10_001, "l1", [2.0, 2.0]), (10_002, "l2", [1.0, 1.0])]


def test_against_all_pairs(spark, monkeypatch):
    rows = [(*r, 0, 0) for r in made_up_vectors()]
    want = plain(rows, lambda i: i % 10 == 0)
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert {tuple(r) for r in negatives.mine(table, F.col("vec_id") % 10 == 0).collect()} == want and len(want) > 1000
    monkeypatch.setattr(negatives, "ANCHORS_AT_ONCE", 60)
    monkeypatch.setattr(negatives, "SAMPLE_ROWS", 300)
    monkeypatch.setattr(negatives, "LEAF_ROWS", 50)
    assert {tuple(r) for r in negatives.mine(table, F.col("vec_id") % 10 == 0).collect()} == want


def test_tree_skips_leaves_but_no_row_in_reach():
    rng = np.random.default_rng(2)
    rows = np.floor(rng.normal(size=(40, 8))[rng.integers(40, size=6000)] * 100 + rng.normal(size=(6000, 8)) * 5)
    tree = negatives.Tree(rows[:2000])
    ranges = tree.ranges()
    leaf = tree.place(rows, ranges)
    queries = rows[:50]
    scores = queries @ rows.T
    low, high = np.quantile(scores, 0.99, axis=1), scores.max(axis=1)
    reached = tree.reached(queries, low, high, ranges)
    wanted = (scores >= low[:, None]) & (scores <= high[:, None])
    assert all(reached[q, leaf[r]] for q, r in zip(*np.nonzero(wanted)))
    assert tree.leaves > 10 and reached.mean() < 0.5


def test_quantized(spark):
    rows = [([0.5, -0.001],), ([float("nan")],), ([float("inf")],), ([None, 1.0],), ([],), (None,)]
    table = spark.createDataFrame(rows, "x array<float>").select(negatives.quantized(F.col("x")))
    assert [r[0] for r in table.collect()] == [[128, -1], None, None, None, None, None]


def test_no_vectors(spark):
    assert negatives.mine(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
