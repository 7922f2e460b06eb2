import numpy as np
import pytest

from txnlens.operators import stats


@pytest.mark.parametrize("in_memory", [0, 100_000])
def test_exact_quantiles_match_numpy_with_groups_and_duplicates(spark, in_memory):
    rng = np.random.default_rng(3)
    vals = [float(v) for v in rng.integers(0, 50, 500)] + [7.0] * 300
    groups = [i % 3 for i in range(len(vals))]
    df = spark.createDataFrame([(g, v) for g, v in zip(groups, vals)], "g int, v double").repartition(5)
    qs = [0.0, 0.25, 0.5, 0.9, 0.99, 1.0]
    got = stats.exact_quantiles(df, "v", qs, ["g"], max_distinct_in_memory=in_memory)
    for g in range(3):
        xs = np.array([v for gg, v in zip(groups, vals) if gg == g])
        assert got[(g,)] == pytest.approx(list(np.percentile(xs, [q * 100 for q in qs])))


@pytest.mark.parametrize("in_memory", [0, 100_000])
def test_exact_quantiles_single_and_empty(spark, in_memory):
    one = spark.createDataFrame([(4.0,)], "v double")
    assert stats.exact_quantiles(one, "v", [0.5, 0.95], max_distinct_in_memory=in_memory) == {(): [4.0, 4.0]}
    assert stats.exact_quantiles(one.limit(0), "v", [0.5], max_distinct_in_memory=in_memory) == {}


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(5)
    xs = rng.normal(size=400)
    df = spark.createDataFrame([(float(x),) for x in xs], "v double")
    got = {r["bin"]: r["row_count"] for r in stats.histogram(df, "v", 30).collect()}
    counts, _ = np.histogram(xs, bins=30)
    assert got == {i + 1: int(c) for i, c in enumerate(counts) if c}


def test_histogram_constant(spark):
    df = spark.createDataFrame([(2.0,), (2.0,)], "v double")
    assert [tuple(r) for r in stats.histogram(df, "v", 50).collect()] == [(1, 2.0, 2.0, 2)]


def test_box_stats(spark):
    xs = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 100.0]
    df = spark.createDataFrame([(x,) for x in xs], "v double")
    r = stats.box_stats(df, "v").first()
    q1, med, q3 = np.percentile(xs, [25, 50, 75])
    assert (r["q1"], r["median"], r["q3"]) == (q1, med, q3)
    assert (r["lower_whisker"], r["upper_whisker"], r["beyond"]) == (1.0, 8.0, 1)


def test_histogram_computes_values_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(row):
        seen.add(1)
        return row

    df = spark.createDataFrame(spark.sparkContext.parallelize([(float(v),) for v in range(20)], 2).map(count), "v double")
    assert sum(r["row_count"] for r in stats.histogram(df, "v", 5).collect()) == 20
    assert seen.value == 20
