import numpy as np

from txnlens.llm import jobs, vectors

SCHEMA = "vec_id long, label int, embedding array<float>, n long, node long"


def plain(rows):
    ids = [r[0] for r in rows]
    unit = []
    for _, label, x, *_ in rows:
        x = np.array([np.nan if v is None else v for v in x or []], np.float32).astype(float)
        fine = label is not None and len(x) and np.isfinite(x).all() and x.any()
        unit.append(x / np.linalg.norm(x) if fine else None)
    count, root = [0] * len(rows), list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            a, b = unit[i], unit[j]
            if a is not None and b is not None and rows[i][1] == rows[j][1] and len(a) == len(b) and a @ b >= 0.98:
                count[i] += 1
                count[j] += 1
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return {ids[i]: (count[i], ids[find(i)]) for i in range(len(rows))}


def test_against_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 24))
    rows = []
    for i in range(900):
        x = centres[i % 60 if i % 3 else 0] + rng.normal(size=24) * rng.choice([0, 0.05, 0.12, 0.2])
        rows.append((2 * i, int(i % 2), [float(v) for v in x], None, None))
    rows += [(5001, None, rows[0][2], None, None), (5003, 0, None, None, None), (5005, 0, [0.0] * 24, None, None),
             (5007, 0, [float("nan")] * 24, None, None), (5009, 0, [None] + [1.0] * 23, None, None),
             (5011, 0, [1.0, 2.0], None, None), (5013, 0, [2.0, 4.0], None, None), (5015, 1, [], None, None)]
    want = plain(rows)
    for block in (1500, 40):
        got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in
               vectors.near_duplicates(spark.createDataFrame(rows, SCHEMA), block_rows=block).collect()}
        assert set(got) == set(want) and all(got[k][0] <= want[k][0] for k in want)
        assert sum(n for n, _ in got.values()) >= 0.97 * sum(n for n, _ in want.values())
        assert sum(got[k][1] == want[k][1] for k in want) >= 0.97 * len(want)


def test_finds_links_of_a_dense_group_at_any_table_size(spark):
    rng = np.random.default_rng(4)
    for n in (1_000, 4_000, 16_000):
        x = rng.normal(size=(n, 64))
        x[::3] = rng.normal(size=64) + 0.14 * rng.normal(size=(len(x[::3]), 64))
        x = x.astype(np.float32).astype(float)
        unit = x[::3] / np.linalg.norm(x[::3], axis=1, keepdims=True)
        want = (unit @ unit.T >= 0.98).sum() - len(unit)
        rows = spark.createDataFrame([(i, 1, v, None, None) for i, v in enumerate(x.tolist())], SCHEMA)
        got = sum(r["n_links"] for r in vectors.near_duplicates(rows).collect())
        assert want > n and 0.95 * want <= got <= want


def test_recall_on_whole_table_with_near_copies(spark, data_dir, scratch):
    table = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet")
    rng = np.random.default_rng(5)
    copies = []
    for k, r in enumerate(table.orderBy("vec_id").limit(100).collect() * 4):
        x = np.array(r["embedding"])
        noise = rng.normal(size=len(x)) * np.linalg.norm(x) / len(x) ** 0.5
        copies.append((10_000_000 + k, (x + rng.choice([0.05, 0.1, 0.15]) * noise).tolist(), r["label"]))
    copies = spark.createDataFrame(copies, table.select("vec_id", "embedding", "label").schema)
    table.select("vec_id", "embedding", "label").union(copies).write.parquet(f"{scratch}/embeddings.parquet")
    rows = spark.read.parquet(f"{scratch}/embeddings.parquet").collect()
    want = plain([(r["vec_id"], r["label"], r["embedding"]) for r in rows])
    got = {r["vec_id"]: r["n_links"] for r in jobs.near_duplicate_vectors(spark, scratch).collect()}
    assert sum(n for n, _ in want.values()) > 1_000
    assert sum(got.values()) >= 0.95 * sum(n for n, _ in want.values())
    assert all(got[k] <= n for k, (n, _) in want.items())


def test_nothing_to_link(spark):
    assert vectors.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    got = vectors.near_duplicates(spark.createDataFrame([(None, 1, [1.0], None, None), (4, 1, [1.0], None, None)], SCHEMA))
    assert sorted((r["vec_id"] or 0, r["n_links"], r["component_id"], r["kept"]) for r in got.collect()) == [
        (0, 1, 4, False), (4, 1, 4, True)]


def test_compared_pairs_grow_slower_than_the_square_of_the_table(spark):
    rng = np.random.default_rng(6)
    share = []
    for n in (2_000, 8_000, 32_000):
        x = rng.normal(size=(n, 32))
        rows = spark.createDataFrame([(i, "a", 1, v) for i, v in enumerate(x.tolist())],
                                     "node long, label string, n long, embedding array<double>")
        unit = x / np.linalg.norm(x, axis=1, keepdims=True)
        pivots = vectors.spread(unit[:4 * (32 + 2 * int(n ** 0.5))], 32 + 2 * int(n ** 0.5))
        groups = vectors.deal(vectors.nearest_pivots(rows, pivots)).groupBy("group").count()
        share.append(groups.selectExpr("sum(count * (count - 1) / 2)").first()[0] / (n * (n - 1) / 2))
    assert share[2] < share[1] / 2 < share[0] / 4
