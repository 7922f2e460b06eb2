from pyspark.sql import functions as F

import corpus_pipeline
from txnlens.llm.text import written


def test_stages_follow_each_other(spark, data_dir):
    root = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = written(stage(spark, docs, root), "test")
        counts.append(docs.count())
        if stage is not corpus_pipeline.packed:
            assert docs.columns == columns, name
    total, known, cleaned, distinct, mix, pieces = counts
    assert 0.9 * total < known <= total and cleaned == known and 0.5 * known < distinct < known
    assert mix > distinct and pieces >= mix


def test_empty_table(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, data_dir)
        assert docs.count() == 0


def test_stages_carry_any_further_columns(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    names = ["copies", "copy", "lang_pred", "lines_removed", "component_id", "size"]
    marked = docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id")) for name in names})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        plain, got = stage(spark, docs, data_dir), stage(spark, marked, data_dir)
        assert got.columns == marked.columns
        assert all(r[name] == f"{name}{r['doc_id']}" for r in got.collect() for name in names)
        assert sorted(r[0] for r in got.select("doc_id").collect()) == sorted(r[0] for r in plain.select("doc_id").collect())


def test_near_copies_without_an_id_go(spark, data_dir):
    text = " ".join(f"word{k}" for k in range(300))
    docs = spark.createDataFrame([(7, text), (None, text), (None, "quite another text of a few words")], "doc_id long, text string")
    left = corpus_pipeline.without_near_duplicates(spark, docs, data_dir).collect()
    assert sorted((r["doc_id"] or 0, r["text"][:5]) for r in left) == [(0, "quite"), (7, "word0")]
