from txnlens.sources import storage


def test_snapshots_publish_the_latest_complete_write(spark, scratch):
    table = f"{scratch}/gold_table"
    assert storage.read_snapshot(spark, table) is None
    first = storage.write_snapshot(spark.createDataFrame([(1, "a")], "k int, v string"), table)
    second = storage.write_snapshot(spark.createDataFrame([(1, "b"), (2, "c")], "k int, v string"), table)
    assert first != second
    assert storage.latest_snapshot(spark, table) == second
    assert sorted(map(tuple, storage.read_snapshot(spark, table).collect())) == [(1, "b"), (2, "c")]
    # The earlier snapshot stays readable as it was.
    assert [tuple(r) for r in spark.read.parquet(first).collect()] == [(1, "a")]


def test_work_root_uses_the_session_checkpoint_folder(spark):
    root = storage.work_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    assert storage.new_folder(spark, "x").startswith(root + "/txnlens/x/")
