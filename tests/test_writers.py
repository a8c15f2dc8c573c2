"""Partition overwrite, upsert, delete-insert and append, checked by content."""

import shutil

import pytest
from pyspark.sql import functions as F
from aerolake.session import new_store
from aerolake.sinks import tables
from aerolake.sinks.tables import create_or_append, delete_insert, overwrite_partitions, present_rows, upsert
from aerolake.sources.tables import read_table, table_exists

SCHEMA = "k int, v string, p string"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture
def path(spark):
    return new_store(spark, "writer-test") + "/t"


def test_overwrite_replaces_only_touched_partitions(spark, path):
    overwrite_partitions(spark.createDataFrame([(1, "a", "A"), (2, "b", "B")], SCHEMA), path, ["p"])
    overwrite_partitions(spark.createDataFrame([(3, "a2", "A")], SCHEMA), path, ["p"])
    assert rows(read_table(spark, path, SCHEMA)) == [(2, "b", "B"), (3, "a2", "A")]


def test_tasks_share_the_partitions_of_a_small_batch(spark, path):
    overwrite_partitions(spark.range(100).selectExpr("int(id) AS k", "'x' AS v", "string(id) AS p"), path, ["p"])
    task = F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)
    assert spark.read.schema(SCHEMA).parquet(path).select(task).distinct().count() > 1


def test_few_tasks_list_a_table_of_many_partitions(spark, path):
    overwrite_partitions(spark.range(60).selectExpr("int(id) AS k", "'x' AS v", "string(id) AS p"), path, ["p"])
    context, tracker = spark.sparkContext, spark.sparkContext.statusTracker()

    def listing_tasks(group, action):
        context.setJobGroup(group, group)
        action()
        context.setLocalProperty("spark.jobGroup.id", None)
        stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds]
        return sum(stage.numTasks for stage in stages)

    assert listing_tasks(f"exists {path}", lambda: table_exists(spark, path, SCHEMA)) == 0
    assert 0 < listing_tasks(f"read {path}", lambda: read_table(spark, path, SCHEMA)) <= int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_overwrite_empty_batch_changes_nothing(spark, path):
    overwrite_partitions(spark.createDataFrame([(1, "a", "A")], SCHEMA), path, ["p"])
    overwrite_partitions(spark.createDataFrame([], SCHEMA), path, ["p"])
    assert rows(read_table(spark, path, SCHEMA)) == [(1, "a", "A")]


def test_overwrite_rejects_bad_partition_columns(spark, path):
    df = spark.createDataFrame([(1, "a", "A")], SCHEMA)
    with pytest.raises(ValueError):
        overwrite_partitions(df, path, ["missing"])
    with pytest.raises(ValueError):
        overwrite_partitions(df.select("p"), path, ["p"])


def test_upsert_updates_inserts_and_is_idempotent(spark, path):
    assert not table_exists(spark, path, SCHEMA)
    upsert(spark, spark.createDataFrame([(1, "x", "A"), (2, "y", "A"), (5, "z", "B")], SCHEMA), path, SCHEMA, ["k", "p"], ["p"])
    batch = spark.createDataFrame([(2, "y2", "A"), (3, "w", "A"), (2, "y3", "A")], SCHEMA)
    upsert(spark, batch, path, SCHEMA, ["k", "p"], ["p"])
    expected = [(1, "x", "A"), (2, "y2", "A"), (2, "y3", "A"), (3, "w", "A"), (5, "z", "B")]
    assert rows(read_table(spark, path, SCHEMA)) == expected
    upsert(spark, batch, path, SCHEMA, ["k", "p"], ["p"])
    assert rows(read_table(spark, path, SCHEMA)) == expected


def test_upsert_requires_partition_in_key(spark, path):
    with pytest.raises(ValueError):
        upsert(spark, spark.createDataFrame([(1, "x", "A")], SCHEMA), path, SCHEMA, ["k"], ["p"])


def test_delete_insert_replaces_whole_city(spark, path):
    overwrite_partitions(spark.createDataFrame([(1, "x", "A"), (2, "x", "A"), (3, "x", "A"), (4, "y", "B")], SCHEMA), path, ["p"])
    delete_insert(spark, spark.createDataFrame([(9, "x2", "A")], SCHEMA), path, SCHEMA, "p", ["p"])
    assert rows(read_table(spark, path, SCHEMA)) == [(4, "y", "B"), (9, "x2", "A")]


def test_create_or_append_keeps_repeats(spark, path):
    df = spark.createDataFrame([(1, "x", "A"), (1, "x", "A")], SCHEMA)
    create_or_append(df, path, ["p"])
    create_or_append(df, path, ["p"])
    assert read_table(spark, path, SCHEMA).count() == 4
    assert read_table(spark, path, SCHEMA).where(F.col("p") == "A").count() == 4


def test_merge_stopped_while_replacing_partitions_loses_nothing(spark, path, monkeypatch):
    upsert(spark, spark.createDataFrame([(1, "x", "A"), (2, "y", "B")], SCHEMA), path, SCHEMA, ["k", "p"], ["p"])

    def stop(df, where, *rest):
        """Stands for a job that dies after Spark removed the old partition."""
        shutil.rmtree(f"{path}/p=A")
        raise RuntimeError("stopped")

    batch = spark.createDataFrame([(3, "z", "A")], SCHEMA)
    with monkeypatch.context() as m:
        m.setattr(tables, "_replace", stop)
        with pytest.raises(RuntimeError):
            upsert(spark, batch, path, SCHEMA, ["k", "p"], ["p"])
    assert rows(read_table(spark, path, SCHEMA)) == [(2, "y", "B")]
    for _ in range(2):
        upsert(spark, batch, path, SCHEMA, ["k", "p"], ["p"])
        assert rows(read_table(spark, path, SCHEMA)) == [(1, "x", "A"), (2, "y", "B"), (3, "z", "A")]


def test_stopped_merge_never_undoes_newer_writes(spark, path, monkeypatch):
    upsert(spark, spark.createDataFrame([(1, "x", "A"), (2, "y", "B")], SCHEMA), path, SCHEMA, ["k", "p"], ["p"])
    replace = tables._replace

    def stop_after(*args):
        """Stands for a job that dies once its rows are in place, before it has tidied up."""
        replace(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(tables, "_replace", stop_after)
        with pytest.raises(RuntimeError):
            upsert(spark, spark.createDataFrame([(3, "z", "A")], SCHEMA), path, SCHEMA, ["k", "p"], ["p"])
    overwrite_partitions(spark.createDataFrame([(4, "new", "A")], SCHEMA), path, ["p"])
    create_or_append(spark.createDataFrame([(5, "newer", "A")], SCHEMA), path, ["p"])
    upsert(spark, spark.createDataFrame([(6, "w", "B")], SCHEMA), path, SCHEMA, ["k", "p"], ["p"])
    assert rows(read_table(spark, path, SCHEMA)) == [(2, "y", "B"), (4, "new", "A"), (5, "newer", "A"), (6, "w", "B")]


def test_replace_keys_drops_keys_without_new_rows(spark, path):
    overwrite_partitions(spark.createDataFrame([(1, "x", "A"), (1, "x2", "A"), (2, "y", "A"), (3, "z", "B"), (4, "v", "C")], SCHEMA), path, ["p"])
    keys = spark.createDataFrame([(1, "A"), (3, "B"), (7, "D"), (8, "E")], "k int, p string")
    for _ in range(2):
        tables.replace_keys(spark, spark.createDataFrame([(1, "x3", "A"), (7, "u", "D")], SCHEMA), keys, path, SCHEMA, ["p"])
        assert rows(present_rows(read_table(spark, path, SCHEMA), ["p"])) == [(1, "x3", "A"), (2, "y", "A"), (4, "v", "C"), (7, "u", "D")]


def test_delete_insert_on_any_column(spark, path):
    stored = [(1, "x", "A"), (2, "y", "A"), (3, "x", "B"), (4, None, "C"), (5, "y", None)]
    overwrite_partitions(spark.createDataFrame(stored, SCHEMA), path, ["p"])
    batch = spark.createDataFrame([(9, "x", "D"), (8, "x", None)], SCHEMA)
    for _ in range(2):
        delete_insert(spark, batch, path, SCHEMA, "v", ["p"])
        got = set(rows(present_rows(read_table(spark, path, SCHEMA), ["p"]).na.fill("-")))
        assert got == {(2, "y", "A"), (4, "-", "C"), (5, "y", "-"), (8, "x", "-"), (9, "x", "D")}
    delete_insert(spark, batch.limit(0), path, SCHEMA, "v", ["p"])
    assert present_rows(read_table(spark, path, SCHEMA), ["p"]).count() == 5
