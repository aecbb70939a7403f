"""Tests for atomic publishing, table layouts and scratch storage."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name

from tests.builders import make_df, rows
from tillstream.maintenance.compaction import find_unused_paths
from tillstream.storage.appended import MAX_UNCOMPACTED_WRITES, AppendOnlyTable
from tillstream.storage.folders import commit_batch
from tillstream.storage.layout import OUT_OF_RANGE, Layout, range_bucket
from tillstream.storage.scratch import materialize, get_checkpoint_dir
from tillstream.storage.store import MissingTable, PublishConflictError, Store

PARTITIONED_LAYOUT = Layout("part", ("value",))
SMALL_FILES_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def append(store, df):
    draft = store.draft()
    draft.append("numbers", df, PARTITIONED_LAYOUT)
    draft.publish()


def commit_micro_batch(store, batch_id, df):
    store.declare("numbers", df, PARTITIONED_LAYOUT, "feed")
    commit_batch(
        store.files, "numbers", "feed", batch_id, df, PARTITIONED_LAYOUT.in_place
    )


def test_multi_table_changes_are_published_atomically(spark, store):
    draft = store.draft()
    draft.replace("first", spark.range(2))
    draft.replace("second", spark.range(3))
    assert draft.read("second").count() == 3
    with pytest.raises(MissingTable):
        store.read("first")
    draft.publish()
    reopened = Store(spark, store.path)
    assert (reopened.read("first").count(), reopened.read("second").count()) == (2, 3)


def test_readers_are_isolated_from_overwrites_and_failed_writes(spark, store):
    original_df = store.save("numbers", spark.range(2))
    store.save("numbers", spark.range(5))
    with pytest.raises(PySparkException):
        store.save("numbers", spark.range(9).selectExpr("1 DIV (id - 7) AS id"))
    assert (original_df.count(), store.read("numbers").count()) == (2, 5)


def test_partition_overwrite_preserves_other_partitions(spark, store):
    store.save(
        "numbers",
        make_df(spark, part=[1, 2, None], value=[10, 20, 30]),
        PARTITIONED_LAYOUT,
    )
    original_files = store.latest().read("numbers", ["1"]).inputFiles()
    draft = store.draft()
    draft.replace(
        "numbers",
        make_df(spark, part=[3], value=[40]),
        PARTITIONED_LAYOUT,
        ["2", "3", None],
    )
    draft.publish()
    assert rows(store.read("numbers")) == [(1, 10), (3, 40)]
    assert store.latest().read("numbers", ["1"]).inputFiles() == original_files
    unused_names = {Path(path).name for path in find_unused_paths(store)}
    assert unused_names == {"1.json", "part=2", "part=__HIVE_DEFAULT_PARTITION__"}


def test_store_is_readable_after_deleting_old_manifests(spark, store):
    for value in range(3):
        append(store, make_df(spark, part=[1], value=[value]))
    for path in find_unused_paths(store):
        Path(path).unlink()
    assert Store(spark, store.path).read("numbers").count() == 3


def test_rewrite_preserves_concurrent_streaming_appends(spark, store):
    commit_micro_batch(store, 0, make_df(spark, part=[1], value=[1]))
    draft = store.draft()
    scaled_df = draft.read("numbers").withColumn("value", col("value") * 100)
    commit_micro_batch(store, 1, make_df(spark, part=[1], value=[2]))
    draft.replace("numbers", scaled_df, PARTITIONED_LAYOUT)
    draft.publish()
    commit_micro_batch(store, 2, make_df(spark, part=[1], value=[3]))
    assert rows(store.read("numbers"), "value") == [(2,), (3,), (100,)]


def test_micro_batch_commits_do_not_write_new_manifests(spark, store):
    for batch_id in [*range(30), 29]:
        commit_micro_batch(
            store,
            batch_id,
            spark.range(batch_id % 2).selectExpr("1 AS part", "id AS value"),
        )
    assert store.latest().number == 1
    assert find_unused_paths(store) == []
    assert Store(spark, store.path).read("numbers").count() == 15

    AppendOnlyTable("numbers", PARTITIONED_LAYOUT).compact(store)
    assert len(store.latest().table("numbers").folders) == 1
    assert len(find_unused_paths(store)) == 1 + 30
    assert store.read("numbers").count() == 15


def test_small_appends_are_compacted_without_rewriting_large_append(spark, store):
    table = AppendOnlyTable("numbers", Layout())
    draft = store.draft()
    table.append(draft, spark.range(100_000).selectExpr("xxhash64(id) AS id"))
    large_append_folders = set(draft.table("numbers").folders)
    for i in range(2 * MAX_UNCOMPACTED_WRITES):
        table.append(draft, spark.range(i, i + 1, numPartitions=1))
        assert large_append_folders < set(draft.table("numbers").folders)
        assert len(draft.table("numbers").folders) <= MAX_UNCOMPACTED_WRITES
    assert table.read(draft).count() == 100_000 + 2 * MAX_UNCOMPACTED_WRITES


def test_concurrent_overwrites_conflict(spark, store):
    stale_draft = store.draft()
    stale_draft.replace("numbers", spark.range(1))
    store.save("numbers", spark.range(2))
    with pytest.raises(PublishConflictError):
        stale_draft.publish()
    assert store.read("numbers").count() == 2


def test_concurrent_metadata_updates_conflict(store):
    first_draft = store.draft()
    second_draft = store.draft()
    first_draft.notes["batch"] = second_draft.notes["batch"] = 0
    first_draft.publish()
    with pytest.raises(PublishConflictError):
        second_draft.publish()


def test_empty_table_preserves_schema(spark, store):
    empty_df = make_df(spark, part=[1], value=["a"]).limit(0)
    assert store.save("numbers", empty_df, PARTITIONED_LAYOUT).dtypes == empty_df.dtypes


def test_files_cover_disjoint_ranges(spark, configure, store):
    configure(SMALL_FILES_CONF)
    df = spark.range(5_000).selectExpr("1 AS part", "hash(id) AS value")
    by_file = store.save("numbers", df, PARTITIONED_LAYOUT).groupBy(input_file_name())
    bounds = rows(
        by_file.agg(F.min("value"), F.max("value")), "min(value)", "max(value)"
    )
    assert len(bounds) == 8
    assert all(prev[1] < curr[0] for prev, curr in zip(bounds, bounds[1:]))


def test_hot_key_is_written_by_multiple_tasks(spark, configure, store):
    configure(SMALL_FILES_CONF)
    df = spark.range(8_000, numPartitions=8).selectExpr("1 AS part", "1 AS value")
    assert len(store.save("numbers", df, PARTITIONED_LAYOUT).inputFiles()) >= 4


def test_small_table_coalesces_shuffle_partitions_into_one_file(
    spark, configure, store
):
    configure({"spark.sql.shuffle.partitions": "500"})
    df = spark.range(1_000, numPartitions=1).selectExpr("1 AS part", "id AS value")
    assert len(store.save("numbers", df, PARTITIONED_LAYOUT).inputFiles()) == 1


def test_range_buckets(spark):
    ids = make_df(spark, id=[None, -(2**63), 0, 1, 10_000, 10_001, 140_000, 140_001])
    buckets = ids.select(
        "id", range_bucket(col("id"), range(1, 140_001, 10_000)).alias("bucket")
    )
    overflow = OUT_OF_RANGE
    assert [b for _, b in rows(buckets)] == [
        None,
        overflow,
        overflow,
        0,
        0,
        1,
        13,
        overflow,
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path for path in files
    )
