"""Tests for table publishing and scratch storage."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, raise_error

from shelfcast.session import run_in_parallel
from shelfcast.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from shelfcast.sources.tables import Tables


def test_writes_are_not_visible_until_published(spark, store):
    store.publish("numbers", spark.range(2))
    version = store.current()
    version.append("numbers", spark.range(3))
    version.save_draft()
    assert (
        store.read("numbers").count(),
        store.unfinished().read("numbers").count(),
    ) == (2, 5)
    version.publish()
    assert store.read("numbers").count() == 5
    assert store.unfinished() is None


def test_failed_write_leaves_published_table_readable(spark, store):
    store.publish("numbers", spark.range(2))
    with pytest.raises(SparkRuntimeException, match="broken"):
        store.publish(
            "numbers",
            spark.range(1).select(raise_error("broken").cast("long").alias("id")),
        )
    assert store.read("numbers").count() == 2


def test_second_concurrent_writer_is_rejected(spark, store):
    stale_version = store.current()
    store.publish("numbers", spark.range(2))
    stale_version.replace("numbers", spark.range(9))
    with pytest.raises(FileExistsError):
        stale_version.publish()
    assert store.read("numbers").count() == 2


def test_replace_partitions_overwrites_or_clears_only_target_partitions(spark, store):
    version, expected = store.current(), {}
    for changes in [
        {1: 10, -2: 20},
        {-2: 21, 3: 30},
        {1: None},
        {3: 31},
        {1: 12, -2: None},
    ]:
        updates_df = (
            spark.createDataFrame(list(changes.items()), "key int, value int")
            .coalesce(1)
            .dropna()
        )
        version.replace_partitions("pairs", updates_df, col("key"), list(changes))
        version.publish()
        expected = {
            key: value
            for key, value in {**expected, **changes}.items()
            if value is not None
        }
        assert dict(store.read("pairs").collect()) == expected
    assert store.current().read("pairs", [3, 4]).collect() == [(3, 31)]


def test_append_keeps_manifest_size_constant_and_skips_unpublished_writes(spark, store):
    for number in range(6):
        version = store.current()
        version.append("numbers", spark.range(number, number + 1, numPartitions=1))
        if number != 1:
            version.publish()
    assert sorted(row.id for row in store.read("numbers").collect()) == [0, 2, 3, 4, 5]
    assert (
        len(
            {
                path.stat().st_size
                for path in sorted(Path(store.root).glob("_versions/*.json"))[1:]
            }
        )
        == 1
    )


@pytest.mark.parametrize("master", ["yarn", "spark://master.example.com:7077"])
def test_cluster_requires_shared_checkpoint_dir(master):
    cluster_session = Mock(
        conf={}, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(cluster_session)


def test_reading_unknown_table_raises(spark, small_dir):
    with pytest.raises(ValueError, match="Unknown table"):
        Tables(spark, small_dir).read("customer")


def test_scratch_tables_use_checkpoint_dir_and_scope_deletes_only_its_own(spark):
    def write_scratch_file() -> Path:
        return Path(
            materialize(spark.range(1, numPartitions=1))
            .inputFiles()[0]
            .removeprefix("file://")
        )

    unscoped_path = write_scratch_file()
    with scratch_scope(spark):
        scoped_paths = run_in_parallel(spark, [write_scratch_file, write_scratch_file])
    assert all(
        path.is_relative_to(spark.conf.get(CHECKPOINT_SETTING))
        for path in [unscoped_path, *scoped_paths]
    )
    assert [path.exists() for path in [unscoped_path, *scoped_paths]] == [
        True,
        False,
        False,
    ]
