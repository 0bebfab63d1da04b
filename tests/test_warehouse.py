import os
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from paceline.sources.partitioning import MONTH, Partitioning
from paceline.sources.scratch import CHECKPOINT_DIR_SETTING, Scratch, get_checkpoint_dir
from paceline.sources.warehouse import ConcurrentUpdateError, Warehouse
from tests.compare import assert_rows


def numbers(warehouse, *bounds):
    return warehouse.spark.range(*bounds, numPartitions=1)


@pytest.fixture
def stocked(warehouse):
    with warehouse.update() as txn:
        txn.replace("numbers", numbers(warehouse, 2))
    return warehouse


def test_changes_become_visible_atomically_on_commit(stocked):
    old_snapshot = stocked.snapshot()
    with stocked.update() as txn:
        txn.replace("numbers", numbers(stocked, 5, 6))
        txn.append("more", numbers(stocked, 1))
        assert_rows(txn.read("numbers"), [(5,)])
        assert stocked.snapshot().names == ["numbers"]
    assert Warehouse(stocked.spark, stocked.path).snapshot().names == [
        "more",
        "numbers",
    ]
    assert_rows(stocked.read("numbers"), [(5,)])
    assert_rows(old_snapshot.read("numbers"), [(0,), (1,)])


def test_failed_write_leaves_previous_state_readable(stocked):
    failing_df = numbers(stocked, 9).filter(
        F.isnull(F.assert_true(F.col("id") < 5, "made-up fault"))
    )
    with pytest.raises(Exception, match="made-up fault"), stocked.update() as txn:
        txn.append("numbers", numbers(stocked, 3))
        txn.replace("numbers", failing_df)
    assert_rows(stocked.read("numbers"), [(0,), (1,)])


def test_commit_fails_after_concurrent_update(stocked):
    with pytest.raises(ConcurrentUpdateError), stocked.update() as slow_txn:
        slow_txn.progress["writer"] = "slow"
        with Warehouse(stocked.spark, stocked.path).update() as fast_txn:
            fast_txn.progress["writer"] = "fast"
    assert stocked.snapshot().progress == {"writer": "fast"}


def test_append_rejects_column_type_mismatch(stocked):
    with pytest.raises(ValueError, match="bigint"), stocked.update() as txn:
        txn.append("numbers", numbers(stocked, 1).selectExpr("string(id) AS id"))


@pytest.fixture
def monthly(warehouse):
    """Create a table of IDs 0 to 11, with two rows per monthly partition from January to June."""
    df = numbers(warehouse, 12).selectExpr(
        "id", "make_date(2025, id DIV 2 + 1, 9) AS day"
    )
    with warehouse.update() as txn:
        txn.append("rows", df, Partitioning("month", "day", MONTH))
    return warehouse


def test_upsert_rewrites_only_affected_partitions(monthly):
    updates_df = numbers(monthly, 2, 3).withColumn("day", F.lit(date(2025, 5, 1)))
    before = monthly.snapshot().folders("rows")
    with monthly.update() as txn:
        lookup = txn.locate("rows", updates_df, "id")
        assert_rows(lookup.matching, [(2, date(2025, 2, 9))])
        txn.supersede(lookup, updates_df)
    after = monthly.snapshot().folders("rows")
    assert [month for month in before if after[month] != before[month]] == [
        202502,
        202505,
    ]
    assert_rows(txn.read("rows", [202505]).select("id"), [(2,), (8,), (9,)])
    assert_rows(monthly.read("rows").select("id"), [(n,) for n in range(12)])


def test_locate_finds_all_keys_across_many_disjoint_ranges(monthly):
    updates_df = numbers(monthly, 12).selectExpr(
        "id", "make_date(1990 + id, 1, 1) AS day"
    )
    assert monthly.snapshot().locate("rows", updates_df, "id").matching.count() == 12


def test_upsert_rejects_stale_lookup_after_table_rewrite(monthly):
    with pytest.raises(ValueError, match="has changed"), monthly.update() as txn:
        stale_lookup = txn.locate("rows", numbers(monthly, 1), "id")
        txn.replace("rows", txn.read("rows"))
        txn.supersede(stale_lookup, stale_lookup.matching)


def test_repeated_appends_keep_manifest_size_bounded(stocked):
    with stocked.update() as txn:
        for row_id in range(2, 36):
            txn.append("numbers", numbers(stocked, row_id, row_id + 1))
    assert len(txn.folders("numbers")[0]) == 3
    assert_rows(stocked.read("numbers"), [(n,) for n in range(36)])


def test_dropped_partitions_and_uncommitted_writes_are_listed_as_unreferenced(monthly):
    with pytest.raises(InterruptedError), monthly.update() as aborted_txn:
        aborted_txn.replace("rows", aborted_txn.read("rows"))
        raise InterruptedError
    with monthly.update() as txn:
        (january_dir,) = txn.folders("rows")[202501]
        txn.drop("rows", [202501])
    uncommitted_dir = os.path.dirname(aborted_txn.folders("rows")[202501][0])
    expected = {
        f"{monthly.path}/{directory}" for directory in (january_dir, uncommitted_dir)
    }
    assert set(monthly.superseded_folders()) == expected


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_subdir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING)
    with Scratch(spark) as scratch:
        materialized_df, count = scratch.hold_counted(spark.range(3))
        assert count == 3 and all(
            checkpoint_dir in path for path in materialized_df.inputFiles()
        )
    assert os.path.isdir(checkpoint_dir) and not os.path.exists(scratch.path)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://example.invalid", "local-cluster[2,1,512]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
