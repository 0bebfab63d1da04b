import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paceline.operators.merge import (
    find_ambiguous_ids,
    find_merge_conflicts,
    collapse_batches,
    upsert,
)
from paceline.operators.skew import HOT_KEY_SETTING
from paceline.sources.scratch import Scratch
from tests.builders import make_df
from tests.compare import assert_rows, collect_rows

ROW_SCHEMA = "id long, value int"


def test_upsert_updates_and_inserts_without_deleting(spark):
    target = make_df(
        spark, ROW_SCHEMA, [(1, 10), (2, 20), (3, 30), (3, 31), (None, 40)]
    )
    source = make_df(
        spark, ROW_SCHEMA, [(2, None), (3, 33), (4, 44), (4, 45), (None, 50)]
    )
    expected = [
        (1, 10, "kept"),
        (None, 40, "kept"),
        (2, None, "updated"),
        (3, 33, "updated"),
        (3, 33, "updated"),
        (4, 44, "inserted"),
        (4, 45, "inserted"),
        (None, 50, "inserted"),
    ]
    assert_rows(upsert(target, source), expected)


def test_large_upsert_uses_two_shuffle_joins_and_splits_hot_keys(
    spark, settings, capsys
):
    target = spark.range(9000, numPartitions=8)
    target = target.selectExpr("IF(id % 3 = 0, 0, id) AS id", "1 AS value")
    source = spark.range(0, 10_000, 5).selectExpr("id", "2 AS value")
    large_table_conf = {
        HOT_KEY_SETTING: "100",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(large_table_conf):
        merged = upsert(target, source)
        merged.explain()
        partition_actions = collect_rows(
            merged.select(F.spark_partition_id(), "action")
        )
    assert (
        len(re.findall("SortMergeJoin|ShuffledHashJoin", capsys.readouterr().out)) == 2
    )
    assert (
        max(Counter(partition_id for partition_id, _ in partition_actions).values())
        < 2000
    )
    action_counts = Counter(action for _, action in partition_actions)
    assert action_counts == {"kept": 4800, "updated": 4200, "inserted": 799}


def test_duplicate_source_id_is_ambiguous_only_if_in_target(spark):
    target = make_df(spark, ROW_SCHEMA, [(5, 1), (6, 1), (6, 1), (None, 1)])
    source = make_df(
        spark,
        ROW_SCHEMA,
        [(5, 2), (5, 2), (6, 2), (7, 2), (7, 3), (None, 2), (None, 3)],
    )
    assert_rows(find_ambiguous_ids(target, source), [(5,)])


def merge_sequentially(table, batches):
    rejected = []
    for batch_index, batch in enumerate(batches):
        existing_ids = {id for id, _ in table} - {None}
        if any(
            n > 1 and id in existing_ids
            for id, n in Counter(id for id, _ in batch).items()
        ):
            rejected.append((batch_index,))
            continue
        updates = {id: value for id, value in batch if id in existing_ids}
        table = [(id, updates.get(id, value)) for id, value in table]
        table += [(id, value) for id, value in batch if id not in existing_ids]
    return table, rejected


def assert_matches_sequential_merge(spark, table, batches):
    target = make_df(spark, ROW_SCHEMA, table)
    source = [
        (batch_index, *row)
        for batch_index, batch in enumerate(batches)
        for row in batch
    ]
    source = make_df(spark, f"turn int, {ROW_SCHEMA}", source)
    expected_table, expected_rejected = merge_sequentially(table, batches)
    with Scratch(spark) as scratch:
        rejected = (
            find_merge_conflicts(target, source, ["turn"], scratch)
            .select("turn")
            .distinct()
        )
        net_changes = collapse_batches(
            source.join(rejected, "turn", "left_anti"), ["turn"], ["value"]
        )
        assert_rows(rejected, expected_rejected)
        assert_rows(upsert(target, net_changes).drop("action"), expected_table)


@pytest.mark.parametrize("seed", range(3))
def test_random_batches_match_sequential_merge(spark, seed):
    rng = random.Random(seed)

    def make_random_rows(count):
        ids = rng.choices([None, *range(70)], k=count)
        return [
            (id, rng.choice([None, *range(9)])) for id in ids + ids[: rng.randint(0, 1)]
        ]

    assert_matches_sequential_merge(
        spark, make_random_rows(8), [make_random_rows(3) for _ in range(60)]
    )


def test_chain_of_dependent_batches_matches_sequential_merge(spark):
    batches = [[(n, 1), (n, 2), (n + 1, 3)] for n in range(9)]
    assert_matches_sequential_merge(spark, [(0, 0)], batches)
