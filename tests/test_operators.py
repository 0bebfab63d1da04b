"""The general operators against brute force, on data with a hot key."""

import random
import statistics
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from paceline.operators.components import connected_components
from paceline.operators.day_blocks import blocks_containing, blocks_covering
from paceline.operators.joins import lookup
from paceline.operators.ordered import OrderedGroups, compute_median_bounds
from paceline.operators.sizes import has_small_input, is_broadcastable
from paceline.operators.skew import HOT_KEY_SETTING, find_hot_keys, split_by_hot_keys
from paceline.operators.totals import (
    apply_deltas,
    compute_deltas,
    metres_or_null,
    compute_totals,
)
from tests.builders import make_df
from tests.compare import assert_rows, collect_rows


def make_skewed_rows() -> list[tuple[int, int, int]]:
    picks = random.Random(1)
    keys = [0] * 8 + [1] * 4 + [2, 3, 4, 5, 6]
    return [(picks.choice(keys), turn, picks.randrange(99)) for turn in range(900)]


@pytest.mark.parametrize("hot_key_rows", ["10", "100000"])
@pytest.mark.parametrize("aggregate", [sum, min, max])
def test_running_aggregates_do_not_depend_on_slicing(
    spark, settings, hot_key_rows, aggregate
):
    rows = [
        (key, turn, value if value % 30 == 0 else None)
        for key, turn, value in make_skewed_rows()
    ]
    with settings({HOT_KEY_SETTING: hot_key_rows}):
        groups = OrderedGroups.of(
            make_df(spark, "key int, turn int, v int", rows), ["key"], ["turn"]
        )
    result = groups.with_earlier("earlier", aggregate.__name__, F.col("v")).rows

    def brute_force(key, turn):
        earlier = [v for k, t, v in rows if k == key and t < turn and v is not None]
        return aggregate(earlier) if earlier else None

    assert_rows(
        result.select("turn", "earlier"), [(t, brute_force(k, t)) for k, t, _ in rows]
    )


def test_a_large_group_is_spread_over_several_tasks(spark, settings):
    rows = spark.range(4000).selectExpr("0 AS key", "id")
    unmerged = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(
        {HOT_KEY_SETTING: "100", "spark.sql.shuffle.partitions": "16", **unmerged}
    ):
        groups = OrderedGroups.of(rows, ["key"], ["id"])
        result = groups.with_earlier("sum", "sum", F.col("id")).rows
        tasks = result.select(F.spark_partition_id().alias("task"), "sum").groupBy(
            "task"
        )
        assert (
            max(rows for _, rows in collect_rows(tasks.agg(F.count("sum")))) < 4000 / 3
        )


@pytest.mark.parametrize("hot_key_rows", ["10", "100000"])
def test_the_median_is_exact(spark, settings, hot_key_rows):
    rows = [(key, value / 7) for key, _, value in make_skewed_rows()]
    rows += [(7, 1.0), (8, 1.0), (8, 2.0), (9, -3.0), (9, -3.0), (9, 5.0), (9, 5.0)]
    with settings({HOT_KEY_SETTING: hot_key_rows}):
        medians = compute_median_bounds(
            make_df(spark, "key int, x double", rows), ["key"], "x"
        )
    expected = [
        (n, statistics.median(x for key, x in rows if key == n)) for n in range(10)
    ]
    assert_rows(medians.selectExpr("key", "(low + high) / 2"), expected)


def test_a_range_shares_one_block_with_each_of_its_days_and_none_with_others(spark):
    picks = random.Random(1)
    cases = [(date.min, date.max, date.min), (date.min, date.max, date.max)]
    for _ in range(400):
        start = date(1900, 1, 1) + timedelta(picks.randrange(70_000))
        length = picks.randrange(-2, picks.choice([5, 70, 3000, 100_000]))
        offsets = (
            -1,
            0,
            length - 1,
            length,
            *(picks.randint(-40, length + 40) for _ in range(8)),
        )
        cases += [
            (start, start + timedelta(length), start + timedelta(n)) for n in offsets
        ]
    blocks = make_df(spark, "start date, end date, day date", cases).select(
        "*",
        blocks_covering("start", "end").alias("range"),
        blocks_containing("day").alias("around"),
    )
    for start, end, day, covering, around in collect_rows(blocks):
        assert sum(block in around for block in covering) == (start <= day < end)
        assert len(covering) < 300


def test_components_of_a_long_chain_a_hub_and_a_ring(spark):
    nodes = random.Random(1).sample(range(10_000), 560)
    chain = nodes[:250]
    hub = nodes[250:550]
    ring = nodes[550:]
    edges = [
        *zip(chain, chain[1:]),
        *((hub[0], node) for node in hub),
        *zip(ring, ring[1:] + ring),
    ]
    found = connected_components(
        make_df(spark, "a long, b long", [*edges, (-1, -1)] * 2), "a", "b"
    )
    assert_rows(
        found, [(node, min(group)) for group in (chain, hub, ring) for node in group]
    )


def test_corrected_totals_forget_emptied_groups_and_distances(spark):
    def runs(*rows):
        return make_df(spark, "week int, distance decimal(38,9)", list(rows))

    stored = compute_totals(
        runs((1, 5), (2, 5), (2, None), (3, 5), (4, None)), ["week"]
    )
    removed = runs((1, 5), (2, 5), (3, 5), (4, None))
    added = runs((3, 5), (4, 0), (5, 1))
    changes = compute_deltas(removed, added, ["week"])
    assert_rows(changes.select("week"), [(1,), (2,), (4,), (5,)])
    assert_rows(
        apply_deltas(stored, changes, ["week"]).select(
            "week", "runs", metres_or_null()
        ),
        [(2, 1, None), (3, 1, 5), (4, 1, 0), (5, 1, 1)],
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_equals_a_join_and_spreads_copies_of_a_hot_or_null_key(
    spark, settings, how
):
    keys = "CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 2 THEN NULL ELSE id END AS key"
    rows = spark.range(8000, numPartitions=8).selectExpr(keys)
    table = spark.range(0, 8000, 3).groupBy((F.col("id") % 6000).alias("key")).count()
    with settings(
        {"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_KEY_SETTING: "1000"}
    ):
        result = lookup(rows, table, "key", how)
        assert_rows(result, collect_rows(rows.join(table, "key", how)))
        rows_of_a_key_in_a_task = Counter(
            collect_rows(result.select("key", F.spark_partition_id()))
        )
    assert max(rows_of_a_key_in_a_task.values()) == 2000 / 8


def test_sizes_follow_the_sessions_limit_and_leave_a_cache_alone(spark, settings):
    rows = spark.range(100_000).cache()
    with settings({"spark.sql.autoBroadcastJoinThreshold": "256k"}):
        assert not is_broadcastable(rows) and is_broadcastable(rows.limit(10))
        assert not has_small_input(rows.limit(10)) and has_small_input(spark.range(10))
    assert rows.storageLevel.useMemory
    rows.unpersist()


def test_hot_keys_of_any_type_are_recognised_again(spark, settings):
    key = (
        "timestamp_micros(IF(id < 90, 1234567, id)) AS time",
        "IF(id < 90, NULL, 'é') AS text",
    )
    rows = spark.range(100).selectExpr(*key)
    with settings({HOT_KEY_SETTING: "50"}):
        hot, others = split_by_hot_keys(rows, find_hot_keys(rows, rows.columns))
    assert (hot.count(), others.count()) == (90, 10)
