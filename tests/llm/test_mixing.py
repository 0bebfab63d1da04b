from random import Random

import pytest
from pyspark.sql import functions as F

from paceline.llm.mixing import (
    round_robin_weights,
    compute_doc_sizes,
    apply_mix_plan,
    plan_mix,
    with_copies,
)
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import with_extra_columns

DOCS_SCHEMA = "doc_id long, source string, text string"
SIZES_SCHEMA = "doc_id long, source string, size long"
WEIGHTS_SCHEMA = "source string, weight double"


def test_doc_size_is_word_count(spark):
    texts = [None, "", " a\tb\vc d ", "w " * 300_000]
    docs = spark.createDataFrame(
        [(i, None, text) for i, text in enumerate(texts)], DOCS_SCHEMA
    )
    assert_rows(
        compute_doc_sizes(docs).drop("source"), [(0, 0), (1, 0), (2, 3), (3, 300_000)]
    )


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    sources = ["Z", "a", "a", "é", "￮", "𝔘", None, ""]
    weights = round_robin_weights(
        spark.createDataFrame(zip(sources), "source string"), (3, 1, 2)
    )
    expected = {"": 3, "Z": 1, "a": 2, "é": 3, "￮": 1, "𝔘": 2, None: 3}
    assert dict(collect_rows(weights)) == expected


@pytest.mark.parametrize(
    "volume, targets",
    [
        (1.5, [20, 490, 530, 1060, 0, 0]),
        (0.05, [17.5, 17.5, 17.5, 35, 0, 0]),
        (9, None),
    ],
)
def test_redistributes_excess_until_no_source_exceeds_cap(spark, volume, targets):
    word_counts = {
        "tiny": 10,
        "small": 245,
        "large": 545,
        None: 600,
        "empty": 0,
        "unweighted": 0,
    }
    word_counts["unweighted"] = 350 if volume < 1 else 0
    sizes = spark.createDataFrame(
        [(i, *entry) for i, entry in enumerate(word_counts.items())], SIZES_SCHEMA
    )
    weights = [
        (name, 1.0)
        for name in ("tiny", "small", "large", None, None, "empty", "absent")
    ]
    plan = plan_mix(sizes, spark.createDataFrame(weights, WEIGHTS_SCHEMA), volume)
    targets = targets or [2 * size for size in word_counts.values()]
    assert_rows(
        plan.select("source", "target"),
        [*zip(word_counts, map(float, targets), strict=True)],
    )


def test_sampling_is_deterministic_and_within_half_a_document_of_source_targets(spark):
    rng = Random(0)
    sources = ["hot"] * 8 + ["b", "c", "d", None]
    rows = [
        (i, rng.choice(sources), rng.choice([0, 3, 40, 200])) for i in range(30_000)
    ]
    sizes = spark.createDataFrame(
        rows + [(-1, "rare", 200), (-2, "rare", 150)], SIZES_SCHEMA
    )
    weights = {"hot": 9.0, "b": 3.0, "c": 0.5, "d": 1.0, None: 1.4, "rare": 0.002}
    weights = spark.createDataFrame(weights.items(), WEIGHTS_SCHEMA)

    def sample_docs(df, seed):
        return with_copies(df, plan_mix(df, weights, 1.2, seed=seed))

    baseline = sample_docs(sizes, 0)
    errors = baseline.groupBy("source", "target").agg(
        F.sum(F.expr("size * copies")) - F.col("target")
    )
    assert all(abs(error) <= 100 for *_, error in collect_rows(errors))
    copies = dict(collect_rows(baseline, "doc_id", "copies"))
    assert set(copies.values()) == {0, 1, 2}
    assert copies == dict(
        collect_rows(sample_docs(sizes.repartition(5), 0), "doc_id", "copies")
    )
    assert copies != dict(collect_rows(sample_docs(sizes, 1), "doc_id", "copies"))


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    docs = spark.createDataFrame(
        [(1, "a", "x y"), (1, "a", "x y"), (None, None, "z")], DOCS_SCHEMA
    )
    docs = with_extra_columns(docs, "size key row doc copies target seed weight epoch")
    sizes = compute_doc_sizes(docs)
    mixed_docs = apply_mix_plan(
        docs, plan_mix(sizes, round_robin_weights(docs, [1]), volume=2)
    )
    assert mixed_docs.columns == docs.columns
    expected = [(doc_id, "extra", epoch) for doc_id in (1, 1, None) for epoch in (0, 1)]
    assert_rows(mixed_docs.select("doc_id", "copies", "epoch"), expected)


def test_handles_empty_input(spark):
    docs = spark.createDataFrame([], DOCS_SCHEMA)
    assert apply_mix_plan(
        docs, plan_mix(compute_doc_sizes(docs), round_robin_weights(docs, [1]))
    ).isEmpty()
