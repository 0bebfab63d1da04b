from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from paceline.llm.string_sort import sort_strings
from paceline.llm.substring_dedup import (
    assign_buckets,
    remove_repeated_substrings,
    sample_splitters,
)
from paceline.llm.suffixes import SuffixLayout
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_documents,
    random_sentence,
    with_extra_columns,
)


def removed_by_brute_force(texts: list, min_length: int) -> list[np.ndarray]:
    seen, masks = set(), []
    for text in texts:
        data = (text or "").encode()
        masks.append(np.zeros(len(data), bool))
        for start in range(len(data) - min_length + 1):
            masks[-1][start : start + min_length] |= (
                data[start : start + min_length] in seen
            )
            seen.add(data[start : start + min_length])
    return masks


def assert_matches_brute_force(
    spark, texts: list, min_length: int, bucket_suffixes: int
):
    result = remove_repeated_substrings(
        make_documents(spark, texts), min_length, bucket_suffixes
    )
    rows = result.toArrow().sort_by("doc_id").to_pylist()
    for row, text, mask in zip(
        rows, texts, removed_by_brute_force(texts, min_length), strict=True
    ):
        assert (
            row["kept"]
            == np.frombuffer((text or "").encode(), np.uint8)[~mask].tobytes()
        )
        span_boundaries = np.flatnonzero(
            np.diff(mask, prepend=False, append=False)
        ).tolist()
        assert [
            offset for span in row["removed"] for offset in span.values()
        ] == span_boundaries


@given(st.lists(st.lists(st.sampled_from([0, 0, 0, 1, 255]), min_size=16, max_size=16)))
def test_multikey_quicksort_returns_order_and_common_prefix_lengths(rows):
    order, lcp_lengths = sort_strings(np.array(rows, np.uint8).reshape(-1, 16))
    sorted_rows = [rows[index] for index in order]
    assert sorted_rows == sorted(rows)
    for left, right, lcp in zip(sorted_rows, sorted_rows[1:], lcp_lengths[1:]):
        assert left[:lcp] == right[:lcp] and (lcp == 16 or left[lcp] != right[lcp])


@pytest.mark.parametrize("bucket_suffixes", [100_000, 300])
def test_spliced_passages_and_edge_cases_match_brute_force(spark, bucket_suffixes):
    rng = Random(1)
    passages = [random_sentence(rng, 60) for _ in range(4)]

    def sample_substring() -> str:
        start = rng.randrange(100)
        return rng.choice(passages)[start : start + rng.randrange(60, 220)]

    texts = [
        sample_substring() + random_sentence(rng, rng.randrange(4)) + sample_substring()
        for _ in range(150)
    ]
    texts += [*EDGE_CASE_TEXTS, "ab" * 400, "a" * 1500, *[passages[0]] * 60]
    rng.shuffle(texts)
    assert_matches_brute_force(spark, texts, 100, bucket_suffixes)


def test_suffixes_with_shared_prefix_are_compared_across_buckets(spark):
    rng = Random(2)
    texts = ["".join(rng.choices(["a" * 19, "b", "\0"], k=9)) for _ in range(50)]
    assert_matches_brute_force(spark, texts, 24, 200)


def test_buckets_stay_balanced_on_skewed_corpus(spark, settings):
    rng, layout = Random(5), SuffixLayout(100)
    docs = make_documents(
        spark, [random_sentence(rng, 200) for _ in range(600)] + ["ab" * 55] * 2_000
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "50",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(shuffle_conf):
        splitters = sample_splitters(docs, layout, bucket_suffixes=1_000)
    batches = docs.toArrow().to_batches()
    suffixes = np.concatenate(
        [chunk for batch in batches for chunk in layout.suffixes(batch)]
    )
    bucket_sizes = np.bincount(
        assign_buckets(layout.leads(suffixes), suffixes, splitters)
    )
    assert len(suffixes) > 30_000 and bucket_sizes.max() < 2_000


def test_long_text_is_not_truncated(spark):
    long_text = random_sentence(Random(3), 40_000)
    assert_matches_brute_force(
        spark,
        [long_text, long_text[65_000:67_000], f"x{long_text[-100:]}"],
        100,
        100_000,
    )


def test_duplicate_must_reach_min_length_within_one_document(spark):
    text = "".join(f"{number:04}" for number in range(25))
    result = remove_repeated_substrings(
        make_documents(spark, [text, text[:99], text[99:], text])
    )
    assert [
        len(retained_bytes) for retained_bytes in collect_column_by_id(result, "kept")
    ] == [100, 99, 1, 0]


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    text = random_sentence(Random(4), 40)
    docs = with_extra_columns(
        make_documents(spark, [text] * 5, [1, 1, 2, 2, None]), "kept start window"
    )
    expected = [(1, text.encode())] * 2 + [(2, b"")] * 2 + [(None, text.encode())]
    result = remove_repeated_substrings(docs)
    assert result.columns == ["doc_id", "text", "start", "window", "removed", "kept"]
    assert_rows(result.select("doc_id", "kept"), expected)


def test_handles_empty_input(spark):
    assert remove_repeated_substrings(make_documents(spark, [])).isEmpty()
