from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from paceline.llm.decontamination import (
    best_match,
    contamination_report,
    drop_contaminated,
    find_leaks,
    with_passages,
)
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_sentence,
    with_extra_columns,
)

# Synthetic benchmark question.
BENCHMARK_ITEM = (
    "Which river flows through Zürich, and into which larger river does it drain?"
)


def items(spark, texts, ids=None):
    return make_documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def match_by_edit_distance(pattern, text) -> tuple[int, int]:
    row = [0] * (len(text) + 1)
    for pattern_token in pattern:
        prev_row, row = row, [row[0] + 1]
        for j, token in enumerate(text):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (pattern_token != token),
                )
            )
    return min(row), row.index(min(row))


@given(st.text("abc", min_size=1, max_size=90), st.text("abcd", max_size=120))
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    assert best_match(pattern, text) == match_by_edit_distance(pattern, text)


@pytest.mark.parametrize("block_bytes", [2**20, 300])
def test_finds_all_matches_within_max_edit_distance(spark, block_bytes):
    rng = Random(0)
    patterns = [rng.choices("abcdefg", k=rng.randint(8, 70)) for _ in range(10)]
    texts = []
    for _ in range(150):
        words = list(rng.choice(patterns))
        for _ in range(rng.randrange(len(words) // 2)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = rng.choices(
                "abxy", k=rng.randrange(2)
            )
        prefix = rng.choices("abz", k=rng.choice([0, 9]))
        texts.append(prefix + words + ["c"] * (len(words) % 3))
    expected = [
        (doc_id, item_id, distance)
        for doc_id, text in enumerate(texts)
        for item_id, pattern in enumerate(patterns)
        if (distance := match_by_edit_distance(pattern, text)[0]) <= len(pattern) // 5
    ]
    docs = make_documents(spark, [*map(" ".join, texts)])
    benchmark = [*map(" ".join, patterns)]
    leaks = find_leaks(docs, items(spark, benchmark), block_bytes=block_bytes)
    assert_rows(leaks.select("doc_id", "item_id", "distance"), expected)
    assert 50 < len(expected) < 140


def test_match_at_end_of_long_text_ignores_case_and_punctuation(spark):
    quoted = (
        "WHICH river — flows through “ZÜRICH” and\ninto what larger river does it drain"
    )
    text = f"{random_sentence(Random(1), 200_000)} 語: {quoted}!"
    (leak,) = find_leaks(
        make_documents(spark, [text]), items(spark, [BENCHMARK_ITEM])
    ).collect()
    assert (leak.distance, leak.item_words, text[leak.start : leak.end]) == (
        1,
        13,
        quoted,
    )


def test_matches_do_not_cross_document_boundaries(spark):
    split_docs = spark.createDataFrame(
        [(0, BENCHMARK_ITEM[:38]), (1, BENCHMARK_ITEM[38:])], "doc_id long, text string"
    )
    assert find_leaks(split_docs.coalesce(1), items(spark, [BENCHMARK_ITEM])).isEmpty()


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    ids = [1, 1, None, None, *range(2, 2 + len(EDGE_CASE_TEXTS))]
    docs = make_documents(
        spark,
        [BENCHMARK_ITEM, BENCHMARK_ITEM, BENCHMARK_ITEM, "clean", *EDGE_CASE_TEXTS],
        ids,
    )
    docs = with_extra_columns(docs, "item_id text_hash distance n_items")
    benchmark = items(
        spark,
        [BENCHMARK_ITEM, BENCHMARK_ITEM, BENCHMARK_ITEM, None, "", "one"],
        [7, 7, None, 1, 2, 3],
    )
    leaks = find_leaks(docs, benchmark)
    assert_rows(
        contamination_report(docs, leaks),
        [(i, True, 2, 0) for i in ids[:3]] + [(i, False, 0, None) for i in ids[3:]],
    )
    clean_docs = drop_contaminated(docs, leaks)
    expected = [(text, "extra") for text in ["clean", *EDGE_CASE_TEXTS]]
    assert_rows(clean_docs.select("text", "distance"), expected)


def test_passages_are_shortest_line_runs_meeting_min_word_count(spark):
    texts = ["a\nb c d e\nf g\n\n-\nh, i\nj", "k\nb c d e", "a b\nc", None, "", "\n"]
    benchmark = with_extra_columns(items(spark, texts), "col")
    passages = [(0, "b c d e"), (0, "f g\n\n-\nh, i")]
    assert_rows(
        with_passages(benchmark, passage_words=4), [*enumerate(texts), *passages]
    )


def test_passages_match_partial_items_but_not_short_lines(spark):
    benchmark = items(
        spark,
        [f"{random_sentence(Random(2), 30)}\n{BENCHMARK_ITEM}\nNone of the above."],
    )
    docs = make_documents(
        spark,
        [f"Quiz: {BENCHMARK_ITEM.replace('larger', 'big')}", "None of the above."],
    )
    assert find_leaks(docs, benchmark).isEmpty()
    leaks = find_leaks(docs, with_passages(benchmark))
    assert_rows(leaks.select("doc_id", "item_id", "distance"), [(0, 0, 1)])


def test_handles_empty_input(spark):
    assert with_passages(items(spark, [])).isEmpty()
    assert find_leaks(
        make_documents(spark, []), items(spark, [BENCHMARK_ITEM])
    ).isEmpty()
    assert find_leaks(
        make_documents(spark, [BENCHMARK_ITEM]), items(spark, [])
    ).isEmpty()
