from random import Random

import pytest

from paceline.llm.line_dedup import delete_repeated_lines, repeated_line_runs
from paceline.operators.skew import HOT_KEY_SETTING
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_documents,
    with_extra_columns,
)

BOILERPLATE_LINE = "This notice is long enough to be deleted wherever it is repeated."


def runs_by_brute_force(sequences: list[list[str]]) -> list[tuple]:
    seen, runs = set(), []
    for doc_id, lines in enumerate(sequences):
        max_end = 0
        for start in range(len(lines)):
            prefixes = [
                tuple(lines[start:end]) for end in range(start + 1, len(lines) + 1)
            ]
            length = sum(prefix in seen for prefix in prefixes)
            if length and start + length > max_end:
                runs.append((doc_id, start, length))
                max_end = start + length
            seen.update(prefixes)
    return runs


@pytest.mark.parametrize("block_suffixes, hot_rows", [(2**16, 50_000), (7, 40)])
def test_maximal_runs_match_brute_force(spark, settings, block_suffixes, hot_rows):
    rng = Random(block_suffixes)
    sequences = [["a"] * 13, ["a", "b"] * 7]
    for i in range(70):
        lines = rng.choices("aaabbc", k=rng.randrange(5)) + [f"only {i}"] * (i % 2)
        sequences.append((lines + rng.choice(sequences)[rng.randrange(3) :])[:15])
    rng.shuffle(sequences)
    docs = make_documents(spark, ["\n".join(lines) for lines in sequences])
    with settings({HOT_KEY_SETTING: str(hot_rows)}):
        runs = repeated_line_runs(docs, block_suffixes)
    assert_rows(runs.drop("text_hash"), runs_by_brute_force(sequences))


def test_deletes_long_duplicate_runs_after_first_occurrence(spark):
    texts = [
        f"first\n{BOILERPLATE_LINE}\n}}",
        f"second\n\n  {BOILERPLATE_LINE}\r\n\n}}\n\nlast",
        "third\n}",
        f"{BOILERPLATE_LINE}\nfourth\n{BOILERPLATE_LINE}",
        BOILERPLATE_LINE,
        *EDGE_CASE_TEXTS,
    ]
    result = delete_repeated_lines(make_documents(spark, texts))
    expected = [texts[0], "second\n\n\nlast", "third", "fourth", "", *EDGE_CASE_TEXTS]
    assert collect_column_by_id(result, "text") == expected
    assert collect_column_by_id(result, "n_deleted_lines")[:6] == [0, 2, 1, 2, 1, 0]

    min_chars_result = delete_repeated_lines(make_documents(spark, texts), min_chars=50)
    expected = [texts[0], "second\n\n\nlast", texts[2], "fourth", "", *EDGE_CASE_TEXTS]
    assert collect_column_by_id(min_chars_result, "text") == expected
    assert collect_column_by_id(min_chars_result, "n_deleted_lines")[:6] == [
        0,
        2,
        0,
        2,
        1,
        0,
    ]


def test_deduplicates_short_lines_regardless_of_frequency(spark):
    unique_lines = [f"page {i}" for i in range(60)]
    texts = [
        *(f"{line}\nAll rights reserved." for line in unique_lines),
        "Home\na",
        "b\nHome",
    ]
    result = delete_repeated_lines(make_documents(spark, texts))
    assert collect_column_by_id(result, "text") == [
        texts[0],
        *unique_lines[1:],
        "Home\na",
        "b",
    ]


def test_respects_min_lines_with_long_document(spark):
    lines = [f"line {i}" for i in range(50_000)]
    texts = ["\n".join(lines), "\n".join([*lines[-3:], "new", *lines[:2]])]
    result = delete_repeated_lines(
        make_documents(spark, texts), min_lines=3, min_chars=0
    )
    assert collect_column_by_id(result, "text") == [texts[0], "new\nline 0\nline 1"]


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    docs = make_documents(
        spark, [BOILERPLATE_LINE] * 5 + ["other"], [1, 1, 2, 2, None, 2]
    )
    result = delete_repeated_lines(
        with_extra_columns(docs, "n_runs runs edit doc text_hash")
    )
    unchanged = (BOILERPLATE_LINE, 0, "extra")
    deleted = ("", 1, "extra")
    assert_rows(
        result.select("doc_id", "text", "n_runs", "runs"),
        [(1, *unchanged)] * 2
        + [(2, *deleted)] * 2
        + [(None, *unchanged), (2, "other", 0, "extra")],
    )


def test_handles_empty_input(spark):
    assert delete_repeated_lines(make_documents(spark, [])).isEmpty()
