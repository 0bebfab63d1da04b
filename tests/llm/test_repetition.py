import re
from collections import Counter
from random import Random

from paceline.llm.repetition import RepetitionRules, check_repetition
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_documents,
    random_sentence,
    with_extra_columns,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures_by_brute_force(text: str) -> dict:
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    duplicate_lines = Counter(lines) - Counter(set(lines))

    def get_repeated_word_indices(ngram_size: int, include_first: bool) -> set[int]:
        ngrams = [
            tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
        ]
        counts = Counter(ngrams)
        first_index = {ngram: i for i, ngram in reversed([*enumerate(ngrams)])}
        starts = [
            i
            for i, g in enumerate(ngrams)
            if counts[g] > 1 and (include_first or i > first_index[g])
        ]
        return {start + offset for start in starts for offset in range(ngram_size)}

    return {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_lines": len(lines),
        "n_dup_lines": duplicate_lines.total(),
        "dup_line_chars": len(
            "".join(WORD.findall(" ".join(duplicate_lines.elements())))
        ),
        "n_repeat_words": len(get_repeated_word_indices(3, True)),
    } | {
        f"dup_{n}gram_chars": sum(
            len(words[i]) for i in get_repeated_word_indices(n, False)
        )
        for n in range(5, 11)
    }


def make_numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{number:03}" for number in range(start, end))


def test_metrics_match_brute_force(spark):
    rng = Random(0)
    fragments = ["a ", "a ", "bé ", "\n", "a\n", "<#>", "\r\n", "\t", "a bé a "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, random_sentence(rng, 3_000) * 20]
    metrics = collect_column_by_id(
        check_repetition(make_documents(spark, texts)), "repetition"
    )
    assert metrics == [measures_by_brute_force(text or "") for text in texts]


def test_filter_decisions_at_threshold_boundaries(spark):
    cases = [
        (make_numbered_words(0, 49), True, False),
        (make_numbered_words(0, 50), False, True),
        (f"{make_numbered_words(0, 900)} {make_numbered_words(0, 100)}", False, True),
        (f"{make_numbered_words(0, 899)} {make_numbered_words(0, 101)}", False, False),
        (f"{make_numbered_words(0, 80)} {make_numbered_words(0, 26)}", False, False),
        (f"{make_numbered_words(0, 75)} {make_numbered_words(0, 25)}", False, True),
        (f"{make_numbered_words(0, 74)} {make_numbered_words(0, 26)}", True, False),
        (
            "\n".join(
                f"{make_numbered_words(i, i + 3)}\nmenu" for i in range(0, 90, 3)
            ),
            False,
            False,
        ),
        (None, True, False),
    ]
    result = check_repetition(make_documents(spark, [text for text, *_ in cases]))
    assert_rows(result.select("text", "base_failed", "kept"), cases)


def test_custom_rules_with_duplicate_rows_null_ids_and_column_collisions(spark):
    docs = make_documents(spark, ["a b c", "a b c", "a b a b"], [1, 1, None])
    rules = RepetitionRules(min_words=3, free_chars=0, ngram_chars={2: 0.4})
    result = check_repetition(
        with_extra_columns(docs, "kept repetition n_words"), rules
    )
    expected = [(1, True, "extra")] * 2 + [(None, False, "extra")]
    assert_rows(result.select("doc_id", "kept", "n_words"), expected)


def test_handles_empty_input(spark):
    assert check_repetition(make_documents(spark, [])).collect() == []
