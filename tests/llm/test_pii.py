"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import re
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from paceline.llm.boosting import BoostedTrees
from paceline.llm.pii import redact_personal_data
from paceline.llm.pii_training import fit_pii, generate_synthetic_examples
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_documents,
    with_extra_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii(generate_synthetic_examples(spark))


def certain_by_plain_patterns(text: str) -> list[tuple]:
    def get_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_valid_card(value):
        luhn_terms = [
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(get_digits(value)[::-1])
        ]
        return 14 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(get_digits(value)) <= 15,
        ),
    }
    return sorted(
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )


def get_span_positions(spans: list[dict]) -> list[tuple]:
    return sorted((span["kind"], span["start"], span["end"]) for span in spans)


def test_rule_based_spans_match_reference_regexes(spark, model):
    rng = Random(0)
    parts = [
        *"@@..-+ (_é𝔘\n",
        "a",
        "b.c",
        "a@b.c",
        "1",
        "0255",
        "256",
        "1.2.3",
        "+1 555 010",
    ]
    parts += ["4111 1111 1111 1111", "0000000"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(1_500)]
    detected = collect_column_by_id(
        redact_personal_data(make_documents(spark, texts), model), "pii_spans"
    )
    rule_spans = [
        get_span_positions([span for span in spans if span["is_certain"]])
        for spans in detected
    ]
    assert rule_spans == [*map(certain_by_plain_patterns, texts)]
    assert {kind for spans in rule_spans for kind, *_ in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_model_redacts_obfuscated_pii_and_ignores_hard_negatives(spark, model):
    cases = {
        "𝔘 write to jo.doe [at] example [dot] org today": "𝔘 write to [EMAIL] today",
        "Please call (212) 555-0142 after six.": "Please call [PHONE] after six.",
        "card 4111 1111 1111 1111 12/29": "card [CARD] 12/29",
        "login from 2001:db8::ff:1 failed": "login from [IP] failed",
        "IBAN DE89 3704 0044 0532 0130 00": "IBAN [IBAN]",
        "SSN: 900-12-3456, a@b.co": "SSN: [SSN], [EMAIL]",
        "mail 10.0.0.1@b.co now": "mail [EMAIL] now",
    }
    negatives = [
        "order 2125550142 shipped",
        "on 2021-06-15 at 10:15:30",
        "some 12 500 000 people",
    ]
    cases |= {
        text: text for text in [*negatives, "look at example.com", *EDGE_CASE_TEXTS]
    }
    result = redact_personal_data(make_documents(spark, list(cases)), model)
    assert collect_column_by_id(result, "redacted") == list(cases.values())


def test_accuracy_on_unseen_examples(spark, model):
    test_df = generate_synthetic_examples(spark, 1_000, seed=1)
    rows = redact_personal_data(test_df, model).toArrow().to_pylist()
    true_positives = [
        set(get_span_positions(r["spans"])) <= set(get_span_positions(r["pii_spans"]))
        for r in rows
        if r["spans"]
    ]
    true_negatives = [
        all(span["is_certain"] for span in r["pii_spans"])
        for r in rows
        if not r["spans"]
    ]
    assert np.mean(true_positives) > 0.95 and np.mean(true_negatives) > 0.95


def test_sql_tree_margins_match_numpy(spark):
    features = np.random.default_rng(0).integers(0, 60, (300, 3))
    labels = (features[:, 0] > 20) ^ (features[:, 1] > 30)
    trees = BoostedTrees.fit(features, labels, rounds=10, depth=3)
    df = spark.createDataFrame(
        enumerate(features.tolist()), "doc_id long, values array<int>"
    )
    sql_margins = collect_column_by_id(
        df.withColumn("margin", trees.margin(F.col("values"))), "margin"
    )
    assert sql_margins == pytest.approx(trees.margins(features))
    assert ((np.array(sql_margins) > 0) == labels).all()


def test_long_repetitive_text_does_not_overflow_or_hang(spark, model):
    texts = [
        "a" * 300_000 + " @ x@y.z",
        "7" * 300_000,
        "x@" + "y." * 100_000,
        "a@b.co " * 5_000,
    ]
    redacted = collect_column_by_id(
        redact_personal_data(make_documents(spark, texts), model), "redacted"
    )
    assert [text[-9:] for text in redacted] == [
        "@ [EMAIL]",
        "7" * 9,
        "[EMAIL].",
        " [EMAIL] ",
    ]


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark, model):
    docs = with_extra_columns(
        make_documents(spark, ["a@b.co"] * 3, [1, 1, None]), "redacted x kind"
    )
    result = redact_personal_data(docs, model).select("doc_id", "redacted", "kind")
    assert_rows(result, [(doc_id, "[EMAIL]", "extra") for doc_id in (1, 1, None)])


def test_handles_empty_input(spark, model):
    assert redact_personal_data(make_documents(spark, []), model).collect() == []
