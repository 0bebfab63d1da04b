"""Tests for toxicity scoring and filtering. All insults and threats are synthetic test data."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from paceline.llm.toxicity import ToxicityModel, drop_toxic
from paceline.llm.toxicity_grammar import INSULT, NEGATED, REPORTED, TARGETED, THREAT
from paceline.llm.toxicity_training import fit_toxicity
from paceline.llm.transducers import Transducer
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_documents,
    random_sentence,
    with_extra_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def score_texts(spark, model: ToxicityModel, texts: list) -> list[float]:
    return collect_column_by_id(
        make_documents(spark, texts).withColumn("score", model.rating("text").score),
        "score",
    )


def test_tabulated_composition_matches_sequential_transducers():
    running_sum = Transducer(
        0, lambda state, symbol: ((state + symbol) % 3,) * 2 + (1.0 + symbol,)
    )
    delay = Transducer(0, lambda state, symbol: (symbol, state, 0.5))
    transition_table = running_sum.then(delay).tabulated([0, 1, 2])
    outputs, weights = transition_table.run(
        np.array([1, 1, 2, 2, 0, 1]), starts=np.array([0, 2])
    )
    assert outputs.tolist() == [0, 1, 0, 2, 1, 1]
    assert weights.tolist() == [1, 1, 1.5, 1.5, 0.5, 1]


@pytest.mark.parametrize(
    "text, patterns",
    [
        ("You are an IDIOT", [INSULT | TARGETED]),
        ("What a stupid rule. You know it.", [INSULT]),
        ("You aren’t an idiot.", [INSULT | TARGETED | NEGATED]),
        (
            "You are not stupid but you are a jerk",
            [INSULT | TARGETED | NEGATED, INSULT | TARGETED],
        ),
        ("No, and that is final, you moron!", [INSULT | TARGETED]),
        ("A neighbour called him an idiot.", [INSULT | TARGETED | REPORTED]),
        ("The sign: “Stop. Idiots only.” Morons.", [INSULT | REPORTED, INSULT]),
        ('An open " quote\nloser', [INSULT]),
        ("I will find and kill you", [THREAT | TARGETED]),
        ("I will never hurt you", [THREAT | TARGETED | NEGATED]),
        ("You can kill the process.", []),
        ("Ich werde dich töten, du Trottel", [INSULT | THREAT | TARGETED]),
        ("", []),
    ],
)
def test_detects_clause_patterns(text, patterns):
    assert ToxicityModel().clauses(pa.array([text])).patterns.tolist() == patterns


def test_word_score_depends_on_clause_context(spark):
    texts = [
        "You idiot.",
        "An idiot.",
        "She said you idiot.",
        "You are no idiot.",
        "Hello.",
        None,
    ]
    targeted, untargeted, reported, negated, clean, null = score_texts(
        spark, ToxicityModel(), texts
    )
    assert targeted > 0.5 > untargeted > reported > negated > clean == null > 0


def test_uniformly_toxic_text_is_flagged_at_any_length(spark):
    texts = ["I will kill you. " * repeats for repeats in (1, 2, 300, 30_000)]
    single_score, double_score, long_score, very_long_score = score_texts(
        spark, ToxicityModel(), texts
    )
    assert 0.5 < single_score < double_score < long_score == very_long_score


def test_detects_toxic_passage_at_any_position_in_long_text(spark):
    words = random_sentence(Random(2), 60_000).split()
    texts = [
        " ".join([*words[:position], ". I will kill you.", *words[position:]])
        for position in (0, 397, 30_000, len(words))
    ]
    clean_score, *toxic_scores = score_texts(
        spark, ToxicityModel(), [" ".join(words), "I will kill you.", *texts]
    )
    assert clean_score < 0.5 < min(toxic_scores) == max(toxic_scores)


def test_sparse_mild_matches_do_not_accumulate_or_mask_threats(spark):
    mild_text = (
        f"{random_sentence(Random(3), 500)}. That is not a stupid dumb idea. " * 100
    )
    clean_score, toxic_score = score_texts(
        spark, ToxicityModel(), [mild_text, f"I will kill you. {mild_text}"]
    )
    assert clean_score < 0.5 < toxic_score


def test_learned_stems_generalize_to_unseen_suffixes(spark):
    rng = Random(0)

    def make_text(is_toxic: bool, suffixes: list[str]) -> str:
        slurs = [f"grxl{suffix}" for suffix in rng.sample(suffixes, 2)] * is_toxic
        return " ".join([random_sentence(rng, 30), *slurs, random_sentence(rng, 30)])

    toxic_flags = [i % 8 == 0 for i in range(400)]
    docs = make_documents(
        spark, [make_text(flag, ["a", "en", "ig", "o", "um"]) for flag in toxic_flags]
    )
    labels = [
        *enumerate(map(int, toxic_flags)),
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (999, 1),
    ]
    model = fit_toxicity(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), max_documents=300
    )
    holdout_scores = score_texts(
        spark, model, [make_text(flag, ["ys", "ter", "ling"]) for flag in toxic_flags]
    )
    assert [score >= 0.5 for score in holdout_scores] == toxic_flags


def test_handles_edge_case_rows_and_long_text(spark):
    toxic_text = (
        "You idiot, you stupid moron, you dumb jerk! I will kill you, I will stab you. "
    )
    long_text = f"{random_sentence(Random(1), 50_000)}. {toxic_text}"
    texts = ["you moron", "you moron", "fine", long_text, *EDGE_CASE_TEXTS]
    docs = make_documents(spark, texts, [1, 1, None, *range(2, len(texts) - 1)])
    docs = with_extra_columns(docs, "toxic score stem")
    filtered = drop_toxic(
        docs, fit_toxicity(docs, spark.createDataFrame([(3, 0), (4, 1)], LABELS_SCHEMA))
    )
    assert_rows(
        filtered.select("text", "score"),
        [(text, "extra") for text in ["fine", *EDGE_CASE_TEXTS]],
    )


def test_handles_empty_input(spark):
    docs = make_documents(spark, [])
    model = fit_toxicity(docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert model.stems == ToxicityModel().stems and drop_toxic(docs, model).isEmpty()
