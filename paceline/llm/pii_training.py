"""Train and calibrate the PII model on annotated or synthetic text."""

import json
from random import Random

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.llm.boosting import BoostedTrees
from paceline.llm.fitting import SparseMatrix, fit_logistic, sigmoid
from paceline.llm.invention import fill_template, random_prose
from paceline.llm.pii import PiiModel
from paceline.llm.pii_candidates import KINDS, candidate_spans, features

MAX_CANDIDATES = 50_000

ANNOTATED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: int, end: int>>"
)

# For each PII kind, a context prefix template followed by value templates.
# The None key holds hard negatives: values that resemble PII.
_TEMPLATES = {
    "email": (
        "<||||Email: |contact |write to |Kontakt: |correo >",
        "<word><|.|_><lower:0-6><digit:0-3><@|@| @ ><lower:3-9><.|.mail.><com|org|net|de|fr|es>",
        "<word><digit:0-2>< [at] |[at]|(at)| (at) | {at} ><word><.| [dot] |(dot)><com|org|de|edu>",
        "<word>< at | AT ><word>< dot | DOT ><com|org|net|fr>",
    ),
    "ip": (
        "<||||IP |client |login from |server address: >",
        "<byte>.<byte>.<byte>.<byte>",
        "<byte><[.]|.><byte><[.]|.><byte><[.]|(.)| dot ><byte>",
        "2<hex:3>:<hex:3-4>:<hex:1-4>:<hex:1-4>:<hex:1-4>:<hex:4>:<hex:1-4>:<hex:1-4>",
        "<2001|2a02|fe80>:<hex:3-4><::|:0::|::ff:><hex:1-4>",
    ),
    "card": (
        "<|||card |Visa: |paid with |carte >",
        *(
            f"<40|45|51|55|60><digit:2>{sep}<digit:4>{sep}<digit:4>{sep}<digit:4>"
            for sep in " -."
        ),
        "<4|5><digit:15>",
        "<34|37><digit:2> <digit:6> <digit:5>",
    ),
    "phone": (
        "<||Phone: |call |Tel. |mobile |fax |Telefon |tél. |call me on >",
        "(<lead><digit:2>)< |><digit:3>-<digit:4>",
        *(f"<lead><digit:2>{sep}<digit:3>{sep}<digit:4>" for sep in "-. "),
        "0<lead><digit:1-3>< |/|-><digit:3-4>< |><digit:3-4>",
        "0<lead> <digit:2> <digit:2> <digit:2> <digit:2>",
        "<+|+|00><1|33|34|44|49> <digit:2-3> <digit:3-4> <digit:4>",
        "+1 (<lead><digit:2>) <digit:3>-<digit:4>",
    ),
    "iban": (
        "<||IBAN |account: |Konto >",
        "DE00 <digit:4> <digit:4> <digit:4> <digit:4> <digit:2>",
        "<ES|SE>00 <digit:4> <digit:4> <digit:4> <digit:4> <digit:4>",
        "<GB|IE>00<upper:4><digit:14>",
        "FR00<digit:23>",
    ),
    "ssn": ("<|SSN |SSN: |social security number >", "<digit:3>-<digit:2>-<digit:4>"),
    None: (
        "<||||||order |invoice #|ISBN |version |serial no. |ref: |id=|total $|tracking |see >",
        "<19|20><digit:2><-|/|.><01|06|12><-|/|.><09|15|28><|| 10:15| 23:59:01>",
        "<09|15|28><.|/><01|06|12><.|/><19|20><digit:2>",
        "<19|20><digit:2><-| ><19|20><digit:2>",
        "<lead><digit:0-2> <digit:3> <digit:3><| EUR| km| people| views>",
        "<lead><digit:0-2>.<digit:3>.<digit:3><|.000| €>",
        "<digit:1-5>.<digit:4-9><|%| ms>",
        "<digit:7-18>",
        "978-<digit>-<digit:3>-<digit:5>-<digit>",
        "<digit:1-2> <digit:1-2> <digit:1-3> <digit:1-3> <digit:1-2>",
        "<digit:4><-| ><digit:4><-| ><digit:4><|-0001| 0042>",
        "<upper:1-3><-|><digit:3>-<digit:2-3>-<digit:4><|-A|/2>",
        "<upper:2><digit:2><code:8-20>",
        "<v|><digit>.<digit:1-2>.<3|4|7|9><digit:2>.<digit:1-3>",
        "<digit:2>:<digit:2>:<digit:2>",
        "<hex:2>:<hex:2>:<hex:2>:<hex:2>",
        "<hex:8>-<digit:4>-<digit:4>-<digit:4>-<hex:12>",
        "<word> at <|www.><word>.<com|org|de|html|py>",
        "<word>@<digit>.<digit:1-2>.<digit>",
    ),
}

# Formats that count as PII only when preceded by a context keyword.
_CONTEXT_REQUIRED_TEMPLATES = {
    "phone": (
        "<lead><digit:8-9>",
        "<lead><digit:2>-<digit:4>",
        "6<digit:2> <digit:3> <digit:3>",
    ),
    "ssn": ("<digit:9>", "<digit:3> <digit:2> <digit:4>"),
}


def generate_synthetic_examples(
    spark: SparkSession, count: int = 4_000, seed: int = 0
) -> DataFrame:
    """Generate ``ANNOTATED_SCHEMA`` rows, half with synthetic PII and half with hard negatives."""
    rng, rows = Random(seed), []
    for index in range(count):
        kind = rng.choice([*KINDS, "phone"]) if index % 2 else None
        prefix_template, *value_templates = _TEMPLATES[kind]
        prefix = fill_template(prefix_template, rng)
        value_templates += _CONTEXT_REQUIRED_TEMPLATES.get(kind, ()) if prefix else ()
        value = _with_check_digits(
            kind, fill_template(rng.choice(value_templates), rng)
        )
        before = f"{random_prose(rng, rng.randrange(4))} {prefix}".lstrip()
        after = fill_template("< | | |. |, |\n>", rng) + random_prose(
            rng, rng.randrange(4)
        )
        if kind == "card" and rng.random() < 0.3:
            after = fill_template(" <01|07|12>/<digit:2>", rng) + after
        spans = (
            [{"kind": kind, "start": len(before), "end": len(before + value)}]
            if kind
            else []
        )
        rows.append({"text": before + value + after, "spans": spans})
    examples = F.from_json(
        F.lit(json.dumps(rows)), f"array<struct<{ANNOTATED_SCHEMA}>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(examples))


def _with_check_digits(kind: str | None, value: str) -> str:
    if kind == "card":
        digits = [int(char) for char in reversed(value[:-1]) if char.isdigit()]
        total = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(
            digits[1::2]
        )
        return f"{value[:-1]}{-total % 10}"
    if kind == "iban":
        number = "".join(
            str(int(char, 36)) for char in value[4:] + value[:4] if char != " "
        )
        return f"{value[:2]}{98 - int(number) % 97:02}{value[4:]}"
    return value


def fit_pii(annotated: DataFrame, max_candidates: int = MAX_CANDIDATES) -> PiiModel:
    """Fit the model on at most ``max_candidates`` candidates from ``ANNOTATED_SCHEMA`` rows.

    A candidate is positive if an annotated span has the same kind and offsets. The trees are
    trained on 75% of the sample. The rest is held out to calibrate them and tune each kind's
    threshold for F2 score, since missed PII costs more than an unnecessary redaction.
    """
    candidate = F.col("candidate")

    def matches_candidate(span: Column) -> Column:
        kind, start, end = (
            span[name] == candidate[name] for name in ("kind", "start", "end")
        )
        return kind & start & end

    sample = (
        annotated.withColumn(
            "candidate", F.explode_outer(candidate_spans(F.col("text")))
        )
        .filter("candidate IS NOT NULL")
        .withColumn(
            "is_right", F.coalesce(F.exists("spans", matches_candidate), F.lit(False))
        )
        .orderBy(F.xxhash64("candidate"), "is_right")
        .limit(max_candidates)
        .select(features(candidate), candidate["kind"], "is_right")
        .collect()
    )
    if not sample:
        raise ValueError("The annotated texts hold no candidate to learn from.")
    feature_matrix, kinds, labels = map(np.array, zip(*sample, strict=True))
    holdout = np.arange(len(labels)) % 4 == 3
    trees = BoostedTrees.fit(feature_matrix[~holdout], labels[~holdout])

    margins, kinds, labels = (
        trees.margins(feature_matrix[holdout]),
        kinds[holdout],
        labels[holdout],
    )
    margin_matrix = SparseMatrix(
        np.arange(len(labels)), np.zeros(len(labels), int), margins
    )
    intercept, (slope,) = fit_logistic(margin_matrix, labels, 0.0, np.ones(1), pull=1.0)
    probs = sigmoid(slope * margins + intercept)
    thresholds = {
        k: _best_threshold(probs[kinds == k], labels[kinds == k]) for k in KINDS
    }
    return PiiModel(trees, float(slope), intercept, thresholds)


def _best_threshold(probs: np.ndarray, labels: np.ndarray) -> float:
    """Return the threshold with the highest F2 score, choosing the middle one on ties."""
    thresholds = np.linspace(0.1, 0.9, 17)
    predictions = probs >= thresholds[:, None]
    scores = (predictions & labels).sum(1) / np.maximum(
        1, 4 * labels.sum() + predictions.sum(1)
    )
    best = thresholds[scores == scores.max()]
    return float(best[len(best) // 2])
