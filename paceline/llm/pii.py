"""Detect and redact PII by classifying candidate spans with boosted trees.

Matches of strict formats are always treated as PII. Looser patterns also generate candidates for
country-specific, obfuscated and embedded forms, which the trees score by format and context. All
processing is per row and uses built-in functions, with no shuffle and no Python on the executors.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.llm.boosting import BoostedTrees
from paceline.llm.columns import let, prefix_scan
from paceline.llm.pii_candidates import candidate_spans, certain_spans, features
from paceline.llm.spans import redact_spans


@dataclass(frozen=True)
class PiiModel:
    """Boosted-tree classifier with linear log-odds calibration and a threshold per PII kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    def probability(self, candidate: Column) -> Column:
        margin = let(features(candidate), self.trees.margin)
        return 1 / (1 + F.exp(-(margin * self.slope + self.intercept)))

    def spans(self, text: Column | str) -> Column:
        """Return an array of detected PII spans, sorted by start offset.

        Each span has ``kind``, ``start``, ``end``, ``is_certain`` and ``probability``. Offsets are
        in code points, and ``end`` is exclusive. Strict matches are always kept, even if they
        overlap. An accepted candidate is dropped if it is nested in another span.
        """
        text = F.coalesce(text, F.lit(""))
        thresholds = F.create_map(
            *(F.lit(x) for entry in self.thresholds.items() for x in entry)
        )
        certain = F.transform(
            certain_spans(text), lambda span: _scored_span(span, True, F.lit(1.0))
        )
        accepted = F.filter(
            F.transform(
                candidate_spans(text),
                lambda span: _scored_span(span, False, self.probability(span)),
            ),
            lambda span: span["probability"] >= thresholds[span["kind"]],
        )
        return let(_sort_widest_first(F.concat(certain, accepted)), _drop_nested_spans)


def redact_personal_data(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add ``pii_spans`` and ``redacted``, the text with a placeholder like ``[EMAIL]`` per span.

    Rows are processed independently, so IDs may be null or duplicated. Null text has no spans and
    stays null. Overlapping spans are merged and replaced with the first span's placeholder.
    """
    with_spans = docs.withColumn("pii_spans", model.spans("text"))
    return with_spans.withColumn(
        "redacted", redact_spans(F.col("text"), F.col("pii_spans"))
    )


def _scored_span(span: Column, is_certain: bool, probability: Column) -> Column:
    fields = (span[name].alias(name) for name in ("kind", "start", "end"))
    return F.struct(
        *fields, F.lit(is_certain).alias("is_certain"), probability.alias("probability")
    )


def _sort_widest_first(spans: Column) -> Column:
    def with_sort_key(span: Column) -> Column:
        sort_key = (
            span["start"],
            -span["end"],
            ~span["is_certain"],
            -span["probability"],
        )
        return F.struct(*sort_key, span.alias("span"))

    return F.sort_array(F.transform(spans, with_sort_key))["span"]


def _drop_nested_spans(spans: Column) -> Column:
    return let(
        F.array_prepend(prefix_scan(spans["end"], F.greatest), 0),
        lambda max_prev_ends: F.filter(
            spans, lambda span, i: span["is_certain"] | (span["end"] > max_prev_ends[i])
        ),
    )
