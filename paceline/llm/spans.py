"""Column expressions for arrays of span structs with ``kind``, ``start`` and ``end`` fields."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from paceline.llm.columns import let, prefix_scan


def format_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Format spans as comma-separated ``kind:start:end``, sorted by start, then ``kinds`` order."""

    def add_sort_key(span: Column) -> Column:
        entry = F.concat_ws(":", span["kind"], span["start"], span["end"]).alias(
            "entry"
        )
        kind_rank = F.array_position(F.lit(list(kinds)), span["kind"])
        return F.struct(span["start"], kind_rank, span["end"], entry)

    return F.array_join(F.sort_array(F.transform(spans, add_sort_key))["entry"], ",")


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each group of overlapping spans with ``[KIND]``. Spans must be sorted by start."""

    def build_redacted(chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(
                F.transform(F.sequence(start, end - 1), lambda i: chars[i]), ""
            )

        def get_gap_text(end: Column, index: Column) -> Column:
            return F.when(
                end > max_ends[index], slice_text(max_ends[index], end)
            ).otherwise("")

        def render_segment(span: Column, index: Column) -> Column:
            placeholder = F.format_string("[%s]", F.upper(span["kind"]))
            starts_group = span["start"] >= max_ends[index]
            return F.when(
                starts_group, F.concat(get_gap_text(span["start"], index), placeholder)
            )

        redacted_prefix = F.array_join(F.transform(spans, render_segment), "")
        return F.concat(redacted_prefix, get_gap_text(F.size(chars), F.size(spans)))

    running_max_ends = F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)
    redacted = let(
        F.split(text, ""),
        lambda chars: let(running_max_ends, lambda ends: build_redacted(chars, ends)),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)
