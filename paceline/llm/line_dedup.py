"""Deduplicate runs of lines across the corpus using a suffix array of line ids.

Text is split on line feeds, and lines are compared by a 128-bit digest after trimming whitespace.
Blank lines are ignored: they neither start nor interrupt a run.
"""

from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from paceline.llm.arrays import make_text_udf
from paceline.llm.prefix_doubling import (
    BLOCK_SUFFIXES,
    DOC_KEY,
    longest_earlier_matches,
)
from paceline.sources.scratch import Scratch, hold

MIN_LINES = 1

_DEDUP_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "n_runs": pa.int64(), "n_deleted_lines": pa.int64()}
)


def delete_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = 0
) -> DataFrame:
    """Keep only the first occurrence of each repeated line run, regardless of length or frequency.

    Overwrites ``text`` and adds ``n_runs`` (maximal runs deleted) and ``n_deleted_lines``
    (non-blank lines deleted). A text may lose all of its lines. Set ``min_lines`` or ``min_chars``
    to preserve short runs, such as closing braces in source code.

    Null text stays null. Rows with a null id are excluded from deduplication and left unchanged.
    Different texts with the same id are ordered by hash.
    """

    def remove_runs(texts: pa.Array, runs: pa.Array) -> pa.Array:
        results = (
            (
                _remove_line_runs(text.as_py(), text_runs.as_py(), min_lines, min_chars)
                if text_runs.is_valid
                else None
            )
            for text, text_runs in zip(texts, runs, strict=True)
        )
        return pa.array(results, _DEDUP_RESULT_TYPE)

    runs = repeated_line_runs(docs).groupBy(*DOC_KEY)
    runs = runs.agg(F.collect_list(F.array("first_line", "n_lines")).alias("runs"))
    join_cond = (docs["doc_id"] == runs["doc_id"]) & (
        F.xxhash64(docs["text"]) == runs["text_hash"]
    )
    affected_text = F.when(runs["runs"].isNotNull(), F.make_valid_utf8(docs["text"]))
    deduped = F.arrow_udf(remove_runs, from_arrow_type(_DEDUP_RESULT_TYPE))(
        affected_text, runs["runs"]
    )
    field_updates = {
        "text": F.coalesce("edit.text", "doc.text"),
        "n_runs": F.coalesce("edit.n_runs", F.lit(0)),
        "n_deleted_lines": F.coalesce("edit.n_deleted_lines", F.lit(0)),
    }
    doc = F.col("doc")
    for name, value in field_updates.items():
        doc = doc.withField(name, value)
    return (
        docs.join(runs, join_cond, "left")
        .select(F.struct(docs["*"]).alias("doc"), deduped.alias("edit"))
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def repeated_line_runs(
    docs: DataFrame, block_suffixes: int = BLOCK_SUFFIXES
) -> DataFrame:
    """Find every maximal line run that also starts at an earlier (document id, line) position.

    Returns ``doc_id``, ``text_hash``, ``first_line`` and ``n_lines``. Line numbers are 0-based and
    exclude blank lines. Runs may overlap each other and their own earlier occurrence.
    """
    hash_udf = make_text_udf(_hash_lines, pa.list_(pa.binary()))
    lines = (
        docs.where("doc_id IS NOT NULL")
        .select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            hash_udf("text").alias("ids"),
        )
        .distinct()
        .select(*DOC_KEY, F.posexplode_outer("ids").alias("position", "symbol"))
    )
    with Scratch(docs.sparkSession) as scratch:
        matches = longest_earlier_matches(
            scratch.hold(lines).dropna(), scratch, block_suffixes
        )
        end = F.col("position") + F.col("length")
        previous_end = F.lag(end, 1, 0).over(
            Window.partitionBy(*DOC_KEY).orderBy("position")
        )
        return hold(
            matches.withColumn("is_maximal", end > previous_end)
            .where("is_maximal")
            .selectExpr(*DOC_KEY, "position AS first_line", "length AS n_lines")
        )


def _hash_lines(texts: pa.Array) -> pa.Array:
    stripped = (
        filter(None, map(str.strip, text.split("\n"))) for text in texts.to_pylist()
    )
    digests = [
        [xxhash.xxh3_128_digest(line.encode()) for line in lines] for lines in stripped
    ]
    return pa.array(digests, pa.list_(pa.binary()))


def _remove_line_runs(
    text: str, runs: list[list[int]], min_lines: int, min_chars: int
) -> dict | None:
    lines = text.split("\n")
    nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
    char_offsets = [
        0,
        *accumulate(len(lines[index].strip()) for index in nonblank_indices),
    ]
    long_runs = [
        (first, first + size)
        for first, size in sorted(runs)
        if size >= min_lines
        and char_offsets[first + size] - char_offsets[first] >= min_chars
    ]
    if not long_runs:
        return None
    output_lines, cursor = [], 0
    for first, end in long_runs:
        output_lines += lines[cursor : nonblank_indices[first]]
        cursor = nonblank_indices[end - 1] + 1
    output_lines += lines[cursor:]
    n_deleted = len(nonblank_indices) - sum(bool(line.strip()) for line in output_lines)
    return {
        "text": "\n".join(output_lines),
        "n_runs": len(long_runs),
        "n_deleted_lines": n_deleted,
    }
