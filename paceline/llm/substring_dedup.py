"""Exact substring deduplication of a corpus using a distributed suffix array.

1. Sample the suffixes to choose splitters that range-partition them into evenly sized buckets.
2. Shuffle each suffix to the bucket for its prefix. Hot prefixes are spread over several buckets,
   so even a very frequent passage cannot overload a task.
3. Sort each bucket with multikey quicksort, which makes equal strings adjacent.
4. Compare strings across bucket boundaries when their prefix spans several buckets, using only
   the first occurrence in each bucket.

See ``suffixes.py`` for why a small fraction of all suffixes is enough for an exact result.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from paceline.llm.arrays import set_default_arrow_batch_size
from paceline.llm.columns import between, let
from paceline.llm.suffixes import (
    MATCH_SCHEMA,
    PREFIX_DTYPE,
    PREFIX_BYTES,
    SuffixLayout,
    hash_positions,
)
from paceline.operators.ordered import OrderedGroups
from paceline.operators.skew import get_shuffle_partitions
from paceline.sources.scratch import Scratch, hold

MIN_BYTES = 100
BUCKET_SUFFIXES = 100_000

# Number of sampled suffixes used to size each bucket. A small corpus uses fewer.
_SAMPLES_PER_BUCKET = 64
_MIN_SAMPLES_PER_BUCKET = 8

# Caps the broadcast splitters at 16 MB. A corpus that would need more gets larger buckets.
_MAX_BUCKETS = 2**20

# Suffixes are shuffled as compressed payloads, one per bucket for every `_BYTES_PER_BATCH` bytes.
_BUCKET_PAYLOAD_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "numbers": pa.binary(), "text": pa.binary()}
)
_COMPRESSION_LEVEL = 5
_BYTES_PER_BATCH = 24 * 2**20


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_suffixes: int = BUCKET_SUFFIXES
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that occurs earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same one. Substrings
    may overlap but never cross documents, and are matched against the original input. Adds
    ``removed``, the maximal removed byte ranges, and ``kept``, the remaining bytes. ``kept`` is
    binary because a range may split a character; use ``make_valid_utf8`` to convert it to text.

    A null text gives an empty ``kept``. Rows with a null id are excluded from matching and keep all
    their bytes. Rows that share an id count as one document and have the same ranges removed.

    ``bucket_suffixes`` only affects performance. A task needs about 1 KB of memory per suffix.
    """
    spans = find_repeated_spans(docs, min_bytes, bucket_suffixes)
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed")
    )
    base_docs = docs.drop("removed", "kept")
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return (
        base_docs.join(spans_by_doc, "doc_id", "left")
        .select(base_docs["*"], F.coalesce("removed", F.array()).alias("removed"))
        .withColumn(
            "kept", let(text_bytes, lambda data: _remove_spans(data, F.col("removed")))
        )
    )


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_suffixes: int = BUCKET_SUFFIXES
) -> DataFrame:
    """Return one row per maximal range ``[start, end)`` that ``remove_repeated_substrings`` drops."""
    if not PREFIX_BYTES <= min_bytes <= 1024:
        raise ValueError(f"min_bytes must be between {PREFIX_BYTES} and 1024.")
    set_default_arrow_batch_size(docs.sparkSession)
    layout = SuffixLayout(min_bytes)
    texts = docs.select(F.col("doc_id").cast("long"), "text").where(
        "doc_id IS NOT NULL"
    )
    splitters = sample_splitters(texts, layout, bucket_suffixes)
    splitters = docs.sparkSession.sparkContext.broadcast(splitters)

    def partition_suffixes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for suffixes in _coalesce_batches(
            chunk for batch in batches for chunk in layout.suffixes(batch)
        ):
            buckets = assign_buckets(layout.leads(suffixes), suffixes, splitters.value)
            yield _pack_by_bucket(layout, suffixes, buckets)

    def find_bucket_matches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        payloads = (
            row for batch in batches for row in batch.drop_columns("bucket").to_pylist()
        )
        chunks = (
            layout.unpacked(*map(zstandard.decompress, row.values()))
            for row in payloads
        )
        if len(suffixes := np.concatenate([np.empty(0, layout.record), *chunks])):
            prefixes, counts = np.unique(splitters.value, return_counts=True)
            yield from layout.findings(suffixes, prefixes[counts > 1])

    matches = hold(
        texts.mapInArrow(partition_suffixes, from_arrow_schema(_BUCKET_PAYLOAD_SCHEMA))
        .repartitionById(len(splitters.value) + 1, "bucket")
        .mapInArrow(find_bucket_matches, from_arrow_schema(MATCH_SCHEMA))
    )
    cross_bucket_matches = (
        matches.where("window IS NOT NULL")
        .withColumn(
            "place",
            F.rank().over(Window.partitionBy("window").orderBy("doc_id", "start")),
        )
        .where("place > 1")
        .drop("place")
    )
    return _merge_spans(
        matches.where("window IS NULL").unionByName(cross_bucket_matches)
    )


def sample_splitters(
    texts: DataFrame, layout: SuffixLayout, bucket_suffixes: int
) -> np.ndarray:
    """Return sorted bucket boundaries: evenly spaced prefixes from a sample sorted in Spark."""
    threshold = 2**32 * _SAMPLES_PER_BUCKET // bucket_suffixes

    def sample_prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = (
                layout.leads(chunk[hash_positions(chunk) < threshold])
                for chunk in layout.suffixes(batch)
            )
            yield pa.record_batch(
                {"lead": pa.array(chain.from_iterable(chunks), pa.binary())}
            )

    with Scratch(texts.sparkSession) as scratch:
        prefixes, sample_size = scratch.hold_counted(
            texts.mapInArrow(sample_prefixes, "lead binary")
        )
        step = min(_SAMPLES_PER_BUCKET, sample_size // get_shuffle_partitions(texts))
        step = max(step, _MIN_SAMPLES_PER_BUCKET, -(-sample_size // _MAX_BUCKETS))
        counts = prefixes.groupBy(F.lit(0).alias("all"), "lead").count()
        ordered_counts = OrderedGroups.of(counts, ["all"], ["lead"])
        splitters = (
            ordered_counts.with_earlier("before", "sum", F.col("count"))
            .rows.selectExpr(
                "lead", f"(coalesce(before, 0) % {step} + count) DIV {step} AS times"
            )
            .where("times > 0")
            .toArrow()
        )
    return np.sort(
        np.array(splitters["lead"].to_pylist(), PREFIX_DTYPE).repeat(
            splitters["times"].to_numpy()
        )
    )


def _coalesce_batches(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_bytes += chunk.nbytes
        if buffered_bytes >= _BYTES_PER_BATCH:
            yield np.concatenate(buffer)
            buffer, buffered_bytes = [], 0
    if buffered_bytes:
        yield np.concatenate(buffer)


def assign_buckets(
    prefixes: np.ndarray, suffixes: np.ndarray, splitters: np.ndarray
) -> np.ndarray:
    """Return bucket ids, salting a prefix equal to n splitters across the n buckets after them."""
    low, high = (
        np.searchsorted(splitters, prefixes, side) for side in ("left", "right")
    )
    return high - hash_positions(suffixes) % np.maximum(high - low, 1)


def _pack_by_bucket(
    layout: SuffixLayout, suffixes: np.ndarray, buckets: np.ndarray
) -> pa.RecordBatch:
    order = np.argsort(buckets, kind="stable")
    bucket_ids, offsets = np.unique(buckets[order], return_index=True)
    compress = zstandard.ZstdCompressor(_COMPRESSION_LEVEL).compress
    payloads = [
        [*map(compress, layout.packed(suffixes.take(indices)))]
        for indices in np.split(order, offsets[1:])
    ]
    return pa.record_batch(
        [bucket_ids.astype(np.int32), *zip(*payloads, strict=True)],
        schema=_BUCKET_PAYLOAD_SCHEMA,
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges within each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("after_gap").over(doc_window))
        .groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    segments = between(
        spans,
        F.length(data),
        lambda pos, length: data.substr(pos, length).cast("string"),
    )
    return F.array_join(segments, "").cast("binary")
