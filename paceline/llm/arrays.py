"""Convert Arrow text batches to NumPy byte and token arrays for executor-side code."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Texts are processed in chunks of about this size, regardless of Spark's batch size.
_CHUNK_BYTES = 2**20

WHITESPACE = b" \t\n\v\f\r"

_GAP, _WORD, _MARK = range(3)


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Spark keeps several off-heap copies of each batch, and the default allows 64 MB per batch.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if config_key not in spark.conf.getAll:
        spark.conf.set(config_key, 4 * _CHUNK_BYTES)


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array], dtype: pa.DataType
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a kernel that maps valid, non-null texts to ``dtype`` values."""

    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[chunk]).cast(dtype) for chunk in chunk_slices(texts)]
        )

    set_default_arrow_batch_size(SparkSession.active())
    udf = F.arrow_udf(apply_kernel, from_arrow_type(dtype))
    return lambda text: udf(sanitize_text(text))


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with the replacement character."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def chunk_slices(texts: pa.Array) -> Iterator[slice]:
    _, bounds = utf8_bytes(texts)
    splits = np.flatnonzero(np.diff(bounds[:-1] // _CHUNK_BYTES)) + 1
    return (
        slice(start, end) for start, end in pairwise([0, *splits.tolist(), len(texts)])
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their n + 1 boundary offsets."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def iter_ranges_by_offset(
    starts: np.ndarray, sizes: np.ndarray
) -> Iterator[np.ndarray]:
    """Iterate over ranges in lockstep, yielding ``start + offset`` for those not yet exhausted.

    Ranges are sorted longest first, so each step's ranges are a prefix of the previous step's.
    """
    order = np.argsort(-sizes, kind="stable")
    starts = starts[order]
    active_counts = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)))
    return (starts[:count] + offset for offset, count in enumerate(active_counts))


def group_by_text(values: pa.Array, text_indices: np.ndarray, n_texts: int) -> pa.Array:
    """Group values into one list per text. Values must already be sorted by text index."""
    offsets = np.searchsorted(text_indices, np.arange(n_texts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens for a batch of texts, in reading order.

    Anything that depends only on the token string can be computed once, on ``vocabulary``.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray
    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, separators: bytes = WHITESPACE, marks: bytes = b""
    ) -> "Tokens":
        """Tokenize on the ASCII ``separators``. Each character in ``marks`` is its own token."""
        data, bounds = utf8_bytes(texts)
        table = bytes(
            _MARK if b in marks else _GAP if b in separators else _WORD
            for b in range(256)
        )
        byte_classes = np.frombuffer(data.tobytes().translate(table), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = (byte_classes[1:] != _WORD) | (byte_classes[:-1] != _WORD)
        is_boundary[bounds] = True
        in_token = byte_classes != _GAP
        starts = np.flatnonzero(is_boundary[:-1] & in_token)
        ends = np.flatnonzero(is_boundary[1:] & in_token) + 1
        offsets = np.concatenate([[0], np.cumsum(ends - starts)])
        buffers = pa.py_buffer(offsets), pa.py_buffer(data[in_token])
        encoded = pa.LargeStringArray.from_buffers(
            len(starts), *buffers
        ).dictionary_encode()
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, bounds))
        )
        ids = encoded.indices.to_numpy().astype(np.intp)
        return cls(encoded.dictionary, ids, text_indices, starts, ends, data, bounds)

    def __len__(self) -> int:
        return len(self.ids)

    @property
    def n_texts(self) -> int:
        return len(self.bounds) - 1

    def sum_by_text(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum per-token integer values for each text, or count tokens if ``values`` is omitted."""
        return np.bincount(self.owners, values, self.n_texts).astype(np.int64)

    def spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code point offsets of token runs within their texts."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)

        def to_code_points(offsets: np.ndarray) -> np.ndarray:
            return offsets - np.searchsorted(continuations, offsets)

        text_starts = to_code_points(self.bounds[self.owners[first]])
        starts = to_code_points(self.byte_starts[first])
        ends = to_code_points(self.byte_ends[last])
        return starts - text_starts, ends - text_starts
