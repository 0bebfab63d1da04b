"""Executor-side sparse suffix array for exact duplicate substring detection.

A *window* is a substring of the minimum duplicate length. Its *anchor* is the start of its 16-byte
substring with the lowest hash (a minimizer; Schleimer et al., 2003). The anchor depends only on
the window's content, so equal windows have their anchors at the same offset. Sorting only the
suffixes that start at anchors (one in 43 for 100-byte windows) therefore finds every duplicate.
Each suffix stores the bytes of all windows anchored at it, so matching compares bytes, not hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from paceline.llm.arrays import utf8_bytes
from paceline.llm.string_sort import sort_strings

PREFIX_BYTES = 16
PREFIX_DTYPE = np.dtype(f"S{PREFIX_BYTES}")

# A duplicate byte range or, if `window` is set, a candidate to check against other buckets.
MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "window": pa.binary(),
    }
)

# Number of windows hashed per batch, sized so the arrays fit in the CPU cache.
_WINDOW_BATCH_SIZE = 2**16
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def _align_to_8_bytes(n_bytes: int) -> int:
    return -(-n_bytes // 8) * 8


@dataclass(frozen=True)
class SuffixLayout:
    """Suffix record layout: a zero-padded ``context`` with the anchor at offset ``centre``."""

    window: int

    @property
    def reach(self) -> int:
        """The maximum offset of an anchor within its window."""
        return self.window - PREFIX_BYTES

    @property
    def centre(self) -> int:
        return _align_to_8_bytes(self.reach)

    @property
    def width(self) -> int:
        return self.centre + _align_to_8_bytes(self.window)

    @property
    def record(self) -> np.dtype:
        position_fields = [
            ("doc_id", "<i8"),
            ("anchor", "<i4"),
            ("n_before", "<i2"),
            ("n_after", "<i2"),
        ]
        return np.dtype([("context", np.uint8, self.width), *position_fields])

    def leads(self, suffixes: np.ndarray) -> np.ndarray:
        """Return the first ``PREFIX_BYTES`` bytes of each suffix."""
        prefixes = suffixes["context"][:, self.centre : self.centre + PREFIX_BYTES]
        return np.ascontiguousarray(prefixes).view(PREFIX_DTYPE).ravel()

    def suffixes(self, documents: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield the anchored suffixes of a batch of documents in chunks of bounded size."""
        data, doc_offsets = utf8_bytes(documents["text"])
        doc_ids = documents["doc_id"].to_numpy()
        boundaries = np.union1d(doc_offsets, doc_offsets - self.window + 1)
        for offset in range(0, len(data) - self.window + 1, _WINDOW_BATCH_SIZE):
            chunk = data[offset : offset + _WINDOW_BATCH_SIZE + self.window - 1]
            anchors = self._anchors(chunk)
            local_boundaries = (
                boundaries[
                    slice(*np.searchsorted(boundaries, [offset, offset + len(anchors)]))
                ]
                - offset
            )
            anchor_changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
            splits = np.sort(
                np.concatenate([[0, len(anchors)], local_boundaries, anchor_changes])
            )
            first, last = splits[:-1], splits[1:] - 1
            doc_idx = np.searchsorted(doc_offsets, offset + first, side="right") - 1
            is_valid = (first <= last) & (
                offset + last + self.window <= doc_offsets[doc_idx + 1]
            )
            first = first[is_valid]
            last = last[is_valid]
            doc_idx = doc_idx[is_valid]
            anchor = anchors[first].astype(np.int64)

            records = np.empty(len(anchor), self.record)
            records["doc_id"], records["anchor"] = (
                doc_ids[doc_idx],
                offset + anchor - doc_offsets[doc_idx],
            )
            records["n_before"], records["n_after"] = (
                anchor - first,
                last + self.window - anchor,
            )
            padded = np.pad(chunk, (self.centre, self.width))
            contexts = sliding_window_view(padded, self.width)[anchor]
            records["context"] = contexts * self._is_text(records)
            yield records

    def _is_text(self, suffixes: np.ndarray) -> np.ndarray:
        """Return a mask of the non-padding bytes in each context."""
        prefix_masks = np.tri(self.width + 1, self.width, -1, bool)
        return (
            prefix_masks[self.centre + suffixes["n_after"]]
            ^ prefix_masks[self.centre - suffixes["n_before"]]
        )

    def packed(self, suffixes: np.ndarray) -> tuple[bytes, bytes]:
        """Serialize records as byte-transposed metadata and unpadded text, which compress well."""
        metadata = suffixes.view(np.uint8).reshape(len(suffixes), -1)[:, self.width :]
        return (
            metadata.T.tobytes(),
            suffixes["context"][self._is_text(suffixes)].tobytes(),
        )

    def unpacked(self, metadata: bytes, text: bytes) -> np.ndarray:
        columns = np.frombuffer(metadata, np.uint8).reshape(
            self.record.itemsize - self.width, -1
        )
        suffixes = np.zeros(columns.shape[1], self.record)
        suffixes.view(np.uint8).reshape(len(suffixes), -1)[:, self.width :] = columns.T
        suffixes["context"][self._is_text(suffixes)] = np.frombuffer(text, np.uint8)
        return suffixes

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Return each window's anchor. A key's low 32 bits hold its position to break ties."""
        tokens = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
        keys = tokens[:-8] * _HASH_MULTIPLIERS[0]
        keys += tokens[8:] * _HASH_MULTIPLIERS[1]
        keys.view("<u4")[::2] = np.arange(len(keys), dtype=np.uint32)
        span = 1
        while span <= self.reach:
            shift = min(span, self.reach + 1 - span)
            keys = np.minimum(keys[:-shift], keys[shift:])
            span += shift
        return keys.astype(np.uint32)

    def findings(
        self, suffixes: np.ndarray, shared_prefixes: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Sort one bucket of suffixes and yield its duplicate ranges.

        ``shared_prefixes`` also occur in other buckets. For windows with those prefixes, the first
        occurrence in this bucket is emitted with its bytes for cross-bucket comparison.
        """
        order, lcp = sort_strings(self._sort_keys(suffixes))
        matches_previous = lcp >= PREFIX_BYTES
        is_shared = np.isin(self.leads(suffixes), shared_prefixes)[order]
        is_candidate = matches_previous | np.roll(matches_previous, -1) | is_shared
        suffixes = suffixes[order[is_candidate]]
        lcp = lcp[is_candidate]
        is_shared = is_shared[is_candidate]

        # Emit later copies of identical records as full duplicates and compare only the earliest.
        ranks = _rank_by_position(suffixes)
        is_group_start = lcp < self.width + 8
        group_ids = np.cumsum(is_group_start)
        is_duplicate = _has_earlier_occurrence(group_ids, ranks)
        duplicates = suffixes[is_duplicate]
        yield _build_match_batch(
            duplicates, -duplicates["n_before"], duplicates["n_after"]
        )
        earliest = np.flatnonzero(~is_duplicate)[
            np.unique(group_ids[~is_duplicate], return_index=True)[1]
        ]
        yield from self._compare_windows(
            suffixes[earliest],
            lcp[is_group_start],
            ranks[earliest],
            is_shared[earliest],
        )

    def _sort_keys(self, suffixes: np.ndarray) -> np.ndarray:
        """Build (suffix, preceding bytes, lengths) keys so identical records sort together."""
        lengths = np.stack(
            [suffixes["n_before"], suffixes["n_after"]], axis=1, dtype=np.int32
        )
        before, after = np.hsplit(suffixes["context"], [self.centre])
        return np.hstack([after, before, lengths.view(np.uint8)])

    def _compare_windows(
        self,
        suffixes: np.ndarray,
        lcp: np.ndarray,
        ranks: np.ndarray,
        is_shared: np.ndarray,
    ) -> Iterator[pa.RecordBatch]:
        """Find equal windows using forward and backward longest common prefix (LCP) lengths."""
        reversed_contexts = suffixes["context"][:, self.centre + PREFIX_BYTES - 1 :: -1]
        backward_order, backward_lcp = sort_strings(reversed_contexts)
        backward_rank = np.argsort(backward_order)
        n_before = suffixes["n_before"].copy()
        n_after = suffixes["n_after"].copy()
        start, end = np.zeros((2, len(suffixes)), np.int32)
        for before in range(self.reach + 1):
            after = self.window - before
            rows = np.flatnonzero((n_before >= before) & (n_after >= after))
            forward_group = np.cumsum(lcp < after)[rows]
            backward_group = np.cumsum(backward_lcp < PREFIX_BYTES + before)[
                backward_rank[rows]
            ]
            is_duplicate = _has_earlier_occurrence(
                forward_group * (len(suffixes) + 1) + backward_group, ranks[rows]
            )
            # All windows of a suffix contain its anchor, so they merge into one contiguous range.
            start[rows[is_duplicate]] = -before
            end[rows[is_duplicate]] = np.maximum(end[rows[is_duplicate]], after)
            if len(candidates := suffixes[rows[~is_duplicate & is_shared[rows]]]):
                windows = candidates["context"][
                    :, self.centre - before : self.centre + after
                ]
                yield _build_match_batch(candidates, -before, after, windows)
        yield _build_match_batch(suffixes[end > 0], start[end > 0], end[end > 0])


def hash_positions(suffixes: np.ndarray) -> np.ndarray:
    """Return a deterministic 32-bit hash of each suffix's document ID and anchor."""
    hashes = suffixes["doc_id"].astype(np.uint64) * _HASH_MULTIPLIERS[0]
    hashes += suffixes["anchor"].astype(np.uint64)
    for multiplier in _HASH_MULTIPLIERS:
        hashes = (hashes ^ hashes >> np.uint64(32)) * multiplier
    return (hashes >> np.uint64(32)).astype(np.int64)


def _rank_by_position(suffixes: np.ndarray) -> np.ndarray:
    """Return the dense rank of each suffix by document ID and position."""
    order = np.lexsort((suffixes["anchor"], suffixes["doc_id"]))
    doc_ids = suffixes["doc_id"][order]
    anchors = suffixes["anchor"][order]
    ranks = np.zeros(len(order), np.int64)
    ranks[order[1:]] = np.cumsum(
        (doc_ids[1:] != doc_ids[:-1]) | (anchors[1:] != anchors[:-1])
    )
    return ranks


def _has_earlier_occurrence(group_ids: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return a mask of the entries whose rank exceeds the minimum in their group."""
    group_idx = pa.array(group_ids).dictionary_encode().indices.to_numpy()
    min_ranks = np.full(len(group_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_ranks, group_idx, ranks)
    return ranks > min_ranks[group_idx]


def _build_match_batch(
    suffixes: np.ndarray,
    start: np.ndarray | int,
    end: np.ndarray | int,
    windows: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Build a batch of matches from anchor-relative ``start`` and ``end`` offsets."""
    window_bytes = pa.nulls(len(suffixes), pa.binary())
    if windows is not None:
        buffers = [None, pa.py_buffer(windows.tobytes())]
        window_bytes = pa.Array.from_buffers(
            pa.binary(windows.shape[1]), len(windows), buffers
        )
    anchors = suffixes["anchor"]
    columns = [
        suffixes["doc_id"].copy(),
        anchors + start,
        anchors + end,
        window_bytes.cast(pa.binary()),
    ]
    return pa.record_batch(columns, schema=MATCH_SCHEMA)
