"""Detect benchmark contamination in documents using word-level approximate matching.

An item with a budget of k edits is split into k + 1 pieces, at least one of which must match
exactly. Documents are scanned for exact piece matches, and only the region around each hit is
verified, using the bit-parallel edit distance of Myers (1999). No match within budget is missed.

An edit inserts, deletes or substitutes a word. Words are lowercased runs of letters and digits,
so punctuation and formatting do not affect matching.
"""

import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.llm.arrays import Tokens, group_by_text, make_text_udf
from paceline.sources.scratch import hold

ERROR_RATE = 0.2
MIN_WORDS = 8
PASSAGE_WORDS = 13
BLOCK_BYTES = 16 * 2**20

_LEAK_TYPE = pa.struct(
    {name: pa.int64() for name in ("item_id", "item_words", "distance", "start", "end")}
)
_ASCII_SEPARATORS = bytes(
    set(range(128)) - set((string.ascii_letters + string.digits).encode())
)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_words: int = MIN_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find (document, item) pairs where the item occurs with at most ``error_rate`` edits per word.

    Returns ``doc_id``, ``text_hash``, ``item_id``, ``item_words``, the minimum edit ``distance``,
    and the ``start`` and ``end`` code point offsets of the earliest-ending match at that distance.

    Items that are null or shorter than ``min_words`` words (common phrases) never match. Null ids
    are preserved, and duplicate rows in either table are reported once. Items are broadcast in
    blocks of about ``block_bytes``, with one document scan per block; no document text is shuffled.
    """
    if not 0 <= error_rate < 1 or min_words < 1:
        raise ValueError("error_rate must be in [0, 1), and min_words positive.")
    items = benchmark.select(
        F.col("item_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    items = items.filter("text IS NOT NULL").distinct()
    n_blocks = (
        items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // block_bytes + 1
    block_id = F.pmod(F.xxhash64("item_id", "text"), n_blocks)
    leaks_by_block = [
        _scan_for_leaks(
            docs,
            _Index.of(items.filter(block_id == i).toArrow(), error_rate, min_words),
        )
        for i in range(n_blocks)
    ]
    return reduce(DataFrame.unionByName, leaks_by_block).distinct()


def with_passages(
    benchmark: DataFrame, passage_words: int = PASSAGE_WORDS, per_item: bool = False
) -> DataFrame:
    """Union the items with their passages: minimal line runs of at least ``passage_words`` words.

    Passages let ``find_leaks`` detect partial items, such as those left by line deduplication. A
    shared passage gets the lowest item id or, with ``per_item``, one row per item so that the items
    can be counted. Null texts produce no passages.
    """
    split_udf = make_text_udf(
        partial(_split_passages, least_words=passage_words), pa.list_(pa.string())
    )
    passages = benchmark.select("item_id", F.explode(split_udf("text")).alias("text"))
    if not per_item:
        passages = passages.groupBy("text").agg(F.min("item_id").alias("item_id"))
    return benchmark.select("item_id", "text").unionByName(passages)


def contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and ``min_distance`` for each document row.

    Each item id, including null, is counted once regardless of how many of its passages matched.
    ``min_distance`` is the edit distance of the closest item or passage.
    """
    leak_stats = leaks.groupBy("doc_id", "text_hash").agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        F.min("distance").alias("min_distance"),
    )
    doc_keys = docs.select("doc_id", F.xxhash64("text").alias("text_hash"))
    join_cond = _leak_join_condition(
        doc_keys["doc_id"], doc_keys["text_hash"], leak_stats
    )
    return doc_keys.join(leak_stats, join_cond, "left").select(
        doc_keys["doc_id"],
        F.isnotnull("n_items").alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "min_distance",
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the documents in which ``find_leaks`` found a benchmark item."""
    join_cond = _leak_join_condition(docs["doc_id"], F.xxhash64(docs["text"]), leaks)
    return docs.join(leaks, join_cond, "left_anti")


def _leak_join_condition(doc_id: Column, text_hash: Column, leaks: DataFrame) -> Column:
    return doc_id.eqNullSafe(leaks["doc_id"]) & (text_hash == leaks["text_hash"])


def _scan_for_leaks(docs: DataFrame, index: "_Index") -> DataFrame:
    index_bc = docs.sparkSession.sparkContext.broadcast(vars(index))
    search_udf = make_text_udf(
        lambda texts: _Index(**index_bc.value).search(texts), pa.list_(_LEAK_TYPE)
    )
    leaks = hold(
        docs.select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            F.inline_outer(search_udf("text")),
        ).filter("distance IS NOT NULL")
    )
    index_bc.unpersist()
    return leaks


def _tokenize(texts: pa.Array) -> Tokens:
    """Split into words. Each non-ASCII separator becomes a space, preserving code point offsets."""
    return Tokens.of(
        pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR_PATTERN, " "),
        _ASCII_SEPARATORS,
    )


def _split_passages(texts: pa.Array, least_words: int) -> pa.Array:
    passages = []
    for text in texts.to_pylist():
        lines = text.split("\n")
        word_offsets = np.append(0, np.cumsum(_tokenize(pa.array(lines)).sum_by_text()))
        ends = np.searchsorted(word_offsets, word_offsets[:-1] + least_words).tolist()
        # Only the shortest run ending on each line is needed.
        starts = {end: start for start, end in enumerate(ends) if end <= len(lines)}
        passages.append(["\n".join(lines[start:end]) for end, start in starts.items()])
    return pa.array(passages, pa.list_(pa.string()))


def _token_ids(words: Tokens, vocabulary: pa.Array) -> np.ndarray:
    """Map words to benchmark vocabulary ids. Out-of-vocabulary words get ``len(vocabulary)``."""
    vocab_ids = pc.index_in(pc.utf8_lower(words.vocabulary), vocabulary).fill_null(
        len(vocabulary)
    )
    return vocab_ids.to_numpy().astype(np.uint64)[words.ids]


def _window_hashes(
    token_ids: np.ndarray, max_length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length up to ``max_length`` with the hashes of all n-grams of that length."""
    hashes = np.ones(len(token_ids) + 1, np.uint64)
    for length in range(1, min(max_length, len(token_ids)) + 1):
        hashes = (
            hashes[:-1] ^ hashes[:-1] >> np.uint64(29)
        ) * _HASH_FACTOR + token_ids[length - 1 :]
        yield length, hashes


@dataclass(frozen=True)
class _Index:
    """A block of items as token ids, with piece offsets grouped by length and sorted by hash."""

    vocabulary: pa.Array
    item_ids: list[int | None]
    numbers: np.ndarray
    bounds: np.ndarray
    budgets: np.ndarray
    pieces: dict[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, items: pa.Table, error_rate: float, min_words: int) -> "_Index":
        words = _tokenize(items["text"].combine_chunks())
        vocabulary = pc.unique(pc.utf8_lower(words.vocabulary))
        token_ids = _token_ids(words, vocabulary)
        sizes = words.sum_by_text()
        bounds = np.append(0, np.cumsum(sizes))
        budgets = np.floor(np.round(sizes * error_rate, 9)).astype(np.int64)
        starts = defaultdict(list)
        for item in np.flatnonzero(sizes >= min_words):
            splits = bounds[item] + np.arange(budgets[item] + 2) * sizes[item] // (
                budgets[item] + 1
            )
            for start, end in pairwise(splits.tolist()):
                starts[end - start].append(start)
        pieces = {}
        for length, hashes in _window_hashes(token_ids, max(starts, default=0)):
            if length in starts:
                sorted_starts = np.array(starts[length])[
                    np.argsort(hashes[starts[length]])
                ]
                pieces[length] = hashes[sorted_starts], sorted_starts
        return cls(
            vocabulary, items["item_id"].to_pylist(), token_ids, bounds, budgets, pieces
        )

    def search(self, texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        token_ids = _token_ids(words, self.vocabulary)
        text_bounds = np.append(0, np.cumsum(words.sum_by_text()))
        alignments = defaultdict(set)
        for position, item, offset in self._piece_hits(token_ids):
            alignments[words.owners[position], item].add(position - offset)

        leaks = []
        for (text_index, item), candidates in sorted(alignments.items()):
            low, high = text_bounds[text_index : text_index + 2]
            match = self._verify(
                item, token_ids[low:high], sorted(pos - low for pos in candidates)
            )
            if match:
                distance, end, start = match
                leaks.append((text_index, item, distance, low + start, low + end - 1))
        text_indices, items, distances, first, last = (
            np.array(leaks, np.int64).reshape(-1, 5).T
        )
        ids = pa.array([self.item_ids[item] for item in items], pa.int64())
        columns = [
            ids,
            np.diff(self.bounds)[items],
            distances,
            *words.spans(first, last),
        ]
        return group_by_text(
            pa.StructArray.from_arrays(columns, type=_LEAK_TYPE),
            text_indices,
            len(texts),
        )

    def _piece_hits(self, token_ids: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield (token position, item index, offset within the item) for each piece match."""
        for length, hashes in _window_hashes(token_ids, max(self.pieces, default=0)):
            if length not in self.pieces:
                continue
            piece_hashes, starts = self.pieces[length]
            positions = np.flatnonzero(
                pc.is_in(pa.array(hashes), pa.array(piece_hashes))
            )
            lows, highs = (
                np.searchsorted(piece_hashes, hashes[positions], s)
                for s in ("left", "right")
            )
            for position, low, high in zip(positions, lows, highs, strict=True):
                for start in starts[low:high]:
                    item = np.searchsorted(self.bounds, start, "right") - 1
                    yield position, item, start - self.bounds[item]

    def _verify(
        self, item: int, text: np.ndarray, candidates: list[int]
    ) -> tuple[int, ...] | None:
        """Return (distance, end, start) of the best in-budget match near any candidate start."""
        pattern = self.numbers[self.bounds[item] : self.bounds[item + 1]].tolist()
        budget = self.budgets[item]
        regions = []
        for candidate in candidates:
            start, end = max(0, candidate - budget), candidate + len(pattern) + budget
            if regions and start <= regions[-1][1]:
                start = regions.pop()[0]
            regions.append((start, end))
        matches = (
            (best_match(pattern, text[start:end].tolist()), start)
            for start, end in regions
        )
        distance, end = min(
            (distance, start + size) for (distance, size), start in matches
        )
        if distance > budget:
            return None
        reversed_window = text[max(0, end - len(pattern) - budget) : end][::-1]
        return (
            distance,
            end,
            end - best_match(pattern[::-1], reversed_window.tolist())[1],
        )


def best_match(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the pattern's minimum edit distance to any substring, and that match's earliest end.

    Each column of the edit distance matrix is encoded as two bit vectors of +1 and -1 deltas.
    """
    symbol_masks = defaultdict(int)
    for index, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << index
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = distance, end
    return best
