"""Build a distributed generalized suffix array and LCP array to find longest earlier matches.

A suffix's *rank* at depth h is the number of suffixes whose first h symbols sort before its own.
Pairing its rank with that of the suffix h positions later gives its rank at depth 2h (Manber and
Myers, 1993). The final rank is an index into the suffix array, shared by identical suffixes.

Each ``DOC_KEY`` identifies one sequence, and "earlier" means a smaller ``POSITION_KEY``.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from paceline.operators.joins import lookup
from paceline.operators.ordered import OrderedGroups
from paceline.operators.skew import get_shuffle_partitions
from paceline.sources.scratch import Scratch

DOC_KEY = ["doc_id", "text_hash"]
POSITION_KEY = [*DOC_KEY, "position"]

# Maximum number of suffix array entries per scan block.
BLOCK_SUFFIXES = 2**16

# The rank of the empty suffix, which sorts first.
_END_SENTINEL = -1


def longest_earlier_matches(
    symbols: DataFrame, scratch: Scratch, block_size: int = BLOCK_SUFFIXES
) -> DataFrame:
    """Return the ``length`` of the longest substring at each position that also starts earlier.

    ``symbols`` has one ``symbol`` per ``POSITION_KEY`` and is read twice. Positions with no earlier
    match are omitted.
    """
    suffixes, splits = _rank_suffixes(_initial_suffix_ranks(symbols, scratch), scratch)
    distinct = suffixes.groupBy("rank", "head").agg(
        F.min(F.struct(*POSITION_KEY)).alias("first")
    )
    entries = distinct.join(_compute_lcp(splits), "rank", "left").select(
        "rank",
        "head",
        "first",
        F.coalesce("lcp", F.lit(0)).alias("lcp"),
        F.lit(0).alias("length"),
    )
    matches = _scan_intervals(entries, scratch, block_size)
    length = F.when(F.struct(*POSITION_KEY) == F.col("first"), F.col("length"))
    return (
        lookup(suffixes, matches, "rank", "inner")
        .select(*POSITION_KEY, length.otherwise(F.col("remaining")).alias("length"))
        .filter("length > 0")
    )


def _initial_suffix_ranks(symbols: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute suffix ranks at depth 1.

    A symbol that occurs only once cannot be part of a repeat, so it is dropped. This splits its
    sequence into contiguous segments, identified by ``stretch``.
    """
    counts = symbols.groupBy("symbol").count().filter("count > 1")
    bucket = F.pmod(F.hash("symbol"), get_shuffle_partitions(counts))
    counts = scratch.hold(counts.withColumn("part", bucket))
    # Order the alphabet by hash bucket, with one bucket per shuffle partition.
    bucket_offsets = (
        counts.groupBy("part")
        .agg(F.sum("count").alias("count"))
        .selectExpr("part", "sum(count) OVER (ORDER BY part) - count AS before")
    )
    alphabet = counts.join(F.broadcast(bucket_offsets), "part").selectExpr(
        "symbol",
        "before + sum(count) OVER (PARTITION BY part ORDER BY symbol) - count AS rank",
    )
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("position")
    segment_window = Window.partitionBy(*DOC_KEY, "stretch")
    return (
        lookup(symbols, alphabet, "symbol", "inner")
        .withColumn("stretch", F.col("position") - F.row_number().over(doc_window))
        .select(
            *POSITION_KEY,
            "rank",
            F.col("rank").alias("head"),
            (F.max("position").over(segment_window) - F.col("position") + 1).alias(
                "remaining"
            ),
            F.count("*").over(segment_window).alias("stretch_size"),
        )
    )


def _rank_suffixes(
    suffixes: DataFrame, scratch: Scratch
) -> tuple[DataFrame, dict[int, DataFrame]]:
    """Run prefix doubling and return the ranked suffixes and the rank splits at each depth.

    Segments shorter than the current depth are excluded from later iterations. The loop stops when
    an iteration splits no ranks, since no later iteration could split any either.
    """
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("position")
    finished = []
    splits = {}
    depth = 1
    is_skewed = True
    while True:
        next_rank = F.when(
            F.col("remaining") > depth, F.lead("rank", depth).over(doc_window)
        )
        paired = scratch.hold(
            suffixes.withColumn("next", next_rank.otherwise(_END_SENTINEL))
        )
        pair_counts = (
            paired.filter(F.col("remaining") >= depth).groupBy("rank", "next").count()
        )
        groups = OrderedGroups(pair_counts, ["rank"], ["next"])
        # Rank groups only shrink, so skew detection can be skipped once there are no hot keys.
        if is_skewed:
            groups = OrderedGroups.of(
                pair_counts, groups.keys, groups.order, sized_by=paired
            )
            is_skewed = groups.rows is not pair_counts
        split_metrics = Observation()
        splits[depth] = scratch.hold(
            _split_ranks(groups).observe(
                split_metrics, F.count("previous_next").alias("count")
            )
        )
        if not split_metrics.get["count"]:
            return reduce(DataFrame.unionByName, finished, paired), splits

        is_active = F.col("stretch_size") >= depth
        finished.append(paired.filter(~is_active))
        join = lookup if is_skewed else DataFrame.join
        suffixes = (
            join(paired.filter(is_active), splits[depth], ["rank", "next"], "left")
            .withColumn("rank", F.coalesce("new_rank", "rank"))
            .drop("next", "previous_next", "new_rank")
        )
        depth *= 2


def _split_ranks(pairs: OrderedGroups) -> DataFrame:
    """Return each distinct rank pair with its ``new_rank`` and its predecessor in the old rank."""
    return (
        pairs.with_earlier("before", "sum", F.col("count"))
        .with_earlier("previous_next", "max", F.col("next"))
        .rows.selectExpr(
            "rank", "next", "previous_next", "rank + coalesce(before, 0) AS new_rank"
        )
    )


def _compute_lcp(splits: dict[int, DataFrame]) -> DataFrame:
    """Compute each final rank's longest common prefix length (``lcp``) with the previous entry.

    Adjacent entries split at depth h share h symbols, followed by two different ranks. Those ranks
    are decomposed into halves at each smaller depth to find the first mismatch. Entries with an LCP
    of zero are omitted.
    """
    neighbours = None
    for depth, rank_splits in reversed(splits.items()):
        new_neighbours = rank_splits.filter("previous_next IS NOT NULL").selectExpr(
            "new_rank AS rank", "previous_next AS a", "next AS b", f"{depth} AS lcp"
        )
        if neighbours is None:
            neighbours = new_neighbours
            continue
        # The empty suffix matches nothing, so salt its many rows across unused keys to avoid skew.
        neighbours = neighbours.withColumn("a", F.expr("IF(a < 0, -1 - rank, a)"))
        for side in "ab":
            halves = rank_splits.selectExpr(
                f"new_rank AS {side}", "rank AS front", f"next AS {side}_back"
            )
            # A suffix shorter than this depth kept its rank, so use that rank as its first half.
            neighbours = neighbours.join(halves, side, "left")
            neighbours = neighbours.withColumn(side, F.coalesce("front", side)).drop(
                "front"
            )
        neighbours = neighbours.selectExpr(
            "rank",
            "IF(a = b, a_back, a) AS a",
            "IF(a = b, b_back, b) AS b",
            f"IF(a = b, lcp + {depth}, lcp) AS lcp",
        ).unionByName(new_neighbours)
    return neighbours.select("rank", "lcp")


def _scan_intervals(entries: DataFrame, scratch: Scratch, block_size: int) -> DataFrame:
    """Find the depth of each distinct suffix's deepest LCP interval containing an earlier suffix.

    Blocks are scanned independently. Each forwards one entry per interval that is open at a block
    boundary to a second pass, which rescans those entries grouped by first symbol.
    """

    def scan_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), block_size):
                yield from _scan_block(
                    pa.table(batch.slice(start, block_size))
                ).to_batches()

    sorted_entries = scratch.hold(entries).orderBy("rank")
    scanned = scratch.hold(
        sorted_entries.mapInArrow(scan_blocks, sorted_entries.schema)
    )
    rescanned = (
        scanned.filter("lcp >= 0")
        .groupBy("head")
        .applyInArrow(_scan_block, scanned.schema)
    )
    return (
        scanned.filter("lcp < 0")
        .unionByName(rescanned)
        .select("rank", "first", "length")
    )


def _scan_block(entries: pa.Table) -> pa.Table:
    """Update each entry's ``length`` if this block contains a longer earlier match.

    ``lcp`` is recomputed between the entries forwarded to the second pass, and is -1 for the rest.
    """
    entries = entries.sort_by("rank")
    positions = pa.Table.from_struct_array(entries["first"])
    ordinals = np.argsort(
        pc.sort_indices(
            positions, [(name, "ascending") for name in POSITION_KEY]
        ).to_numpy()
    )
    lcp_prev = entries["lcp"].to_numpy()
    lcp_next = np.append(lcp_prev[1:], np.iinfo(np.int32).max)
    left_lengths, open_left = _nearest_earlier_matches(ordinals, lcp_prev)
    right_lengths, open_right = (
        result[::-1]
        for result in _nearest_earlier_matches(ordinals[::-1], lcp_next[::-1])
    )

    rescan_indices = np.flatnonzero(open_left | open_right)
    lcp = np.full(len(entries), -1, np.int32)
    lcp[rescan_indices] = np.minimum.reduceat(
        lcp_prev, np.append(0, rescan_indices[:-1] + 1)
    )
    length = np.maximum.reduce(
        [entries["length"].to_numpy(), left_lengths, right_lengths]
    )
    unchanged = {name: entries[name] for name in ("rank", "head", "first")}
    return pa.table({**unchanged, "lcp": lcp, "length": length})


def _nearest_earlier_matches(
    ordinals: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's LCP with the nearest entry to its left that occurs earlier in the corpus.

    ``ordinals`` gives the corpus order. Also return a mask marking the earliest entry in each group
    that has the same nonzero LCP with the entry just before the block.
    """
    match_lengths = np.zeros(len(ordinals), np.int32)
    stack = []
    for index, (ordinal, prefix_len) in enumerate(
        zip(ordinals.tolist(), lcp.tolist(), strict=True)
    ):
        while stack and stack[-1][0] > ordinal:
            prefix_len = min(prefix_len, stack.pop()[1])
        if stack:
            match_lengths[index] = prefix_len
        stack.append((ordinal, prefix_len))

    boundary_lcp = np.minimum.accumulate(lcp)
    is_group_start = np.append(True, boundary_lcp[1:] != boundary_lcp[:-1])
    earliest = np.minimum.reduceat(ordinals, np.flatnonzero(is_group_start))[
        np.cumsum(is_group_start) - 1
    ]
    return match_lengths, (boundary_lcp > 0) & (ordinals == earliest)
