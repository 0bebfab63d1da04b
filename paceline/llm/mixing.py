"""Mix data sources to target weights using capped water-filling and seeded resampling.

``compute_doc_sizes`` scans the text once, ``plan_mix`` builds a per-source sampling plan, and
``with_copies`` or ``apply_mix_plan`` applies it to rows in their existing partitions. Null sources
are supported, and there is no limit on the number of sources.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paceline.operators.joins import lookup
from paceline.operators.ordered import OrderedGroups
from paceline.sources.scratch import hold

MAX_EPOCHS = 2.0
TARGET_SIZE_RATIO = 1.5

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Each source's hash range is split into 2^12 slices, so only the cutoff slice needs sorting.
_SLICE_BITS = 12


def _source_join_key(source_col: str) -> Column:
    """Build a null-safe join key that keeps the null source distinct from all others."""
    return F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))


def compute_doc_sizes(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_id``, ``source`` and ``size`` in words (0 for null text)."""
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)
    ).cast("long")
    return hold(docs.select("doc_id", "source", word_count.alias("size")))


def round_robin_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign weights round-robin to sources sorted by code point, nulls last."""
    sources = docs.select("source").distinct()
    sources = sources.withColumns({"all": F.lit(0), "is_null": F.isnull("source")})
    ordered_sources = OrderedGroups.of(sources, ["all"], ["is_null", "source"])
    cycle_index = F.coalesce("place", F.lit(0)) % len(weight_cycle)
    weight = F.array(*(F.lit(float(weight)) for weight in weight_cycle))[
        cycle_index.cast("int")
    ]
    indexed_sources = ordered_sources.with_earlier("place", "sum", F.lit(1)).rows
    return indexed_sources.select("source", weight.alias("weight"))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    volume: float = TARGET_SIZE_RATIO,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Build a sampling plan that allocates ``volume`` times the total word count across sources.

    ``sizes`` comes from ``compute_doc_sizes``, and ``weights`` has a ``weight`` per ``source``.
    Multiple weights for a source are summed, and a source with no positive weight is not sampled.
    Each ``target`` is capped at ``max_epochs`` times ``source_size``, even if the total then falls
    short of the requested volume.

    Each source is repeated ``whole_epochs`` times. To fill the remainder, its documents are ordered
    by a seeded hash of their IDs, and those up to ``last_draw`` get one extra copy. This meets the
    target to within half a document. Rows with duplicate or null IDs share a hash, so they are
    sampled together.
    """
    sizes = sizes.withColumn("key", _source_join_key("source"))
    weights = weights.filter("weight > 0").groupBy(
        _source_join_key("source").alias("key")
    )
    sources = hold(
        sizes.groupBy("key", "source")
        .agg(F.sum("size").alias("source_size"))
        .join(
            weights.agg(F.sum("weight").cast("double").alias("weight")), "key", "left"
        )
        .fillna(0.0, "weight")
    )
    epochs = F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0)))
    targets = (
        sources.withColumn("target", _water_fill_targets(sources, volume, max_epochs))
        .withColumn("whole_epochs", epochs)
        .withColumn("rest", F.expr("target - whole_epochs * source_size"))
    )
    hashed_docs = sizes.select("key", "size", _sampling_hash(F.lit(seed)).alias("draw"))
    cutoffs = _sampling_cutoffs(
        hashed_docs, targets.filter("rest > 0").select("key", "rest")
    )
    plan = targets.join(cutoffs, "key", "left").withColumn("seed", F.lit(seed))
    return hold(plan.drop("key", "rest"))


def _sampling_hash(seed: Column, id_col: str = "doc_id") -> Column:
    return F.xxhash64(seed.cast("long"), id_col)


def _water_fill_targets(sources: DataFrame, volume: float, max_epochs: float) -> Column:
    """Compute targets by clamping sources and redistributing the excess until none exceeds its cap.

    Each iteration runs one aggregation and clamps every source that is over its cap.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level, n_clamped = 0.0, -1
    while True:
        is_clamped = weight * level > cap
        totals = sources.agg(
            F.count_if(is_clamped).alias("n_clamped"),
            F.sum("source_size").alias("words"),
            F.sum(F.when(is_clamped, cap).otherwise(0.0)).alias("clamped_words"),
            F.sum(F.when(~is_clamped, weight)).alias("free_weight"),
        ).first()
        if totals.n_clamped == n_clamped or not totals.free_weight:
            return F.least(weight * level, cap)
        n_clamped = totals.n_clamped
        level = max(
            level, (volume * totals.words - totals.clamped_words) / totals.free_weight
        )


def _sampling_cutoffs(hashed_docs: DataFrame, remainders: DataFrame) -> DataFrame:
    """Find each source's hash cutoff, where the cumulative size is closest to its ``rest``."""

    def preceding_word_count(order_col: str) -> Column:
        return F.sum("size").over(Window.partitionBy("key").orderBy(order_col)) - F.col(
            "size"
        )

    hashed_docs = hashed_docs.withColumn(
        "slice", F.shiftright("draw", 64 - _SLICE_BITS)
    )
    slices = hashed_docs.groupBy("key", "slice").agg(
        F.sum("size").alias("size"), F.max("draw").alias("last_draw")
    )
    prev_hash = F.lag("last_draw").over(Window.partitionBy("key").orderBy("slice"))
    cutoff_slices = hold(
        slices.join(remainders, "key")
        .withColumns(
            {
                "rest": F.col("rest") - preceding_word_count("slice"),
                "previous": prev_hash,
            }
        )
        .filter("rest > 0 AND rest <= size")
        .select("key", "slice", "rest", "previous")
    )
    within_budget = preceding_word_count("draw") + F.col("size") / 2 <= F.col("rest")
    return (
        hashed_docs.join(cutoff_slices, ["key", "slice"])
        .groupBy("key", "rest", "previous", "draw")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "last_draw",
            F.when(within_budget, F.col("draw")).otherwise(F.col("previous")),
        )
        .groupBy("key")
        .agg(F.max("last_draw").alias("last_draw"))
    )


def with_copies(df: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the ``source_size`` and ``target`` of each row's source, and the row's ``copies``."""
    plan_cols = ["source_size", "target"]
    packed = df.drop(*plan_cols, "copies").select(
        F.struct("*").alias("row"), _source_join_key("source").alias("key")
    )
    has_extra_copy = _sampling_hash(F.col("seed"), "row.doc_id") <= F.col("last_draw")
    copies = F.coalesce("whole_epochs", F.lit(0)) + F.when(has_extra_copy, 1).otherwise(
        0
    )
    joined = lookup(packed, plan.withColumn("key", _source_join_key("source")), "key")
    return joined.select("row.*", *plan_cols, copies.alias("copies"))


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one row per planned copy of each document, with a zero-based ``epoch``."""
    packed = docs.drop("epoch").select(F.struct("*").alias("doc"), "doc_id", "source")
    sampled = with_copies(packed, plan).filter("copies > 0")
    return sampled.select(
        "doc.*", F.explode(F.expr("sequence(0, copies - 1)")).alias("epoch")
    )
