"""Upsert batches of rows into a table by ``id``.

A source row overwrites every target row with the same id, including with null values, or is
inserted if there is no match. Null ids never match, and no rows are deleted. A batch with
duplicates of an existing id is ambiguous, so the entire batch is rejected; duplicates of a new id
are all inserted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.operators.joins import SizeAwareJoiner, lookup
from paceline.sources.scratch import Scratch


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_cols``. Tasks shuffle at most one row per key."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_cols))
    return df.groupBy(*keys).agg(latest.alias("_last")).select(*keys, "_last.*")


def find_existing_ids(target: DataFrame, candidate_ids: DataFrame) -> DataFrame:
    """Return the ``candidate_ids`` that exist in the target. The candidates must be unique."""
    target_joiner = SizeAwareJoiner(target.select("id"), "id")
    return target_joiner.lookup(candidate_ids.select("id"), "left_semi").distinct()


def find_ambiguous_ids(target: DataFrame, source: DataFrame) -> DataFrame:
    """Return the ids that exist in the target and are duplicated in the source."""
    counts = SizeAwareJoiner(source, "id").per_key(lambda df: df.groupBy("id").count())
    return find_existing_ids(target, counts.filter("count > 1"))


def summarize_stored_values(target: DataFrame, values: Sequence[str]) -> DataFrame:
    """Return each non-null id's row count (``stored_rows``) and ``least``/``greatest`` values.

    The minimum and maximum are enough to check whether all rows for an id equal a given row.
    """
    value_struct = F.struct(*values)
    return (
        target.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.count("*").alias("stored_rows"),
            F.min(value_struct).alias("least"),
            F.max(value_struct).alias("greatest"),
        )
    )


def differs_from_stored(values: Sequence[str]) -> Column:
    """Build a null-safe predicate for whether a row differs from any stored row with its id.

    The row must already be joined to the output of ``summarize_stored_values``.
    """
    value_struct = F.struct(*values)
    return (value_struct != F.col("least")) | (value_struct != F.col("greatest"))


def upsert(target: DataFrame, source: DataFrame) -> DataFrame:
    """Return the merged target with an ``action`` column: kept, updated or inserted.

    Updates use one left join and inserts use one anti-join on ``id``. The source must have no
    ambiguous ids (see ``find_ambiguous_ids``). Columns missing from the source keep their target
    values and are null in inserted rows.
    """
    values = [
        name for name in target.columns if name in source.columns and name != "id"
    ]
    updates = SizeAwareJoiner(source.filter("id IS NOT NULL"), "id").per_key(
        lambda df: df.groupBy("id").agg(F.any_value(F.struct(*values)).alias("_new"))
    )
    new_row = F.col("_new")
    is_updated = F.isnotnull("_new")
    changes = {
        name: F.when(is_updated, new_row[name]).otherwise(F.col(name))
        for name in values
    }
    changes["action"] = F.when(is_updated, "updated").otherwise("kept")
    target_joiner = SizeAwareJoiner(target, "id")
    updated_target = target_joiner.lookup(updates).withColumns(changes).drop("_new")
    candidates = source.select("id", *values, F.lit("inserted").alias("action"))
    # Duplicates do not affect an anti-join, so deduplicate only where they would cause skew.
    existing_ids = target_joiner.thinned(lambda df: df.dropDuplicates(["id"])).select(
        "id"
    )
    inserts = SizeAwareJoiner(candidates, "id").lookup(existing_ids, "left_anti")
    return updated_target.unionByName(inserts, allowMissingColumns=True)


def find_merge_conflicts(
    target: DataFrame, batches: DataFrame, order_cols: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Return the batches that a sequential merge would reject, with their conflicting ids.

    ``order_cols`` identify a batch and define the merge order. Whether a batch is rejected depends
    on earlier rejections, because only accepted batches write their ids. Instead of merging
    sequentially, each iteration checks all batches against the previous iteration's rejections.
    Iterations alternately overestimate and underestimate the rejections, so two equal consecutive
    counts indicate convergence. This takes as many iterations as the longest dependency chain
    between batches, usually two or three, and each reads only ids duplicated within some batch.
    """
    keys = batches.filter(F.col("id").isNotNull()).select(*order_cols, "id")
    key_joiner = SizeAwareJoiner(keys, "id")
    duplicate_ids = key_joiner.per_key(
        lambda df: df.groupBy(*order_cols, "id")
        .count()
        .filter("count > 1")
        .select("id")
        .distinct()
    )
    candidate_ids, candidate_count = scratch.hold_counted(duplicate_ids)
    if not candidate_count:
        return keys.limit(0)

    existing_ids = find_existing_ids(target, candidate_ids).withColumn(
        "stored", F.lit(True)
    )
    occurrences = scratch.hold(
        key_joiner.lookup(
            scratch.hold(candidate_ids.join(existing_ids, "id", "left")), "inner"
        )
        .groupBy(*order_cols, "id", "stored")
        .agg((F.count("*") > 1).alias("repeated"))
    )
    batch_order = F.struct(*order_cols)
    accepted, previous_count = occurrences, 0
    while True:
        first_batches = accepted.groupBy("id").agg(
            F.min(batch_order).alias("first_turn")
        )
        conflicts, count = scratch.hold_counted(
            lookup(occurrences.filter("repeated"), first_batches, "id")
            .filter(F.col("stored") | (F.col("first_turn") < batch_order))
            .select(*order_cols, "id")
        )
        if count == previous_count:
            return conflicts
        rejected = conflicts.select(*order_cols).distinct()
        accepted = lookup(occurrences, rejected, order_cols, "left_anti")
        previous_count = count


def collapse_batches(
    df: DataFrame, order_cols: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Combine accepted batches into one batch whose merge equals merging them sequentially.

    The first batch containing an id determines its row count, and the last determines its values.
    Each row includes ``first_turn``, the ``order_cols`` of the batch that introduced it.
    """
    batch_order = F.struct(*order_cols)
    history = SizeAwareJoiner(df.filter(F.col("id").isNotNull()), "id").per_key(
        lambda versions: versions.groupBy("id").agg(
            F.min(batch_order).alias("_first"),
            F.max(batch_order).alias("_last"),
            F.max_by(F.struct(*values), batch_order).alias("_new"),
        )
    )
    final_values = F.when(F.col("_last") > batch_order, F.col("_new")).otherwise(
        F.struct(*values)
    )
    return (
        SizeAwareJoiner(df, "id")
        .lookup(history)
        .filter(F.col("id").isNull() | (batch_order == F.col("_first")))
        .select("id", final_values.alias("_final"), batch_order.alias("first_turn"))
        .select("id", "_final.*", "first_turn")
    )
