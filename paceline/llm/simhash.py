"""Near-duplicate detection with SimHash and deletion-variant signatures.

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, some segment
differs in at most one bit. Each fingerprint is therefore indexed under 64 *variants*, each a segment
with one wildcard bit. Near-duplicates share a variant, so an equi-join finds them.
"""

from functools import partial
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paceline.llm.arrays import make_text_udf
from paceline.operators.components import connected_components
from paceline.operators.joins import lookup
from paceline.operators.skew import (
    find_hot_keys,
    get_shuffle_partitions,
    split_by_hot_keys,
)
from paceline.sources.scratch import Scratch, hold

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
DENSE_BUCKET_THRESHOLD = 32

_BITS = 64
_SEED = 42
_VARIANT_KEY = ["wildcard", "known_bits"]


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash as a signed long: the bitwise majority of the word shingles' XXH64 hashes.

    Tied bits are zero. Only ASCII letters are lowercased. A text with fewer than ``shingle_words``
    words is a single shingle, and a text with no words hashes to zero.
    """
    return make_text_udf(
        partial(_fingerprints, shingle_words=shingle_words), pa.int64()
    )(text)


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    majority_bits = np.zeros((len(texts), _BITS), bool)
    for index, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        words = text.lower().split()
        size = min(shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(islice(words, offset, None) for offset in range(size)))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), ">u8"
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(0, dtype=np.uint32)
        )
        majority_bits[index] = bit_counts > len(hashes) // 2
    return pa.array(np.packbits(majority_bits).view(">i8").astype(np.int64))


def simhash_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    dense_threshold: int = DENSE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and each connected
    component is labelled with its minimum id. Texts without words have fingerprint zero, which is
    matched like any other. Rows with a null id add no edges and have a null component. Sharing an
    id does not create an edge, so different texts with the same id may be in different components.

    ``dense_threshold`` only affects performance. Variant buckets up to this size are compared
    pairwise; larger buckets are searched by enumerating bit flips instead.
    """
    hash_cols = {
        "text_hash": F.xxhash64("text"),
        "fingerprint": fingerprint("text", shingle_words),
    }
    fingerprints = hold(
        docs.select("doc_id", *(col.alias(name) for name, col in hash_cols.items()))
    )
    with Scratch(docs.sparkSession) as scratch:
        # Deduplicate fingerprints so that any number of copies becomes a single node.
        nodes = scratch.hold(
            fingerprints.dropna()
            .groupBy("fingerprint")
            .agg(F.min("doc_id").alias("first_id"))
        )
        edges = _find_edges(
            nodes.select("fingerprint"), max_distance, dense_threshold, scratch
        )
        components = connected_components(edges, "fingerprint", "other")
        connected_nodes = scratch.hold(
            nodes.join(
                components.withColumnRenamed("node", "fingerprint"), "fingerprint"
            )
        )
        min_ids = connected_nodes.groupBy("component").agg(
            F.min("first_id").alias("least_id")
        )
        labelled = lookup(connected_nodes, min_ids, "component").select(
            "fingerprint", "least_id"
        )
        component_lookup = hold(
            nodes.join(labelled, "fingerprint", "left").select(
                "fingerprint", F.coalesce("least_id", "first_id").alias("component_id")
            )
        )
    component_id = F.when(F.col("doc_id").isNotNull(), F.col("component_id"))
    return lookup(fingerprints, component_lookup, "fingerprint").select(
        "doc_id", *hash_cols, component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the rows with the minimum id in each component, and all rows with a null id."""
    components = simhash_components(docs, shingle_words, max_distance)
    duplicates = hold(
        components.filter("doc_id > component_id").select("doc_id", "text_hash")
    )
    join_condition = [
        docs["doc_id"] == duplicates["doc_id"],
        F.xxhash64(docs["text"]) == duplicates["text_hash"],
    ]
    return docs.join(duplicates, join_condition, "left_anti")


def _find_edges(
    nodes: DataFrame, max_distance: int, dense_threshold: int, scratch: Scratch
) -> DataFrame:
    """Return enough verified ``(fingerprint, other)`` edges to connect all near-duplicate pairs."""
    n_segments = max_distance // 2 + 1
    bounds = [_BITS * segment // n_segments for segment in range(n_segments + 1)]
    masks = [
        2**high - 2**low - 2**bit
        for low, high in pairwise(bounds)
        for bit in range(low, high)
    ]
    variants = (
        nodes.repartition(get_shuffle_partitions(nodes), "fingerprint")
        .select("*", F.posexplode(_long_array_literal(masks)).alias("wildcard", "mask"))
        .selectExpr("fingerprint", "wildcard", "fingerprint & mask AS known_bits")
    )
    collisions = scratch.hold(_find_variant_collisions(variants, dense_threshold))

    sparse_left = collisions.filter("NOT is_crowded")
    sparse_right = sparse_left.selectExpr(*_VARIANT_KEY, "fingerprint AS other")
    diff_bits = F.col("fingerprint").bitwiseXOR(F.col("other"))
    # Identical segments match on every variant, so emit the pair only for the first one.
    is_first_match = (F.bit_get(diff_bits, "wildcard") == 1) | F.col("wildcard").isin(
        bounds
    )
    sparse_edges = sparse_left.join(sparse_right, _VARIANT_KEY).filter(
        (F.col("fingerprint") < F.col("other"))
        & is_first_match
        & (F.bit_count(diff_bits) <= max_distance)
    )
    dense_nodes = collisions.filter("is_crowded").select("fingerprint").distinct()
    dense_edges = _find_edges_by_midpoints(dense_nodes, max_distance)
    return sparse_edges.select("fingerprint", "other").unionByName(dense_edges)


def _find_variant_collisions(variants: DataFrame, dense_threshold: int) -> DataFrame:
    """Return the rows that share a variant key, flagging dense buckets with ``is_crowded``.

    Hot keys too large for one task are known to be dense, so their rows skip the shuffle.
    """
    hot_keys = find_hot_keys(variants, _VARIANT_KEY)
    hot_rows, cold_rows = (
        (variants.limit(0), variants)
        if hot_keys is None
        else split_by_hot_keys(variants, hot_keys)
    )
    return (
        cold_rows.withColumn(
            "size", F.count("*").over(Window.partitionBy(*_VARIANT_KEY))
        )
        .filter("size > 1")
        .withColumn("is_crowded", F.col("size") > dense_threshold)
        .drop("size")
        .unionByName(hot_rows.withColumn("is_crowded", F.lit(True)))
    )


def _find_edges_by_midpoints(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Connect near-duplicate fingerprints with constant work per node, regardless of density.

    Two fingerprints within ``max_distance`` have a midpoint in Hamming space. Both are also within
    ``max_distance`` of the smallest node within half that distance of the midpoint, so they only
    need an edge to that node.
    """

    def explode_hamming_ball(radius: int) -> DataFrame:
        flip_masks = [
            sum(2**bit for bit in bits)
            for count in range(radius + 1)
            for bits in combinations(range(_BITS), count)
        ]
        exploded = nodes.withColumn("flip", F.explode(_long_array_literal(flip_masks)))
        return exploded.selectExpr("fingerprint", "fingerprint ^ flip AS point")

    half_distance = max_distance // 2
    min_nodes = (
        explode_hamming_ball(half_distance)
        .groupBy("point")
        .agg(F.min("fingerprint").alias("other"))
    )
    edges = explode_hamming_ball(max_distance - half_distance).join(min_nodes, "point")
    return edges.filter("fingerprint != other").select("fingerprint", "other")


def _long_array_literal(unsigned: list[int]) -> Column:
    signed = np.array(unsigned, np.uint64).view(np.int64)
    return F.expr(f"array({', '.join(f'{value}L' for value in signed)})")
