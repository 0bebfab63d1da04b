"""Train the toxicity grammar's lexicon and weights on a bounded sample of labelled texts."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.llm.arrays import (
    Tokens,
    chunk_slices,
    group_by_text,
    make_text_udf,
    sanitize_text,
)
from paceline.llm.fitting import SparseMatrix, fit_logistic
from paceline.llm.toxicity import (
    ToxicityModel,
    find_top_window_matches,
    tokenize_texts,
    extract_stems,
)
from paceline.llm.toxicity_grammar import N_PATTERNS, STOP
from paceline.sources.scratch import Scratch

MAX_DOCUMENTS = 20_000
MAX_STEMS = 4_000

# Minimum log-likelihood ratio for a candidate stem's association with toxic texts,
# and the cap on how many words each text contributes to that stem's count.
_MIN_EVIDENCE = 6.0
_WORDS_PER_TEXT = 3

_SPARSE_ENTRY_TYPE = pa.struct({"column": pa.int32(), "value": pa.float32()})


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_stems: int = MAX_STEMS,
) -> ToxicityModel:
    """Fit the weights of abusive word stems, then the weights of clause patterns.

    ``labels`` maps ``doc_id`` to ``toxic`` (0 or 1). Other values and null IDs are ignored, and
    conflicting labels resolve to 1. Returns the default model if there are no usable labels.

    At most ``max_documents`` labelled IDs are sampled by hash. Stems are counted in Spark, and
    only the counts for the top ``max_stems`` candidates are collected to the driver.
    """
    sampled_labels = (
        labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_documents)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    with Scratch(docs.sparkSession) as scratch:
        # Deduplicate so that repeated texts count as a single training example.
        sample, sample_size = scratch.hold_counted(
            labelled_docs.select(
                sanitize_text("text").alias("text"), "toxic"
            ).distinct()
        )
        model = ToxicityModel()
        return (
            _fit_pattern_weights(_fit_stem_weights(model, sample, max_stems), sample)
            if sample_size
            else model
        )


def _fit_stem_weights(
    model: ToxicityModel, sample: DataFrame, max_stems: int
) -> ToxicityModel:
    """Fit stem weights with sparse logistic regression, dropping redundant candidates.

    Each feature is a stem's maximum count in any window of the text, matching the scoring scale.
    """
    stem_scores = _select_candidate_stems(sample, max_stems)
    stems = sorted({*stem_scores, *model.stems})

    def extract_features(texts: pa.Array) -> pa.Array:
        tokens, words = tokenize_texts(texts)
        parts = []
        for word_idx, word_stems in extract_stems(words):
            stem_ids = np.full(len(words), -1)
            stem_ids[word_idx] = pc.index_in(word_stems, pa.array(stems)).fill_null(-1)
            positions = np.flatnonzero(stem_ids[tokens.ids] >= 0)
            parts.append(
                np.stack(
                    [
                        positions,
                        stem_ids[tokens.ids[positions]],
                        tokens.owners[positions],
                    ]
                )
            )
        occurrences = np.hstack(parts)
        positions, columns, text_idx = occurrences[:, np.lexsort(occurrences)]
        top_matches = find_top_window_matches(
            text_idx * len(stems) + columns, positions, np.ones(len(positions))
        )
        return _group_entries_by_text(
            text_idx[top_matches],
            columns[top_matches],
            np.ones(len(top_matches)),
            len(texts),
        )

    priors = np.array([model.stems.get(stem, 0.0) for stem in stems])
    penalties = np.array(
        [0 if stem in model.stems else 3 / stem_scores[stem] for stem in stems]
    )
    bias, weights = fit_logistic(
        *_collect_training_data(sample, extract_features),
        model.bias,
        priors,
        0.02,
        penalties,
    )
    stem_weights = {
        stem: float(weight)
        for stem, weight in zip(stems, weights, strict=True)
        if weight
    }
    return replace(model, stems=stem_weights, bias=bias)


def _fit_pattern_weights(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    """Refit the weights of arcs that end a matched clause, with the grammar's weights as priors."""

    def extract_features(texts: pa.Array) -> pa.Array:
        clauses = model.clauses(texts)
        return _group_entries_by_text(
            clauses.owners, clauses.patterns, clauses.strengths, len(texts)
        )

    patterns = np.where(model.arcs.written & STOP, model.arcs.written % N_PATTERNS, 0)
    priors = np.zeros(N_PATTERNS)
    priors[patterns] = model.arcs.weights
    bias, pattern_weights = fit_logistic(
        *_collect_training_data(sample, extract_features), model.bias, priors, 1.0
    )
    weights = np.where(patterns, pattern_weights[patterns], model.arcs.weights)
    return replace(model, arcs=replace(model.arcs, weights=weights), bias=bias)


def _count_stems(tokens: Tokens, words: pa.Array) -> Iterator[tuple]:
    """For each stem length, yield the stems and the distinct word count per (stem, text) pair."""
    text_idx, word_ids = np.divmod(
        pc.unique(tokens.owners * len(words) + tokens.ids), len(words)
    )
    for word_idx, stems in extract_stems(words):
        stems = stems.dictionary_encode()
        stem_ids = np.full(len(words), -1)
        stem_ids[word_idx] = stems.indices
        pairs = stem_ids[word_ids] * tokens.n_texts + text_idx
        pairs, counts = np.unique(pairs[pairs >= 0], return_counts=True)
        yield stems.dictionary, *np.divmod(pairs, tokens.n_texts), counts


def _select_candidate_stems(sample: DataFrame, max_stems: int) -> dict[str, float]:
    """Return the stems most associated with toxic texts and their log-likelihood ratios."""

    def count_stem_hits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[part] for batch in batches for part in chunk_slices(batch["text"])
        ):
            for stems, stem_ids, text_idx, counts in _count_stems(
                *tokenize_texts(chunk["text"])
            ):
                hits = np.minimum(counts, _WORDS_PER_TEXT)
                toxic = chunk["toxic"].to_numpy()[text_idx]
                sums = {"hits": hits, "toxic_hits": hits * toxic, "toxic_texts": toxic}
                sums = {
                    name: np.bincount(stem_ids, values).astype(float)
                    for name, values in sums.items()
                }
                yield pa.record_batch({"stem": stems, **sums})

    def deviance(count: Column, expected_rate: float) -> Column:
        return F.coalesce(
            count * F.log(count / F.col("hits") / expected_rate), F.lit(0.0)
        )

    n_bytes = F.octet_length("text")
    base_rate = sample.agg(
        (F.sum(n_bytes * F.col("toxic")) + 1) / (F.sum(n_bytes) + 2)
    ).first()[0]
    hits = F.col("hits")
    toxic_hits = F.col("toxic_hits")
    log_likelihood_ratio = deviance(toxic_hits, base_rate) + deviance(
        hits - toxic_hits, 1 - base_rate
    )
    top_stems = (
        sample.mapInArrow(
            count_stem_hits,
            "stem string, hits double, toxic_hits double, toxic_texts double",
        )
        .groupBy("stem")
        .agg(
            *(F.sum(name).alias(name) for name in ("hits", "toxic_hits", "toxic_texts"))
        )
        .filter((F.col("toxic_texts") > 1) & (toxic_hits > hits * base_rate))
        .withColumn("evidence", log_likelihood_ratio)
        .filter(F.col("evidence") >= _MIN_EVIDENCE)
        .orderBy(F.desc("evidence"), F.desc("stem"))
        .take(max_stems)
    )
    # Drop stems always followed by the same character, as they overgeneralize to unseen words.
    redundant_prefixes = {(row.stem[:-1], row.toxic_hits) for row in top_stems}
    return {
        row.stem: row.evidence
        for row in top_stems
        if (row.stem, row.toxic_hits) not in redundant_prefixes
    }


def _group_entries_by_text(
    text_idx: np.ndarray, columns: np.ndarray, values: np.ndarray, n_texts: int
) -> pa.Array:
    """Group sparse entries by text, summing values that share a column."""
    coordinates, inverse = np.unique(
        np.stack([text_idx, columns], axis=1), axis=0, return_inverse=True
    )
    sums = np.bincount(inverse.ravel(), values).astype(np.float32)
    entries = pa.StructArray.from_arrays(
        [coordinates[:, 1].astype(np.int32), sums], type=_SPARSE_ENTRY_TYPE
    )
    return group_by_text(entries, coordinates[:, 0], n_texts)


def _collect_training_data(
    sample: DataFrame, extract_features: Callable[[pa.Array], pa.Array]
) -> tuple[SparseMatrix, np.ndarray]:
    """Collect features and labels in a fixed order so floating-point results are reproducible."""
    features = make_text_udf(extract_features, pa.list_(_SPARSE_ENTRY_TYPE))("text")
    table = sample.select(
        features, "toxic", F.xxhash64("text", "toxic").alias("place")
    ).toArrow()
    table = table.sort_by("place").drop_columns("place")
    feature_lists, labels = (column.combine_chunks() for column in table.columns)
    coo_arrays = (
        pc.list_parent_indices(feature_lists),
        *feature_lists.flatten().flatten(),
    )
    return SparseMatrix(*(array.to_numpy() for array in coo_arrays)), labels.to_numpy()
