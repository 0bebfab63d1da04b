"""Predefined queries that run each operator over a full table with production settings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.llm import mixing, pii_candidates, secret_scan
from paceline.llm.decontamination import contamination_report, find_leaks, with_passages
from paceline.llm.line_dedup import delete_repeated_lines
from paceline.llm.pii import redact_personal_data
from paceline.llm.pii_training import fit_pii, generate_synthetic_examples
from paceline.llm.repetition import check_repetition
from paceline.llm.secret_training import fit_secret_tagger, generate_synthetic_files
from paceline.llm.simhash import simhash_components
from paceline.llm.spans import format_spans
from paceline.llm.substring_dedup import remove_repeated_substrings
from paceline.llm.tables import read_corpus_table, read_documents
from paceline.llm.toxicity import THRESHOLD, ToxicityModel
from paceline.llm.toxicity_training import fit_toxicity
from paceline.llm.warc import archive_pages, payload_digest, read_warc
from paceline.operators.joins import lookup
from paceline.sources.scratch import Scratch, hold

# Weights assigned round-robin to sources sorted by name.
WEIGHT_CYCLE = (3, 1, 2)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes and report per-document counts and an output hash."""
    deduplicated = remove_repeated_substrings(read_documents(spark, data_dir))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix 1.5 times the corpus size."""
    sizes = mixing.compute_doc_sizes(read_documents(spark, data_dir))
    plan = mixing.plan_mix(sizes, mixing.round_robin_weights(sizes, WEIGHT_CYCLE))
    return mixing.with_copies(sizes, plan).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a benchmark item or a passage of one, allowing up to 20% edits."""
    docs = read_documents(spark, data_dir)
    items = with_passages(
        read_corpus_table(spark, data_dir, "benchmark"), per_item=True
    )
    return contamination_report(docs, find_leaks(docs, items))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    clusters = simhash_components(read_documents(spark, data_dir)).drop("text_hash")
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def line_run_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of lines across documents, keeping the first occurrence."""
    deduplicated = delete_repeated_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select("doc_id", "n_runs", "n_deleted_lines", "text")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans detected in each document."""
    findings = redact_personal_data(
        read_documents(spark, data_dir), fit_pii(generate_synthetic_examples(spark))
    )
    return _span_report(findings, "pii_spans", pii_candidates.KINDS, n_certain_kinds=4)


def is_held_out() -> Column:
    """Return a predicate for the 20% of IDs held out to evaluate the toxicity model."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train the toxicity model on the labels outside the holdout set."""
    return fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its insult and threat clause counts."""
    docs = read_documents(spark, data_dir)
    rating = train_toxicity_model(spark, docs, data_dir).rating("text")
    return docs.withColumn("rating", rating).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "rating.score",
        (F.col("rating.score") >= THRESHOLD).cast("int").alias("predicted"),
        "rating.n_insults",
        "rating.n_threats",
    )


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filter."""
    metrics = check_repetition(read_documents(spark, data_dir))
    metrics = metrics.select("doc_id", "repetition.*", "base_failed", "kept")
    leading_cols = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept"
    return metrics.select(*dict.fromkeys([*leading_cols.split(), *metrics.columns]))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC files, then read back each page's record type and payload metadata."""
    options = {"partition_bytes": 16 * 2**20}
    with Scratch(spark) as scratch:
        warc_dir = scratch.new_path()
        archive_pages(read_corpus_table(spark, data_dir, "pages"), warc_dir)

        def read_records(record_type: str, *columns: str) -> DataFrame:
            columns = "page_id long", "record_type", *columns
            type_filter = F.col("record_type") == record_type
            return read_warc(
                spark, warc_dir, *columns, where=type_filter, options=options
            )

        responses = hold(
            read_records("response", "record_id", "payload")
            .withColumn("payload_bytes", F.length("payload").cast("long"))
            .withColumn("payload_digest", payload_digest(F.col("payload")))
            .drop("payload")
        )
        revisits = hold(
            read_records("revisit", "refers_to").withColumnRenamed(
                "refers_to", "record_id"
            )
        )
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    resolved = lookup(revisits, originals, "record_id")
    pages = responses.unionByName(resolved, allowMissingColumns=True)
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the password, key and token spans detected in each document."""
    tagger = fit_secret_tagger(generate_synthetic_files())
    findings = secret_scan.redact_secrets(read_documents(spark, data_dir), tagger)
    return _span_report(findings, "secret_spans", secret_scan.KINDS, n_certain_kinds=3)


def _span_report(
    findings: DataFrame, spans_col: str, kinds: Sequence[str], n_certain_kinds: int
) -> DataFrame:
    """Report counts and a digest of each document's ``is_certain`` spans, and list all spans."""

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("certain", lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    return findings.withColumn(
        "certain", F.filter(spans_col, lambda span: span["is_certain"])
    ).select(
        "doc_id",
        *map(count_spans, kinds[:n_certain_kinds]),
        F.sha2(format_spans(F.col("certain"), kinds), 256).alias("base_sha256"),
        format_spans(F.col(spans_col), kinds).alias("spans"),
    )
