"""From raw documents to a training mix: filter, deduplicate, decontaminate and reweigh.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage reads the full output of the previous stage, materialized as Parquet.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.llm import mixing
from paceline.llm.decontamination import drop_contaminated, find_leaks, with_passages
from paceline.llm.line_dedup import delete_repeated_lines
from paceline.llm.queries import WEIGHT_CYCLE, train_toxicity_model
from paceline.llm.simhash import drop_near_duplicates
from paceline.llm.tables import read_corpus_table, read_documents
from paceline.llm.toxicity import drop_toxic
from paceline.session import build_session
from paceline.sources.scratch import Scratch, hold


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train the toxicity model on the labels and drop documents scoring 0.5 or higher.

    Documents with empty text are kept.
    """
    return drop_toxic(docs, train_toxicity_model(spark, docs, sf_dir))


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and drop documents left blank.

    ``n_chars`` is recomputed for modified text. Documents that were already null or blank are kept.
    """
    metadata = F.struct(docs.drop("text")["*"]).alias("doc")
    deduplicated = delete_repeated_lines(docs.select("doc_id", "text", metadata))
    is_unchanged = F.col("n_runs") == 0
    updated_columns = {
        "text": F.col("text"),
        "n_chars": F.when(is_unchanged, F.col("doc.n_chars")).otherwise(
            F.length("text")
        ),
    }
    return deduplicated.filter(is_unchanged | F.col("text").rlike(r"\S")).select(
        *(
            updated_columns.get(name, F.col("doc")[name]).alias(name)
            for name in docs.columns
        )
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of SimHash near-duplicates.

    Documents with no words form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact or near match of a benchmark item. Empty texts are kept.

    Passages of each item are matched too, because line deduplication has already removed the inner
    lines of items quoted by multiple documents.
    """
    benchmark_items = with_passages(read_corpus_table(spark, sf_dir, "benchmark"))
    return drop_contaminated(docs, find_leaks(docs, benchmark_items))


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights; ``epoch`` numbers the copies.

    A null source is treated as a source of its own.
    """
    sizes = mixing.compute_doc_sizes(docs)
    return mixing.apply_mix_plan(
        docs, mixing.plan_mix(sizes, mixing.round_robin_weights(sizes, WEIGHT_CYCLE))
    )


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("simhash_near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("source_mix", mixed_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the training mix.

    Every stage passes extra columns through, treats identical rows the same way, and returns empty
    output for empty input. Rows with a null id are never treated as duplicates.
    """
    docs = read_documents(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.hold(stage(spark, docs, sf_dir))
        return hold(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="a folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the mix")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
