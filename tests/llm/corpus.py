"""Helpers for building small synthetic test corpora."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.llm.invention import random_word

EDGE_CASE_TEXTS = [None, "", " \t\r\n ", "\n", "one", "\0" * 300, "𝔘ñï çödé 語 " * 40]


def make_documents(
    spark: SparkSession, texts: list, ids: list | None = None
) -> DataFrame:
    """Build a documents DataFrame with three partitions. Ids default to a sequence from 0."""
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(3)


def with_extra_columns(df: DataFrame, names: str) -> DataFrame:
    return df.withColumns(dict.fromkeys(names.split(), F.lit("extra")))


def random_sentence(rng: Random, n_words: int) -> str:
    return " ".join(random_word(rng) for _ in range(n_words))


def collect_column_by_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id").column(1).to_pylist()
