"""Readers for input tables, each a ``<name>.parquet`` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from paceline.operators.sizes import estimate_input_bytes
from paceline.schemas import TABLE_SCHEMAS

_BYTES_PER_CORE = 16 * 2**20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw pages with enough partitions to decode them on every core.

    JSON compresses so well that a table with fewer row groups than cores can still be slow to
    decode. Only such small tables are repartitioned; larger ones are decoded without a shuffle.
    """
    pages = read_table(spark, data_dir, "raw_pages")
    cores = spark.sparkContext.defaultParallelism
    return (
        pages.repartition(cores)
        if estimate_input_bytes(pages) < cores * _BYTES_PER_CORE
        else pages
    )
