"""Landing folder I/O: JSON page archives and file sources for streaming."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from paceline.schemas import RAW_PAGES_SCHEMA
from paceline.sources.scratch import Scratch

CORRUPT_RECORD_COLUMN = "unreadable_line"

# Target rows per file when splitting a replayed batch, capped at one file per core.
_REPLAY_FILE_ROWS = 10_000

# Spark's default JSON timestamp format only has millisecond precision.
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "timeZone": "UTC",
}


def write_archive(pages: DataFrame, folder: str) -> None:
    """Append pages unchanged to a JSON Lines archive, one page per line."""
    pages.write.mode("append").options(**_JSON_OPTIONS).json(folder)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read archived pages, keeping the raw text of corrupt records in ``unreadable_line``."""
    schema = StructType(
        [*RAW_PAGES_SCHEMA, StructField(CORRUPT_RECORD_COLUMN, StringType())]
    )
    reader = spark.read.schema(schema).options(**_JSON_OPTIONS)
    return reader.json(
        folder,
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
        recursiveFileLookup=True,
    )


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the Parquet or JSON files in a landing folder as a stream."""
    reader = (
        spark.readStream.schema(schema).format(file_format).options(**_JSON_OPTIONS)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder)


def replay_as_stream(
    spark: SparkSession, path: str, schema: StructType, batches: int
) -> DataFrame:
    """Replay a stored Parquet table as a stream of approximately ``batches`` micro-batches.

    Each batch consists of whole files. If the table has too few files, it is first copied into
    smaller ones, preserving its rows and their order.
    """
    df = spark.read.schema(schema).parquet(path)
    row_count, file_count = df.agg(
        F.count("*"), F.count_distinct("_metadata.file_path")
    ).first()
    files_per_batch = ceil(file_count / batches)
    if file_count < batches:
        batch_rows = max(ceil(row_count / batches), 1)
        cores = spark.sparkContext.defaultParallelism
        files_per_batch = min(ceil(batch_rows / _REPLAY_FILE_ROWS), cores)
        path = Scratch(spark).new_path()
        df.write.option(
            "maxRecordsPerFile", ceil(batch_rows / files_per_batch)
        ).parquet(path)
    return read_file_stream(spark, path, schema, files_per_batch)
