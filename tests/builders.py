"""Builders for synthetic test data."""

import json
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType, TimestampType

from paceline.jobs.table import create_table
from paceline.schemas import ACTIVITIES_SCHEMA
from paceline.sources.warehouse import Warehouse


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


NOON = parse_utc("2025-07-01 12:00")


def make_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from rows and a Spark schema.

    Missing columns are null. Timestamps may be given as strings, and decimals as any number.
    """

    def coerce_value(value, data_type):
        if isinstance(data_type, TimestampType) and isinstance(value, str):
            return parse_utc(value)
        if isinstance(data_type, DecimalType) and value is not None:
            return Decimal(str(value))
        return value

    typed_rows = [
        {f.name: coerce_value(row.get(f.name), f.dataType) for f in schema}
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: list[dict | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    dict_rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(schema, dict_rows), schema)


def activity(id, start_date="2025-06-01 12:00", distance=1000, **other) -> dict:
    row = {"id": id, "athlete_id": 1, "start_date": start_date, "distance": distance}
    return {**row, "activity_type": "Run", **other}


def change(change_id, id, changed_at, **other) -> dict:
    row = {"change_id": change_id, "changed_at": changed_at, "is_deleted": False}
    return row | activity(id, **other)


def request(sync_id, start_date=None, end_date=None, **other) -> dict:
    """Build a sync request made ``sync_id`` minutes after noon."""
    row = {
        "sync_id": sync_id,
        "athlete_id": 1,
        "requested_at": NOON + timedelta(minutes=sync_id),
    }
    return {**row, "start_date": start_date, "end_date": end_date, **other}


def record(id, distance=1000, start_date="2025-06-01T12:00:00Z", **other) -> dict:
    return {
        "id": id,
        "distance": distance,
        "start_date": start_date,
        "type": "Run",
        **other,
    }


def page(sync_id, page_number, body, **other) -> dict:
    """Build a page fetched ``page_number`` seconds after its request.

    A list ``body`` is serialized as JSON.
    """
    return {
        "sync_id": sync_id,
        "athlete_id": 1,
        "fetched_at": NOON + timedelta(minutes=sync_id, seconds=page_number),
        "page": page_number,
        "http_status": 200,
        "body": json.dumps(body) if isinstance(body, list) else body,
        **other,
    }


def feed(sync_id, *records, **other) -> list[dict]:
    """Build a complete feed: one page of records, then the empty page that ends pagination."""
    return [page(sync_id, 1, list(records), **other), page(sync_id, 2, [], **other)]


def seed_activities(warehouse: Warehouse, rows: list[dict]) -> None:
    """Create the warehouse's activities table from the given rows."""
    create_table(warehouse, make_df(warehouse.spark, ACTIVITIES_SCHEMA, rows))
