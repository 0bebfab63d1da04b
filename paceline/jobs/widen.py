"""Add table columns from fields that are present in the raw pages but dropped by the sync."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.functions.payload import parse_typed_records
from paceline.ingest.pages import RECORD_ORDER
from paceline.jobs.table import TABLE
from paceline.operators.joins import lookup
from paceline.operators.merge import get_latest_records
from paceline.schemas import ACTIVITY_COLUMNS
from paceline.sources.paging import HTTP_OK
from paceline.sources.scratch import Scratch
from paceline.sources.warehouse import Warehouse


class NewColumn(NamedTuple):
    """A column to add: its name, source record key and kind (one of ``payload.VALUE_KINDS``)."""

    name: str
    key: str
    kind: str


def add_columns(
    warehouse: Warehouse, pages: DataFrame, columns: Sequence[NewColumn]
) -> DataFrame:
    """Backfill the columns from the latest raw record per id and return the written table.

    Type mismatches and ids without a record yield null. No rows are inserted. Previously added
    columns are recomputed. Later merges preserve the values and leave the columns null in new rows.
    """
    names = [column.name for column in columns]
    if len({name.lower() for name in names}.difference(ACTIVITY_COLUMNS)) < max(
        len(names), 1
    ):
        raise ValueError(
            "Give at least one column, each with a name that is not yet in use."
        )
    fields = [("id", "integer"), *((column.key, column.kind) for column in columns)]
    values = (
        F.col("record")[str(index)].alias(name) for index, name in enumerate(names, 1)
    )
    records = (
        pages.filter(F.col("http_status") == HTTP_OK)
        .withColumn("records", parse_typed_records(F.col("body"), fields))
        .selectExpr("*", "posexplode_outer(records) AS (position, record)")
        .select(
            *RECORD_ORDER,
            F.col("record")["0"].alias("id"),
            F.struct(*values).alias("values")
        )
        .filter("id IS NOT NULL")
    )
    with warehouse.update() as draft, Scratch(warehouse.spark) as scratch:
        latest = scratch.hold(
            get_latest_records(records, ["id"], RECORD_ORDER).select("id", "values.*")
        )
        table = draft.read(TABLE)
        widened = lookup(table.drop(*names), latest, "id")
        return draft.replace(
            TABLE, widened.select(*dict.fromkeys([*table.columns, *names]))
        )
