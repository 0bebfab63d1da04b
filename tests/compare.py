"""Helpers for comparing Spark results with DuckDB results or hand-written expected rows."""

import math
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from paceline.schemas import TABLE_SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def _normalize_table(table: pa.Table) -> pa.Table:
    """Cast timestamps to UTC and sort by all columns, with floating-point columns last."""
    timestamp_type = pa.timestamp("us", "UTC")
    schema = pa.schema(
        (
            field.name,
            timestamp_type if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    )
    sort_fields = sorted(schema, key=lambda field: pa.types.is_floating(field.type))
    return table.cast(schema).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same schema and rows as the DuckDB query, ignoring row order."""
    actual = _normalize_table(df.toArrow())
    expected = _normalize_table(connect_duckdb(data_dir).sql(sql).to_arrow_table())
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows}"
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        pairs = zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
        for index, (left, right) in enumerate(pairs):
            assert _is_close(left, right), [
                t.slice(index, 1).to_pylist() for t in (actual, expected)
            ]


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, with timezone-aware timestamps."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that ``df`` contains exactly the expected rows, ignoring order.

    Floats are rounded to nine decimal places before comparison.
    """

    def to_multiset(rows: list[tuple]) -> Counter:
        return Counter(
            tuple(round(v, 9) if isinstance(v, float) else v for v in row)
            for row in rows
        )

    assert to_multiset(collect_rows(df)) == to_multiset(expected)
