"""Explicit schemas for the input tables. The library never uses schema inference."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


DECIMAL_TYPE = DecimalType(38, 9)

# Units, in order: metres, seconds including pauses, seconds excluding pauses, and metres.
MEASURES = ("distance", "elapsed_time", "moving_time", "total_elevation_gain")

VALUE_TYPES = {
    "start_date": TimestampType(),
    **dict.fromkeys(MEASURES, DECIMAL_TYPE),
    "activity_type": StringType(),
}
VALUE_COLUMNS = tuple(VALUE_TYPES)

ACTIVITIES_SCHEMA = build_schema(id=LongType(), athlete_id=LongType(), **VALUE_TYPES)
ACTIVITY_COLUMNS = tuple(ACTIVITIES_SCHEMA.names)

# Columns updated by a merge: all except the id.
MERGED_COLUMNS = ("athlete_id", *VALUE_COLUMNS)

UPSTREAM_CHANGES_SCHEMA = build_schema(
    change_id=LongType(),
    id=LongType(),
    athlete_id=LongType(),
    changed_at=TimestampType(),
    is_deleted=BooleanType(),
    **VALUE_TYPES,
)

SYNC_REQUESTS_SCHEMA = build_schema(
    sync_id=LongType(),
    athlete_id=LongType(),
    requested_at=TimestampType(),
    start_date=StringType(),
    end_date=StringType(),
)

RAW_PAGES_SCHEMA = build_schema(
    sync_id=LongType(),
    athlete_id=LongType(),
    fetched_at=TimestampType(),
    page=IntegerType(),
    http_status=IntegerType(),
    body=StringType(),
)

STAGED_ACTIVITIES_SCHEMA = build_schema(
    athlete_id=LongType(), created_at=TimestampType(), id=LongType(), **VALUE_TYPES
)

ATHLETE_SETTINGS_SCHEMA = build_schema(
    athlete_id=LongType(), time_zone=StringType(), week_start=StringType()
)

ANNUAL_GOALS_SCHEMA = build_schema(
    goal_id=LongType(),
    athlete_id=LongType(),
    goal_year=IntegerType(),
    activity_type=StringType(),
    goal_km=DecimalType(12, 3),
    set_at=TimestampType(),
)

ACCESS_TOKENS_SCHEMA = build_schema(athlete_id=LongType(), access_token=StringType())

TABLE_SCHEMAS = {
    "activities": ACTIVITIES_SCHEMA,
    "upstream_changes": UPSTREAM_CHANGES_SCHEMA,
    "sync_requests": SYNC_REQUESTS_SCHEMA,
    "raw_pages": RAW_PAGES_SCHEMA,
    "staged_activities": STAGED_ACTIVITIES_SCHEMA,
    "athlete_settings": ATHLETE_SETTINGS_SCHEMA,
    "annual_goals": ANNUAL_GOALS_SCHEMA,
}
