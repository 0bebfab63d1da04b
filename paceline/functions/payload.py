"""Strict parsing of API response bodies with Spark's built-in JSON parser.

``from_json`` is lenient: it ignores text after the first value, accepts a single object as an
array, and converts numbers through floating point. It also rejects very long numbers. These
expressions work around those limitations while still parsing each body only once.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType

from paceline.schemas import MEASURES, DECIMAL_TYPE, build_schema

# Formats accepted when casting raw values to their column types.
DECIMAL_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?"
JSON_NUMBER_PATTERN = rf"{DECIMAL_PATTERN}(?:[eE][+-]?[0-9]++)?"
INTEGER_PATTERN = r"-?[0-9]+"
TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(?:\.[0-9]{1,6})?(?:Z|[+-][0-9]{2}:[0-9]{2})"
)

# A string after its opening quote. Also matching unterminated strings keeps the search linear.
_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"?'

# Maps each loaded JSON key to its target column.
COLUMN_BY_KEY = {
    "id": "id",
    "start_date": "start_date",
    **{name: name for name in MEASURES},
    "type": "activity_type",
}
LOADED_KEYS = tuple(COLUMN_BY_KEY)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

VALUE_KINDS = ("string", "boolean", "integer", "number", "timestamp")
_KIND_BY_KEY = {
    "id": "integer",
    "start_date": "timestamp",
    **dict.fromkeys(MEASURES, "number"),
}

# The sentinel is random so that a response body cannot forge the envelope or a quoted number.
_NUMBER_SENTINEL = f"0{uuid4().hex[-15:]}"

# Captures the next unquoted number that is not a short integer, and the text before it. Each match
# starts where the last one ended and consumes whole strings, so numbers in strings never match.
_SHORT_INTEGER_PATTERN = r"(?:0|-?[1-9][0-9]{0,17}+)(?![0-9.eE])"
_NEXT_LOSSY_NUMBER_PATTERN = rf'\G((?:"{_STRING_TAIL_PATTERN}+|[^"0-9-]++|{_SHORT_INTEGER_PATTERN})*+)({JSON_NUMBER_PATTERN})(?=\s*+[,\]}}])'


def _parse_object_array(body: Column, element_type: DataType) -> Column:
    """Parse a body as exactly one JSON array of objects, returning null for anything else.

    Values are strings. Numbers the parser could alter are first quoted with a sentinel prefix.
    """
    quoted = F.regexp_replace(
        body, _NEXT_LOSSY_NUMBER_PATTERN, f'$1"{_NUMBER_SENTINEL}$2"'
    )
    # Wrap the body in an envelope, followed by a sentinel array. A body that is not exactly one
    # array either displaces the sentinel or causes a parse error.
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"{_NUMBER_SENTINEL}":['),
            quoted,
            F.lit(f',[{{"{_NUMBER_SENTINEL}":""}}]]}}'),
        ),
        build_schema(
            **{_NUMBER_SENTINEL: ArrayType(ArrayType(element_type))},
            corrupt=StringType(),
        ),
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(parsed: Column) -> Column:
        elements, sentinel = (
            F.get(parsed[_NUMBER_SENTINEL], index) for index in (0, 1)
        )
        is_valid = (
            parsed["corrupt"].isNull()
            & F.get(sentinel, 0)[_NUMBER_SENTINEL].isNotNull()
        )
        return F.when(is_valid & ~F.exists(elements, F.isnull), elements)

    # Bind the envelope to a lambda variable to avoid reparsing it on each field access.
    elements = F.get(F.transform(F.array(envelope), unwrap), 0)
    # Fast path: every feed ends with an empty page, so most bodies can skip parsing.
    return F.when(body == "[]", F.array()).otherwise(elements)


def _parse_records(body: Column, keys: Sequence[str]) -> Column:
    return _parse_object_array(
        body, build_schema(**dict.fromkeys([*keys, _NUMBER_SENTINEL], StringType()))
    )


def _unquote_numbers(text: Column) -> Column:
    """Remove sentinel quoting from a number, or from numbers nested in an object or array."""
    return (
        F.when(
            text.startswith(_NUMBER_SENTINEL),
            F.substr(text, F.lit(len(_NUMBER_SENTINEL) + 1)),
        )
        .when(
            text.contains(_NUMBER_SENTINEL),
            F.regexp_replace(text, f'"{_NUMBER_SENTINEL}([^"]*)"', "$1"),
        )
        .otherwise(text)
    )


def _prefix_strings(body: Column) -> Column:
    """Prefix every string and key with 's' to distinguish "12" from 12 when parsed as strings."""
    return F.regexp_replace(body, f'"({_STRING_TAIL_PATTERN})', '"s$1')


def parse_string_records(body: Column, keys: Sequence[str] = LOADED_KEYS) -> Column:
    """Parse a body into structs with one string field per key, or null if it is malformed.

    Numbers keep full precision. Nested objects and arrays are returned as compact JSON.
    """
    return F.transform(
        _parse_records(body, keys),
        lambda record: F.struct(
            *(_unquote_numbers(record[key]).alias(key) for key in keys)
        ),
    )


def parse_typed_records(body: Column, field_specs: Sequence[tuple[str, str]]) -> Column:
    """Parse a body into structs with one typed field per ``(key, kind)`` pair, named by index.

    Values that do not match their kind become null. A malformed body yields no records.
    """
    if unknown_kinds := {kind for _, kind in field_specs}.difference(VALUE_KINDS):
        raise ValueError(
            f"{min(unknown_kinds)!r} is not one of {', '.join(VALUE_KINDS)}."
        )

    def cast_value(prefixed: Column, kind: str) -> Column:
        string_value = F.when(prefixed.startswith("s"), F.substr(prefixed, F.lit(2)))
        if kind == "string":
            return string_value
        if kind == "boolean":
            return F.when(prefixed.isin("true", "false"), prefixed == "true")
        return _cast_to_kind(kind, F.coalesce(string_value, _unquote_numbers(prefixed)))

    def cast_record(record: Column) -> Column:
        values = (cast_value(record[f"s{key}"], kind) for key, kind in field_specs)
        return F.struct(
            *(value.alias(str(index)) for index, value in enumerate(values))
        )

    prefixed_keys = [f"s{key}" for key, _ in field_specs]
    return F.transform(
        _parse_records(_prefix_strings(body), prefixed_keys), cast_record
    )


def cast_loaded_value(key: str, text: Column) -> Column:
    """Cast a loaded key's raw value to its column type, returning null if it is invalid."""
    return _cast_to_kind(_KIND_BY_KEY[key], text) if key in _KIND_BY_KEY else text


def _cast_to_kind(kind: str, text: Column) -> Column:
    if kind == "integer":
        return F.when(_full_match(text, INTEGER_PATTERN), text.try_cast("long"))
    if kind == "timestamp":
        return F.when(_full_match(text, TIMESTAMP_PATTERN), text.try_cast("timestamp"))
    number = text.try_cast(DECIMAL_TYPE)
    # Treat tiny values as zero: the decimal cast would expand 1e-99999999 digit by digit.
    scientific_value = F.when(F.abs(text.try_cast("double")) < 1e-10, 0).otherwise(
        number
    )
    plain_value = F.when(_full_match(text, DECIMAL_PATTERN), number)
    return plain_value.when(_full_match(text, JSON_NUMBER_PATTERN), scientific_value)


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def record_shapes(body: Column) -> Column:
    """Return the top-level ``(key_name, value_kind)`` pairs for each record in a body.

    Duplicate keys use the last value. The result is null for a malformed body.
    """

    def describe_entry(entry: Column) -> Column:
        first_char = F.substring(entry["value"], 1, 1)
        kind = (
            F.when(first_char.isNull(), "null")
            .when(first_char == "s", "string")
            .when(first_char == "[", "array")
            .when(first_char == "{", "object")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        return F.struct(
            F.substr(entry["key"], F.lit(2)).alias("key_name"), kind.alias("value_kind")
        )

    def describe_record(record: Column) -> Column:
        keys = F.map_keys(record)
        entries = F.map_entries(record)
        deduplicated = F.filter(
            F.reverse(entries),
            lambda entry, index: F.array_position(F.reverse(keys), entry["key"])
            == index + 1,
        )
        has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
        return F.transform(
            F.when(has_duplicates, deduplicated).otherwise(entries), describe_entry
        )

    records = _parse_object_array(
        _prefix_strings(body), MapType(StringType(), StringType())
    )
    return F.transform(records, describe_record)
