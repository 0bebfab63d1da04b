"""Spark data source named ``warc`` for WARC archives on any PyArrow-supported file system.

The reader parses each record's headers first and evaluates pushed-down predicates on them. Blocks
are read and decoded only for matching records, and only if the schema requires them. Any extra
schema column maps to the header of that name, with underscores replaced by hyphens. Read through
``warc.read_warc``, which prevents Spark from applying one scan's predicates to another.

The writer expects ``headers`` (a map) and ``block`` columns. Files become visible on job commit.

| Option | Default | Meaning |
| --- | --- | --- |
| ``partition_bytes`` | 128 MiB | Reading: whole files are packed into partitions of about this size |
| ``file_bytes`` | 128 MiB | Writing: roll over to a new file at this size |
| ``gzip_level`` | 3 | Writing: 1 to 9 compresses each record, and 0 disables compression |
"""

import io
import operator
import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from urllib.parse import quote, urlparse
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paceline.llm.warc_format import (
    Record,
    WarcError,
    compress_gzip_member,
    read_records,
    serialize_record,
)

COLUMNS = {
    "file": "string",
    "offset": "long",
    "record_type": "string",
    "record_id": "string",
    "date": "string",
    "target_uri": "string",
    "refers_to": "string",
    "payload_digest": "string",
    "content_type": "string",
    "content_length": "long",
    "headers": "map<string, string>",
    "http_status": "int",
    "http_headers": "map<string, string>",
    "payload": "binary",
}

_HEADER_NAMES = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
_BLOCK_GETTERS = {
    "block": lambda record: record.block,
    "http_status": lambda record: record.http[0],
    "http_headers": lambda record: record.http[1],
    "payload": lambda record: record.http[2],
}
_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}

_DEFAULT_BYTES = 128 * 2**20
_BATCH_BYTES = 4 * 2**20
_BUFFER_BYTES = 2**18


class WarcSource(ds.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{name} {data_type}" for name, data_type in COLUMNS.items())

    def reader(self, schema: StructType) -> "WarcReader":
        partition_bytes = int(self.options.get("partition_bytes", _DEFAULT_BYTES))
        return WarcReader(
            self.options["path"], to_arrow_schema(schema), partition_bytes
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("Archives are never overwritten; use the mode 'append'.")
        file_bytes = int(self.options.get("file_bytes", _DEFAULT_BYTES))
        return WarcWriter(
            self.options["path"], file_bytes, int(self.options.get("gzip_level", 3))
        )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    is_uri = bool(urlparse(path).scheme)
    return fs.FileSystem.from_uri(
        quote(path, ":/@?=&") if is_uri else os.path.abspath(path)
    )


@dataclass
class WarcReader(ds.DataSourceReader):
    path: str
    schema: pa.Schema
    partition_bytes: int = _DEFAULT_BYTES
    filters: tuple[ds.Filter, ...] = ()

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        self.filters = tuple(filter(_is_header_filter, filters))
        return [condition for condition in filters if not _is_header_filter(condition)]

    def partitions(self) -> list[ds.InputPartition]:
        """Pack whole files into partitions.

        Files are never split, because a search for the next record could match inside a payload.
        """
        filesystem, root = _resolve_filesystem(self.path)
        files = [filesystem.get_file_info(root)]
        if not files[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
            files = [
                f
                for f in entries
                if f.is_file and f.base_name.endswith((".warc", ".warc.gz"))
            ]
        groups, remaining_bytes = [], 0
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if not groups or file.size > remaining_bytes:
                groups.append([])
                remaining_bytes = self.partition_bytes
            groups[-1].append(file.path)
            remaining_bytes -= file.size
        return [ds.InputPartition(group) for group in groups or [[]]]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        filesystem, _ = _resolve_filesystem(self.path)
        for path in partition.value:
            with io.BufferedReader(
                filesystem.open_input_file(path), _BUFFER_BYTES
            ) as file:
                try:
                    yield from self._batches(path, read_records(file))
                except WarcError as error:
                    raise WarcError(f"{path}: {error}") from error

    def _batches(
        self, path: str, records: Iterable[Record]
    ) -> Iterator[pa.RecordBatch]:
        getters = {field.name: _make_field_getter(field, path) for field in self.schema}
        rows, batch_bytes = [], 0
        for record in records:
            if all(
                _evaluate_filter(condition, record, getters)
                for condition in self.filters
            ):
                rows.append({name: getter(record) for name, getter in getters.items()})
                batch_bytes += 1024 + record.size * record.was_read
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self.schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)


def _make_field_getter(field: pa.Field, path: str) -> Callable[[Record], object]:
    if field.name == "file":
        return lambda _: path
    if field.name in ("offset", "headers"):
        return operator.attrgetter(field.name)
    if field.name in _BLOCK_GETTERS:
        return _BLOCK_GETTERS[field.name]
    header_name = _HEADER_NAMES.get(field.name, field.name.lower().replace("_", "-"))
    if pa.types.is_integer(field.type):
        return lambda record: _parse_int(record.header(header_name))
    return lambda record: record.header(header_name)


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def _is_header_filter(condition: ds.Filter) -> bool:
    if isinstance(condition, ds.Not):
        return _is_header_filter(condition.child)
    is_supported = isinstance(
        condition, (*_COMPARISONS, ds.IsNull, ds.IsNotNull, ds.EqualNullSafe)
    )
    return (
        is_supported
        and len(condition.attribute) == 1
        and condition.attribute[0] not in _BLOCK_GETTERS
    )


def _evaluate_filter(
    condition: ds.Filter, record: Record, getters: dict
) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, where None means unknown."""
    if isinstance(condition, ds.Not):
        child_result = _evaluate_filter(condition.child, record, getters)
        return None if child_result is None else not child_result
    value = getters[condition.attribute[0]](record)
    if isinstance(condition, (ds.IsNull, ds.IsNotNull)):
        return (value is None) == isinstance(condition, ds.IsNull)
    if isinstance(condition, ds.EqualNullSafe):
        return value == condition.value
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )


@dataclass
class _WarcCommitMessage(ds.WriterCommitMessage):
    paths: list[str]


@dataclass
class WarcWriter(ds.DataSourceArrowWriter):
    """Writer that stages files under temporary names until commit.

    Readers ignore staged files, so failed or retried tasks add no extra records.
    """

    path: str
    file_bytes: int
    gzip_level: int

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, root = _resolve_filesystem(self.path)
        filesystem.create_dir(root)
        records, paths = self._records(iterator), []
        for first_record in records:
            paths.append(
                f"{root}/part-{uuid4().hex}.warc{'.gz' if self.gzip_level else ''}.open"
            )
            with filesystem.open_output_stream(paths[-1], None, _BUFFER_BYTES) as file:
                bytes_written = 0
                for record in chain([first_record], records):
                    bytes_written += file.write(record)
                    if bytes_written >= self.file_bytes:
                        break
        return _WarcCommitMessage(paths)

    def _records(self, batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            for headers, block in zip(batch["headers"], batch["block"], strict=True):
                key_value_arrays = headers.values.flatten() if headers.is_valid else []
                fields = zip(
                    *(array.to_pylist() for array in key_value_arrays), strict=True
                )
                record = serialize_record(fields, block.as_py() or b"")
                yield (
                    compress_gzip_member(record, self.gzip_level)
                    if self.gzip_level
                    else record
                )

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, root = _resolve_filesystem(self.path)
        filesystem.create_dir(root)
        for path in (path for message in messages for path in message.paths):
            filesystem.move(path, path.removesuffix(".open"))
