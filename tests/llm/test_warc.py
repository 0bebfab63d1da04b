import base64
import gzip
import hashlib
import io
from random import Random

import pytest
from pyspark.sql.datasource import EqualTo, GreaterThan
from pyspark.sql.types import StructType

from paceline.llm.warc import archive_pages, read_warc
from paceline.llm.warc_format import (
    WarcError,
    compress_gzip_member,
    read_records,
    serialize_record,
)
from paceline.llm.warc_source import WarcSource
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import with_extra_columns

PAGES_SCHEMA = "page_id long, url string, html string"
HTTP_CONTENT_TYPE_HEADER = ("Content-Type", "application/http; msgtype=response")
NESTED_RECORD = serialize_record([("WARC-Type", "resource")], b"inner")
RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nNote: one\r\n two\r\ncontent-length: 0\r\n\r\n\r\n\r\n",
    serialize_record(
        [("WARC-Type", "resource"), ("Rank", "7")],
        NESTED_RECORD + Random(0).randbytes(40_000),
    ),
    serialize_record(
        [
            ("WARC-Type", "response"),
            ("WARC-Target-URI", "http://example.org/a"),
            HTTP_CONTENT_TYPE_HEADER,
        ],
        b"HTTP/1.1 404 No\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n",
    ),
]
LAYOUTS = {
    "plain.warc": b"".join(RECORDS),
    "whole.warc.gz": gzip.compress(b"".join(RECORDS)),
    "members.warc.gz": b"".join(map(gzip.compress, RECORDS)),
    "sized.warc.gz": b"".join(compress_gzip_member(record, 6) for record in RECORDS),
}


@pytest.fixture
def archives(tmp_path) -> str:
    for name, data in {**LAYOUTS, "unfinished.warc.gz.open": b"x"}.items():
        (tmp_path / name).write_bytes(data)
    return str(tmp_path)


def digest(html: str | None) -> str:
    return (
        "sha1:"
        + base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
    )


@pytest.mark.parametrize("name", LAYOUTS)
def test_all_layouts_support_header_only_and_full_reads(name):
    headers = [record.headers for record in read_records(io.BytesIO(LAYOUTS[name]))]
    assert len(headers) == 3 and headers[0]["Note"] == "one two"
    decoded = [record.http for record in read_records(io.BytesIO(LAYOUTS[name]))]
    assert decoded[1][2].startswith(NESTED_RECORD)
    assert decoded[2] == (404, {"transfer-encoding": "chunked"}, b"abc")


@pytest.mark.parametrize("name", LAYOUTS)
@pytest.mark.parametrize("kept_bytes", [30, 20_000, -20])
def test_truncated_archive_raises(name, kept_bytes):
    with pytest.raises(WarcError):
        list(read_records(io.BytesIO(LAYOUTS[name][:kept_bytes])))


def test_predicate_pushdown_matches_spark_filter(spark, archives):
    columns = "record_type", "target_uri", "rank long", "http_status"
    records = read_warc(spark, archives, *columns)
    materialized = spark.createDataFrame(records.toArrow())
    assert materialized.count() == 3 * len(LAYOUTS)
    for predicate in [
        "record_type IN ('response', 'warcinfo') AND target_uri IS NULL",
        "target_uri NOT LIKE 'https%' AND http_status = 404",
        "rank > 6 AND NOT record_type <=> 'response'",
    ]:
        pushdown_result = read_warc(spark, archives, *columns, where=predicate)
        assert_rows(pushdown_result, collect_rows(materialized.filter(predicate)))
    assert_rows(
        records.filter("rank = 7").union(records.filter("rank IS NULL")),
        collect_rows(materialized),
    )
    assert records.count() == materialized.count()


def test_filtered_out_payloads_are_not_decompressed(spark, tmp_path):
    # Deliberately corrupt the middle record's payload.
    corrupted = bytearray(LAYOUTS["sized.warc.gz"])
    corrupted[30_000] ^= 0xFF
    (tmp_path / "a.warc.gz").write_bytes(corrupted)
    responses = read_warc(spark, str(tmp_path), where="record_type = 'response'")
    assert collect_rows(responses, "payload") == [(b"abc",)]
    with pytest.raises(WarcError):
        [record.block for record in read_records(io.BytesIO(corrupted))]


def test_reader_packs_files_into_partitions_and_pushes_down_only_header_filters(
    archives,
):
    reader = WarcSource({"path": archives, "partition_bytes": "90000"}).reader(
        StructType()
    )
    assert [len(partition.value) for partition in reader.partitions()] == [2, 2]
    payload_filter = GreaterThan(("http_status",), 200)
    assert reader.pushFilters(
        [EqualTo(("record_type",), "response"), payload_filter]
    ) == [payload_filter]


@pytest.mark.parametrize(
    "least_bytes, revisits", [(0, {2: 1, 4: 3}), (1, {2: 1}), (99, {})]
)
def test_pages_round_trip(spark, tmp_path, least_bytes, revisits):
    pages = [
        (2, "http://example.org/\r\nWARC-Type: forged", "<p>é𝔘</p>"),
        (1, "http://example.org/ü", "<p>é𝔘</p>"),
        (1, "http://example.org/ü", "<p>é𝔘</p>"),
        (None, None, "<p>é𝔘</p>"),
        (3, None, None),
        (4, "", ""),
        (5, "http://example.org/long", NESTED_RECORD.decode() * 50_000),
    ]
    archive_dir = tmp_path / "the archive"
    pages_df = with_extra_columns(
        spark.createDataFrame(pages, PAGES_SCHEMA), "digest payload original block"
    )
    archive_pages(
        pages_df, f"file:{archive_dir}", least_bytes, options={"file_bytes": 500}
    )
    columns = (
        "record_id",
        "page_id long",
        "record_type",
        "refers_to",
        "payload_digest",
        "payload",
    )
    records = collect_rows(read_warc(spark, str(archive_dir), *columns))
    page_ids = {record_id: page_id for record_id, page_id, *_ in records}
    actual = [
        (i, record_type, page_ids.get(refers_to), *rest)
        for _, i, record_type, refers_to, *rest in records
    ]
    expected = [
        (
            (i, "revisit", revisits[i], digest(html), b"")
            if i in revisits
            else (i, "response", None, digest(html), (html or "").encode())
        )
        for i, _, html in pages
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    files = list(archive_dir.iterdir())
    assert len(files) > 2 and all(
        gzip.decompress(f.read_bytes())[:8] == b"WARC/1.1" for f in files
    )


def test_handles_empty_input(spark, tmp_path):
    archive_pages(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "none"))
    assert read_warc(spark, str(tmp_path / "none")).collect() == []
