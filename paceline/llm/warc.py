"""Read WARC archives and write web pages to WARC files with payload deduplication."""

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.llm.columns import let
from paceline.llm.warc_source import COLUMNS, WarcSource
from paceline.operators.joins import lookup
from paceline.sources.scratch import Scratch

_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The Base32 alphabets used by Spark's `conv` and by RFC 4648, respectively.
_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def register(spark: SparkSession) -> None:
    """Register the ``warc`` data source with the session and enable predicate pushdown."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    # Spark resolves Python data sources via the thread's active session, which new threads lack.
    # PySpark has no API to set it, but creating a DataFrame activates the session.
    spark.createDataFrame([], "unused int")


def read_warc(
    spark: SparkSession,
    path: str,
    *columns: str,
    where: Column | str = "true",
    options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Read records from a file, or from the ``.warc`` and ``.warc.gz`` files under a directory.

    Pass only the ``columns`` you need, as Spark cannot prune columns of a Python data source. Each
    is a name in ``warc_source.COLUMNS``, ``"block binary"``, or a typed header such as
    ``"page_id long"``. Header predicates in ``where`` are pushed down. A corrupt archive raises an
    error rather than silently dropping records.
    """
    register(spark)
    reader = spark.read.format("warc").options(**options or {})
    if columns:
        reader = reader.schema(
            ", ".join(f"{name} {COLUMNS.get(name, '')}" for name in columns)
        )
    # Spark 4.1 applies the predicates last pushed into a Python source to all of its scans. A
    # nondeterministic filter blocks further pushdown, which makes the DataFrame safe to reuse.
    return reader.load(path).filter(where).filter(F.spark_partition_id() >= 0)


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 in uppercase Base32 (eight characters per ten hex digits)."""

    def hex_to_base32(digest: Column) -> Column:
        groups = (
            F.conv(digest.substr(start, 10), 16, 32) for start in range(1, 40, 10)
        )
        return F.translate(
            F.concat(*(F.lpad(group, 8, "0") for group in groups)), *_BASE32_DIGITS
        )

    return let(F.sha1(payload), hex_to_base32)


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    fetched_at: datetime | None = None,
    options: Mapping[str, object] | None = None,
) -> None:
    """Append one WARC record per (``page_id``, ``url``, ``html``) row to the directory ``path``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ID is
    written as a response, and the rest as revisit records that reference it and omit the payload.
    The ID is stored in the ``Page-ID`` header, and records are dated ``fetched_at`` (default: now).

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``. Rows with a null ID
    are always responses, and identical rows produce identical records. Empty input produces an
    empty directory.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"))
    pages = pages.withColumn("digest", payload_digest(F.col("payload")))
    with Scratch(pages.sparkSession) as scratch:
        digests = scratch.hold(
            pages.filter(F.length("payload") >= min_revisit_bytes).select(
                "page_id", "digest"
            )
        )
        originals = digests.groupBy("digest").agg(F.min("page_id").alias("original"))
        # Include page_id in the payload join key so heavily duplicated digests do not cause skew.
        revisits = scratch.hold(
            lookup(digests, originals, "digest", "inner")
            .filter("page_id > original")
            .distinct()
        )
        records = _records(
            pages.join(revisits, ["page_id", "digest"], "left"), fetched_at
        )
        register(pages.sparkSession)
        records.write.format("warc").options(**options or {}).mode("append").save(path)


def _records(pages: DataFrame, fetched_at: datetime | None) -> DataFrame:
    is_revisit = F.isnotnull("original")
    date = (fetched_at or datetime.now()).astimezone(timezone.utc)
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(
            F.coalesce(F.col("page_id").cast("string"), "url")
        ),
        "WARC-Date": F.lit(date.strftime("%Y-%m-%dT%H:%M:%SZ")),
        "WARC-Target-URI": F.coalesce(F.make_valid_utf8("url"), F.lit("about:blank")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Refers-To": F.when(is_revisit, _record_id(F.col("original"))),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "Page-ID": F.col("page_id").cast("string"),
        "Content-Type": F.lit("application/http; msgtype=response"),
    }
    http_header = F.format_string(_HTTP_HEADER_TEMPLATE, F.length("payload")).cast(
        "binary"
    )
    return pages.select(
        F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values())).alias(
            "headers"
        ),
        F.when(is_revisit, http_header)
        .otherwise(F.concat(http_header, "payload"))
        .alias("block"),
    )


def _record_id(page_key: Column) -> Column:
    """Build a deterministic, name-based UUID so that task retries write the same record."""
    digest = F.md5(F.concat_ws(" ", page_key, "digest"))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(...).(...)(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
