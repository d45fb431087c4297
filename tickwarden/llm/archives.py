"""Write web pages to WARC files with payload deduplication, and read them back."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.llm.columns import evaluate_once, let
from tickwarden.llm.warc_source import register_warc
from tickwarden.operators.lookup import lookup_join
from tickwarden.sources.scratch import truncate_lineage

_PAGE_HEADER = "Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# The base32 alphabets of Spark's conv() and RFC 4648, respectively.
_NUMERIC_BASE32 = string.digits + string.ascii_uppercase[:22]
_STANDARD_BASE32 = string.ascii_uppercase + "234567"


def payload_digest(payload: Column) -> Column:
    """Return the SHA-1 of ``payload`` in uppercase base32, the format used by web archives."""

    def hex_to_base32(digest: Column) -> Column:
        # Each chunk of 10 hex digits converts to 8 base32 digits.
        chunks = (
            F.conv(F.substring(digest, start, 10), 16, 32) for start in range(1, 41, 10)
        )
        digits = F.concat(*(F.lpad(chunk, 8, "0") for chunk in chunks))
        return F.translate(digits, _NUMERIC_BASE32, _STANDARD_BASE32)

    return let(F.sha1(payload), hex_to_base32)


def archive_pages(pages: DataFrame, path: str, least_revisit_bytes: int = 0) -> None:
    """Append one WARC record per (``page_id``, ``url``, ``html``) row to the directory ``path``.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least
    ``least_revisit_bytes`` are deduplicated: the page with the largest ID is written as a response
    and the others as revisits that refer to it. Rows tied for the largest ID each write a copy of
    the same response. Null IDs sort lowest, and a null URL is written as ``about:blank``. Other
    columns are ignored, and empty input writes no files.
    """
    page_id = F.col("page_id")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(page_id, "url", payload.alias("payload"))
    # SHA-1 is vulnerable to collision attacks, so deduplicate payloads by SHA-256.
    pages = pages.withColumn("content", F.unhex(F.sha2("payload", 256)))
    duplicates = (
        pages.filter(F.length("payload") >= least_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    pages = lookup_join(
        pages, duplicates, ["content"], spread_by=["page_id", "url"], how="left"
    )

    original_id = F.col("original")
    is_revisit = original_id.isNotNull() & ~page_id.eqNullSafe(original_id)
    headers = {
        _PAGE_HEADER: page_id.cast("string"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
    }
    records = pages.select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(page_id).alias("record_id"),
        F.coalesce("url", F.lit("about:blank")).alias("target_uri"),
        F.when(is_revisit, _record_id(original_id)).alias("refers_to"),
        F.concat(F.lit("sha1:"), payload_digest(F.col("payload"))).alias(
            "payload_digest"
        ),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values())).alias(
            "headers"
        ),
        F.format_string(_HTTP_HEADER_TEMPLATE, F.length("payload"))
        .cast("binary")
        .alias("http_head"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
    register_warc(pages.sparkSession)
    records.write.format("warc").mode("append").save(path)


def read_archives(
    spark: SparkSession,
    path: str,
    condition: Column | str = "true",
    payloads: bool = True,
) -> DataFrame:
    """Read the records that match ``condition`` from the WARC files in the directory ``path``.

    Predicates on header columns in ``condition`` are pushed down to the source. Pushdown is blocked
    for downstream filters, so the result is safe to reuse across queries or within a single query.
    """
    register_warc(spark)
    records = spark.read.format("warc").option("payloads", payloads).load(path)
    return records.filter(condition).select(evaluate_once(F.col("*")))


def list_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """List pages written by ``archive_pages``, computing lengths and digests from the stored bytes.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and
    ``url``. A revisit takes the length and digest of the response it refers to, and that response's
    page ID as ``refers_to``. All three are null if the response is not found under ``path``.
    """
    common_cols = [
        F.col("headers")[_PAGE_HEADER.lower()].cast("long").alias("page_id"),
        F.col("record_type"),
        F.col("target_uri").alias("url"),
    ]
    responses = truncate_lineage(
        read_archives(spark, path, "record_type = 'response'").select(
            *common_cols,
            "record_id",
            F.length("payload").cast("long").alias("payload_bytes"),
            payload_digest(F.col("payload")).alias("payload_digest"),
        )
    )
    revisits = read_archives(spark, path, "record_type = 'revisit'", payloads=False)
    revisits = truncate_lineage(
        revisits.select(*common_cols, F.col("refers_to").alias("record_id"))
    )
    originals = (
        responses.join(
            revisits.select("record_id").distinct(), "record_id", "left_semi"
        )
        .selectExpr(
            "record_id", "page_id AS refers_to", "payload_bytes", "payload_digest"
        )
        .distinct()
    )
    revisits = lookup_join(
        revisits, originals, ["record_id"], spread_by=["page_id"], how="left"
    )
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def _record_id(page_id: Column) -> Column:
    """Build a name-based UUID from page ID and content, so a revisit can derive its response ID."""
    digest = F.md5(F.concat_ws(":", F.hex("content"), page_id))
    uuid_pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
