from __future__ import annotations

import base64
import gzip
import hashlib
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.datasource import (
    EqualTo,
    GreaterThan,
    In,
    IsNull,
    Not,
    StringStartsWith,
)

from tests.llm.corpus import to_sorted_tuples
from tickwarden.llm.archives import archive_pages, read_archives
from tickwarden.llm.queries import warc_round_trip
from tickwarden.llm.warc_format import WarcError, encode_gzip_record
from tickwarden.llm.warc_source import WarcReader

# Synthetic records that mimic the output of a third-party WARC writer.
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: http://example.org/\r\n"
    b"Content-Type: application/http;\r\n msgtype=response\r\nContent-Length: 31\r\n\r\n"
    b"HTTP/1.1 200 OK\r\n\r\n\r\n\r\nWARC/1.0\r\n\r\n",
]


def payloads(directory: Path, *filters) -> list[bytes]:
    reader = WarcReader({"path": str(directory)}, ["payload"])
    assert not reader.pushFilters(list(filters))
    batches = (
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    return [payload for batch in batches for payload in batch["payload"].to_pylist()]


def test_round_trip_deduplicates_payloads(spark, corpus, corpus_dir):
    pages = [(page_id, (html or "").encode()) for page_id, html in corpus]
    expected = []
    for page_id, payload in pages:
        matching_ids = (
            other_id
            for other_id, other_payload in pages
            if other_payload == payload and other_id is not None
        )
        canonical_id = max(matching_ids, default=None)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        expected.append((page_id, len(payload), digest, *type_and_ref))
    assert to_sorted_tuples(
        warc_round_trip(spark, corpus_dir).drop("url")
    ) == to_sorted_tuples(expected)


def test_archives_are_valid_gzip_and_small_payloads_are_not_deduplicated(
    spark, tmp_path
):
    rows = [
        (1, "x", "long enough"),
        (2, "x\r\nEvil: 1", "long enough"),
        (3, "x", ""),
        (4, "x", ""),
    ]
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(1)
    archive_pages(pages_df, str(tmp_path), least_revisit_bytes=5)
    (file,) = tmp_path.iterdir()
    content = gzip.decompress(file.read_bytes())
    assert (
        content.count(b"WARC-Type: response") == 3
        and content.count(b"WARC-Type: revisit") == 1
    )
    assert content.count(b"long enough") == 1 and b"\nEvil" not in content


def test_filtered_out_payloads_are_never_decoded(spark, tmp_path):
    corrupt_record = bytearray(
        encode_gzip_record({"WARC-Type": "request"}, Random(0).randbytes(50_000), 1)
    )
    # Corrupt the payload so that any attempt to decompress it fails.
    corrupt_record[20_000:40_000] = bytes(20_000)
    valid_record = encode_gzip_record({"WARC-Type": "resource"}, b"kept", 1)
    (tmp_path / "mixed.warc.gz").write_bytes(corrupt_record + valid_record)
    filtered_df = read_archives(
        spark, str(tmp_path), "record_type != 'request' AND payload != ''"
    )
    assert to_sorted_tuples(filtered_df.select("payload")) == [(b"kept",)]
    with pytest.raises(WarcError, match="mixed.warc.gz"):
        payloads(tmp_path)


def test_union_branches_are_filtered_independently(spark, tmp_path):
    (tmp_path / "foreign.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    types_df = read_archives(spark, str(tmp_path)).select("record_type")
    union_df = types_df.filter("record_type = 'response'").union(
        types_df.filter("record_type = 'warcinfo'")
    )
    assert (
        to_sorted_tuples(union_df)
        == to_sorted_tuples(types_df)
        == [("response",), ("warcinfo",)]
    )


@pytest.mark.parametrize(
    "content",
    [
        b"".join(THIRD_PARTY_RECORDS),
        gzip.compress(b"".join(THIRD_PARTY_RECORDS)),
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS)),
    ],
    ids=["plain", "one member", "a member each"],
)
def test_reads_third_party_files_and_rejects_truncated_files(tmp_path, content):
    (tmp_path / "foreign.warc").write_bytes(content)
    (tmp_path / "unfinished.warc.gz.open").write_bytes(content)
    assert payloads(tmp_path) == [b"hi", b"\r\n\r\nWARC/1.0"]
    (tmp_path / "foreign.warc").write_bytes(content[:-12])
    with pytest.raises(WarcError):
        payloads(tmp_path)


@pytest.mark.parametrize(
    ("condition", "count"),
    [
        (In(("record_type",), ("response", "warcinfo")), 2),
        (GreaterThan(("content_length",), 2), 1),
        (StringStartsWith(("target_uri",), "http:"), 1),
        (Not(EqualTo(("target_uri",), "other")), 1),
        (IsNull(("record_type",)), 0),
    ],
)
def test_filter_pushdown_follows_sql_null_semantics(tmp_path, condition, count):
    (tmp_path / "foreign.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    assert len(payloads(tmp_path, condition)) == count


def test_small_files_are_packed_into_partitions(tmp_path):
    for i in range(7):
        (tmp_path / f"{i}.warc").write_bytes(THIRD_PARTY_RECORDS[0])
    reader = WarcReader(
        {"path": str(tmp_path), "partitionBytes": str(3 << 20)}, ["payload"]
    )
    assert [len(partition.paths) for partition in reader.partitions()] == [3, 3, 1]
