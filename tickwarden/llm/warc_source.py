"""The ``warc`` data source: read and write web archives as DataFrames.

    register_warc(spark)
    spark.read.format("warc").load(folder).where("record_type = 'response'")

Filters on the header columns are pushed down: headers are parsed first, and the payload is only
read for matching records. File access goes through Arrow, so paths may be local, on HDFS or in
an object store. A corrupt file fails the read with an error that names the file.

Spark 4.1 retains the filters last pushed into a loaded Python source and applies them to its other
scans too. Call ``load`` again for each filter, or use ``archives.read_archives``, which is safe
to reuse.

Read options: ``payloads`` (false leaves ``http_head`` and ``payload`` null) and
``partitionBytes``. Write options: ``fileBytes`` and ``compressionLevel``.
"""

from __future__ import annotations

import io
import operator
import os
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql import datasource as source
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tickwarden.llm.warc_format import Headers, WarcError, encode_gzip_record, records

# Headers with dedicated columns. All others go in the ``headers`` map, keyed by lowercase name.
_COLUMN_TO_HEADER = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
_RESERVED_HEADERS = {"content-length", *map(str.lower, _COLUMN_TO_HEADER.values())}
_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_COLUMN_TO_HEADER, pa.string()),
        "content_length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)

_COMPARISON_OPERATORS = {
    source.EqualTo: operator.eq,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.In: lambda value, allowed: value in allowed,
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
}

_BLANK_LINE_PATTERN = re.compile(rb"\n\r?\n")

_TARGET_FILE_BYTES = 128 << 20
_BATCH_BYTES = 8 << 20
_BUFFER_BYTES = 1 << 16
# Estimated size of a record's headers and cost of opening a file, both in bytes.
_RECORD_OVERHEAD = 1 << 10
_FILE_OVERHEAD = 1 << 20


def register_warc(spark: SparkSession) -> None:
    """Register the data source with a session and enable the filter pushdown it requires."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    # Spark resolves Python data sources through the active session, which is unset in a new thread.
    spark._jvm.org.apache.spark.sql.classic.SparkSession.setActiveSession(
        spark._jsparkSession
    )


class WarcSource(source.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(_SCHEMA)

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options, schema.names)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "Archives are only ever added to a folder; use mode('append')"
            )
        return WarcWriter(self.options)


@dataclass
class WarcFileGroup(source.InputPartition, source.WriterCommitMessage):
    """The files read or written by one task."""

    paths: list[str]


class WarcReader(source.DataSourceReader):
    def __init__(self, options: Mapping[str, str], columns: list[str]):
        self.path = options["path"]
        self.schema = pa.schema([_SCHEMA.field(name) for name in columns])
        include_payloads = options.get("payloads", "true").lower() == "true"
        self.reads_blocks = include_payloads and not {
            "http_head",
            "payload",
        }.isdisjoint(columns)
        self.partition_bytes = int(
            options.get("partitionBytes", _TARGET_FILE_BYTES // 8)
        )
        self.filters: list[source.Filter] = []

    def pushFilters(self, filters: list[source.Filter]) -> Iterable[source.Filter]:
        self.filters = [
            condition for condition in filters if _is_header_filter(condition)
        ]
        return [condition for condition in filters if not _is_header_filter(condition)]

    def partitions(self) -> list[WarcFileGroup]:
        """Bin-pack whole files into partitions, largest first, so small files share a task."""
        filesystem, path = _open_file_system(self.path)
        file_infos = [filesystem.get_file_info(path)]
        if not file_infos[0].is_file:
            listing = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
            file_infos = [
                file for file in listing if file.path.endswith((".warc", ".warc.gz"))
            ]
        partitions, current_bytes = [WarcFileGroup([])], 0
        for file in sorted(
            (file for file in file_infos if file.is_file), key=lambda file: -file.size
        ):
            if current_bytes and current_bytes + file.size > self.partition_bytes:
                partitions.append(WarcFileGroup([]))
                current_bytes = 0
            partitions[-1].paths.append(file.path)
            current_bytes += file.size + _FILE_OVERHEAD
        return partitions

    def read(self, partition: WarcFileGroup) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for path in partition.paths:
            for row in self._rows(path):
                rows.append(row)
                batch_bytes += _RECORD_OVERHEAD + len(row.get("payload", b""))
                if batch_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, self.schema)
                    rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _rows(self, path: str) -> Iterator[dict]:
        filesystem, _ = _open_file_system(self.path)
        with io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES) as file:
            try:
                for headers, read_block in records(file):
                    row = _parse_header_columns(headers) | {"file": path}
                    if all(
                        _evaluate_filter(condition, row) for condition in self.filters
                    ):
                        if self.reads_blocks:
                            row |= _parse_block_columns(
                                row["content_type"], read_block()
                            )
                        yield row
            except (WarcError, EOFError, OSError, zlib.error) as error:
                raise WarcError(f"Cannot read {path}: {error}") from error


class WarcWriter(source.DataSourceArrowWriter):
    """Write one record per row. Only ``record_type`` is required; unknown columns are ignored.

    Tasks write to temporary ``.open`` files that readers ignore. Files from committed attempts are
    renamed once the whole job succeeds, so failed or retried tasks cannot create duplicate records.
    """

    def __init__(self, options: Mapping[str, str]):
        self.path = options["path"]
        self.file_bytes = int(options.get("fileBytes", _TARGET_FILE_BYTES))
        self.level = int(options.get("compressionLevel", 1))
        self.date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcFileGroup:
        filesystem, output_dir = _open_file_system(self.path)
        filesystem.create_dir(output_dir)
        members = (self._member(row) for batch in iterator for row in batch.to_pylist())
        temp_paths = []
        for first_member in members:
            temp_paths.append(f"{output_dir}/part-{uuid4().hex}.warc.gz.open")
            with filesystem.open_output_stream(
                temp_paths[-1], None, _BUFFER_BYTES
            ) as file:
                bytes_written = file.write(first_member)
                while bytes_written < self.file_bytes and (
                    member := next(members, None)
                ):
                    bytes_written += file.write(member)
        return WarcFileGroup(temp_paths)

    def commit(self, messages: list[WarcFileGroup]) -> None:
        filesystem, output_dir = _open_file_system(self.path)
        filesystem.create_dir(output_dir)
        for path in (path for message in messages for path in message.paths):
            filesystem.move(path, path.removesuffix(".open"))

    def abort(self, messages: list[WarcFileGroup | None]) -> None:
        filesystem, _ = _open_file_system(self.path)
        for path in (path for message in messages if message for path in message.paths):
            filesystem.delete_file(path)

    def _member(self, row: dict) -> bytes:
        if not row.get("record_type"):
            raise WarcError("Every record needs a record_type")
        row["record_id"] = row.get("record_id") or f"<urn:uuid:{uuid4()}>"
        row["date"] = row.get("date") or self.date
        column_headers = [
            (header, row.get(column)) for column, header in _COLUMN_TO_HEADER.items()
        ]
        extra_headers = _get_extra_headers(dict(row.get("headers") or ()))
        headers = {
            name: value
            for name, value in column_headers + extra_headers
            if value is not None
        }
        block = (row.get("http_head") or b"") + (row.get("payload") or b"")
        return encode_gzip_record(headers, block, self.level)


def _open_file_system(path: str) -> tuple[fs.FileSystem, str]:
    has_scheme = ":" in path.partition("/")[0]
    return fs.FileSystem.from_uri(path if has_scheme else os.path.abspath(path))


def _get_extra_headers(headers: Headers) -> list[tuple[str, str]]:
    return [
        (name, value)
        for name, value in headers.items()
        if name.lower() not in _RESERVED_HEADERS
    ]


def _parse_header_columns(headers: Headers) -> dict:
    row = {
        column: headers.get(header.lower())
        for column, header in _COLUMN_TO_HEADER.items()
    }
    length = int(headers["content-length"])
    return row | {"content_length": length, "headers": _get_extra_headers(headers)}


def _parse_block_columns(content_type: str | None, block: bytes) -> dict:
    """Split an HTTP message into its head, including the blank line, and its raw body.

    A non-HTTP block is returned whole as the payload.
    """
    if not (content_type or "").lower().startswith("application/http"):
        return {"payload": block}
    blank_line = _BLANK_LINE_PATTERN.search(block)
    body_offset = blank_line.end() if blank_line else len(block)
    return {"http_head": block[:body_offset], "payload": block[body_offset:]}


def _is_header_filter(condition: source.Filter) -> bool:
    if isinstance(condition, source.Not):
        return _is_header_filter(condition.child)
    if isinstance(condition, source.In) and None in condition.value:
        return False
    is_supported = type(condition) in (
        *_COMPARISON_OPERATORS,
        source.IsNull,
        source.IsNotNull,
    )
    return is_supported and ".".join(condition.attribute) in (
        *_COLUMN_TO_HEADER,
        "content_length",
    )


def _evaluate_filter(condition: source.Filter, row: dict) -> bool | None:
    """Evaluate a pushed filter with SQL three-valued logic: comparing with null returns None."""
    if isinstance(condition, source.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, (source.IsNull, source.IsNotNull)):
        return (value is None) == isinstance(condition, source.IsNull)
    return (
        None
        if value is None
        else _COMPARISON_OPERATORS[type(condition)](value, condition.value)
    )
