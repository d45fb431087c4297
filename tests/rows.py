"""Helpers for building small test tables. Times are given as offsets from ``START``."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickwarden.functions.numbers import AMOUNT_TYPE
from tickwarden.functions.time import epoch_micros
from tickwarden.sources.schemas import TableSpec

START = datetime(2025, 3, 11, 23, 0, tzinfo=UTC)
DEFAULT_MARKET = {"venue": "alder", "symbol": "abcusd"}

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<STRING>": pa.list_(pa.string()),
    AMOUNT_TYPE: pa.decimal128(28, 10),
}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def micros_at(seconds: float) -> int:
    return epoch_micros(at(seconds))


def quote(
    seq: int, seconds: float, bid="99.9", bid_size=6, ask="100.1", ask_size=2, **other
):
    values = {
        "bid_price": bid,
        "bid_size": bid_size,
        "ask_price": ask,
        "ask_size": ask_size,
    }
    timestamps = {"ts": at(seconds), "received_at": at(seconds)}
    return {"seq": seq, **timestamps, **DEFAULT_MARKET, **values, **other}


def trade(seq: int, seconds: float, price="100", size=1, side="buy", **other):
    timestamps = {"ts": at(seconds), "received_at": at(seconds)}
    return {
        "seq": seq,
        **timestamps,
        **DEFAULT_MARKET,
        "price": price,
        "size": size,
        "side": side,
        **other,
    }


def make_feature(row_id: int, minute: float, spread_bps=1.0, **other):
    default_metrics = {
        "depth_10bps_bid": 50,
        "depth_10bps_ask": 50,
        "imbalance": 0.0,
        "freshness_ms": 10,
    }
    key_fields = {"id": row_id, "ts": at(60 * minute), **DEFAULT_MARKET}
    return {**key_fields, "spread_bps": spread_bps, **default_metrics, **other}


def make_alert(row_id: int, seconds: float, rule_id="wide", **other):
    details = {"rule_id": rule_id, "severity": "warn", "metric": "spread_bps"}
    return {"id": row_id, "ts": at(seconds), **DEFAULT_MARKET, **details, **other}


def frame(seq: int, venue: str, payload: dict | str | None, seconds: float = 0):
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    return {"seq": seq, "venue": venue, "payload": text, "received_at": at(seconds)}


def make_arrow_table(spec: TableSpec, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[sql_type] for name, sql_type in spec.columns.items()}
    )
    decimal_columns = [
        name for name, sql_type in spec.columns.items() if sql_type == AMOUNT_TYPE
    ]
    converted_rows = (
        row
        | {
            name: Decimal(str(row[name]))
            for name in decimal_columns
            if row.get(name) is not None
        }
        for row in rows
    )
    return pa.Table.from_pylist(list(converted_rows), schema)


def table(spark: SparkSession, spec: TableSpec, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, rows))


def from_records(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def write_table(folder: Path, spec: TableSpec, rows: Iterable[dict]) -> None:
    pq.write_table(make_arrow_table(spec, rows), folder / f"{spec.name}.parquet")


@contextmanager
def unopened(folder: str, partition: str) -> Iterator[None]:
    """Temporarily corrupt a partition's Parquet files so that any read inside the block fails."""
    original_contents = {
        file: file.read_bytes() for file in Path(folder, partition).glob("*.parquet")
    }
    assert original_contents
    for file in original_contents:
        file.write_text("corrupted on purpose")
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def records(df: DataFrame, *sort_columns: str) -> list[dict]:
    """Collect rows as sorted dicts, with timestamps in UTC regardless of the system time zone."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: [row[name] for name in sort_columns]
    )


def column(df: DataFrame, name: str, *sort_columns: str) -> list:
    return [row[name] for row in records(df, *(sort_columns or (name,)))]
