"""Hive-style table partitioning, with directories named ``<column>=<value>``."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwarden.functions.numbers import truncated_div
from tickwarden.functions.time import DAY, HOUR, TimeSpan, epoch_micros, utc_date
from tickwarden.sources.schemas import TableSpec

_NUM_SHARDS = 16


@dataclass(frozen=True)
class Partitioning:
    """A partition column. Time-based ones also set the interval ``width`` and value ``format``."""

    name: str
    sql_type: str
    width: int | None = None
    format: str | None = None

    @property
    def ddl(self) -> str:
        return f"{self.name} {self.sql_type}"

    def span(self, folder_name: str) -> TimeSpan:
        """Return the time range covered by a partition directory."""
        value = folder_name.removeprefix(f"{self.name}=").zfill(10)
        start = epoch_micros(datetime.strptime(value, self.format))
        return TimeSpan(start, start + self.width - 1)


BY_DAY = Partitioning("day", "DATE", DAY, "%Y-%m-%d")
BY_HOUR = Partitioning("hour", "BIGINT", HOUR, "%Y%m%d%H")
SHARD_PARTITIONING = Partitioning("shard", "INT")


def get_partitioning(spec: TableSpec) -> Partitioning:
    if spec.time is None:
        return SHARD_PARTITIONING
    return BY_HOUR if spec.hourly else BY_DAY


def partition_value(spec: TableSpec) -> Column:
    if spec.time is None:
        return F.pmod(F.hash(F.col(spec.key[0]).cast("string")), F.lit(_NUM_SHARDS))
    day = F.col(spec.time) if spec.columns[spec.time] == "DATE" else utc_date(spec.time)
    if not spec.hourly:
        return day
    hour = truncated_div(F.pmod(F.unix_micros(spec.time), F.lit(DAY)), HOUR)
    return (
        (F.year(day).cast("long") * 100 + F.month(day)) * 100 + F.dayofmonth(day)
    ) * 100 + hour
