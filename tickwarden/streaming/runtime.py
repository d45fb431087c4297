"""Shared utilities for streaming jobs: query startup, state between batches, and watermarks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwarden.functions.time import MILLISECOND
from tickwarden.sources.folders import Folder, WorkFolder
from tickwarden.sources.tables import Table
from tickwarden.sources.warehouse import Warehouse

_COMPLETE = "_COMPLETE"


class Notices(NamedTuple):
    """A stream of completed-write notifications, with a function to ``load`` each batch's rows."""

    stream: DataFrame
    load: Callable[[DataFrame], DataFrame]


def start(
    source: DataFrame | Notices,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    every: int | None,
) -> StreamingQuery:
    """Call ``process_batch(df, batch_id)`` for each micro-batch. A failed batch reruns on restart."""
    spark = warehouse.spark
    stream, load = source if isinstance(source, Notices) else (source, lambda df: df)
    trigger = (
        {"processingTime": _format_interval(every)} if every else {"availableNow": True}
    )
    return (
        stream.writeStream.queryName(f"{name} into {warehouse.root}")
        .foreachBatch(
            lambda df, batch_id: process_batch(
                load(_rebind_to_session(spark, df)), batch_id
            )
        )
        .option("checkpointLocation", warehouse.checkpoint(name))
        .trigger(**trigger)
        .start()
    )


def start_stages_in_order(
    stages: Sequence[Callable[[], list[StreamingQuery]]], every: int | None
) -> list[StreamingQuery]:
    """Start each stage's queries. Without ``every``, they finish before the next stage starts."""
    queries: list[StreamingQuery] = []
    for start_stage in stages:
        queries += start_stage()
        for query in () if every else queries:
            query.awaitTermination()
    return queries


def _format_interval(duration: int) -> str:
    return f"{duration // MILLISECOND} milliseconds"


def _rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind a micro-batch to ``spark``, as its cloned session has adaptive execution disabled."""
    return spark.range(0).drop("id").unionByName(df, allowMissingColumns=True)


class BatchStateStore:
    """State passed from one micro-batch to the next, stored alongside the stream's checkpoint.

    It is versioned by batch ID, so a retried batch starts from the same state as its first attempt.
    """

    def __init__(self, warehouse: Warehouse, stream_name: str, name: str):
        self._spark = warehouse.spark
        self._folder = Folder(
            self._spark, f"{warehouse.checkpoint(stream_name)}/carry/{name}"
        )
        self._written: dict[int, WorkFolder] = {}

    def before(self, batch_id: int) -> DataFrame | None:
        """Return the state saved by the previous batch, or None for the first batch."""
        if batch_id == 0:
            return None
        state = self._version(f"{batch_id - 1:012d}")
        if state is None:
            raise FileNotFoundError(
                f"{self._folder.path} lacks the state of batch {batch_id - 1}"
            )
        return state

    def save(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Save this batch's state, unless an earlier attempt did, and return the saved state."""
        prefix = f"{batch_id:012d}"
        existing = self._version(prefix)
        if existing is not None:
            return existing
        version = self._written[batch_id] = WorkFolder(self._folder, prefix)
        df.write.mode("append").parquet(version.path)
        version.mark(_COMPLETE)
        if expired_version := self._written.pop(batch_id - 2, None):
            expired_version.remove()
        return self._spark.read.schema(df.schema).parquet(version.path)

    def _version(self, prefix: str) -> DataFrame | None:
        for version in map(
            self._folder.child, reversed(self._folder.names(f"{prefix}-*"))
        ):
            if version.holds(_COMPLETE):
                return self._spark.read.parquet(version.path)
        return None


class ArrivalWatermarks:
    """Per-venue watermarks: the arrival time before which the raw tables are known to be complete.

    Ingestion appends a venue's batches in order, so once a row's append is fully visible, all
    earlier rows are too. They may be in files that the stream has not read yet, so a job that uses
    these watermarks must read the tables directly, and only after advancing the watermarks.
    """

    def __init__(self, tables: Sequence[Table], warehouse: Warehouse, stream_name: str):
        self._tables = tables
        self._carry = BatchStateStore(warehouse, stream_name, "clocks")

    def advance(self, batch_id: int, batch: DataFrame) -> DataFrame:
        """Return each ``venue``'s watermark ``before`` this batch and ``now``; null until first set."""
        appends_complete = F.lit(
            not any(table.has_partial_append() for table in self._tables)
        )
        arrivals = batch.selectExpr(
            "venue", "received_at AS seen", "timestamp(NULL) AS now"
        )
        watermarks = (
            after(self._carry.before(batch_id), arrivals)
            .groupBy("venue")
            .agg(F.max("seen").alias("seen"), F.max("now").alias("before"))
            .withColumn(
                "now",
                F.when(appends_complete, F.col("seen")).otherwise(F.col("before")),
            )
        )
        return self._carry.save(batch_id, watermarks)


def after(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Union the previous state with a batch, flagging the batch's rows with ``is_new``."""
    new_rows = batch.withColumn("is_new", F.lit(True))
    if state is None:
        return new_rows
    return new_rows.unionByName(
        state.withColumn("is_new", F.lit(False)), allowMissingColumns=True
    )
