"""Partitioned Parquet tables with idempotent writes.

Multiple jobs can append to a table concurrently if their keys are disjoint, e.g. one job per venue.
Upserts require a single writer per table.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.functions.time import MINUTE, TimeSpan, bucket_start, instant, time_span
from tickwarden.session import temporary_settings
from tickwarden.sources.folders import Folder, WorkFolder
from tickwarden.sources.partitioning import partition_value, get_partitioning
from tickwarden.sources.schemas import TableSpec
from tickwarden.sources.scratch import cached

# Rows are distributed to write tasks by time bucket so that each file covers a narrow time range.
_WRITE_BUCKET_DURATION = 15 * MINUTE

_STAGING = "_staging"
_READY = "_READY"
_PUBLISHED = "_PUBLISHED"
_APPEND, _SWAP = "append", "swap"
_ATTEMPT_ID_KEY = "mapreduce.job.application.attempt.id"

# Spark's default timestamp encoding has no statistics, so time filters could not skip row groups.
_WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def write_concurrently(spark: SparkSession, *write_fns: Callable[[], object]) -> None:
    """Run writes to different tables concurrently to use cores that would otherwise be idle."""
    with temporary_settings(spark, _WRITE_SETTINGS), ThreadPoolExecutor(
        len(write_fns)
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fn)) for fn in write_fns
        ]
    for future in futures:
        future.result()


class Table:
    """A table defined by a spec and a path, optionally registered as ``catalog_name``.

    For reads, the path can also be a single file or an unpartitioned directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        path: str,
        catalog_name: str | None = None,
    ):
        self.spark = spark
        self.spec = spec
        self.path = path
        self.catalog_name = catalog_name
        self.partition = get_partitioning(spec)

    @property
    def folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def partitions(self) -> list[str]:
        return self.folder.names(f"{self.partition.name}=*")

    def is_empty(self) -> bool:
        return not self.partitions()

    def read(self, start: int | None = None, end: int | None = None) -> DataFrame:
        """Read rows in the time range ``[start, end)``, pruning partitions before listing files."""
        if start is None and end is None:
            return self._scan(self.path)
        all_partitions = selected = self.partitions()
        time_col = F.col(self.spec.time)
        time_filter = F.lit(True)
        if start is not None:
            selected = [
                name for name in selected if self.partition.span(name).last >= start
            ]
            time_filter &= time_col >= instant(start)
        if end is not None:
            selected = [
                name for name in selected if self.partition.span(name).first < end
            ]
            time_filter &= time_col < instant(end)
        return (
            self._scan_partitions(selected) if all_partitions else self._scan(self.path)
        ).filter(time_filter)

    def read_spans(self, spans: Iterable[TimeSpan]) -> DataFrame:
        """Read the rows in the given non-overlapping time spans."""
        dfs = [self.read(span.first, span.last + 1) for span in spans]
        return reduce(DataFrame.unionByName, dfs or [self.read_files([])])

    def read_files(self, files: Iterable[str]) -> DataFrame:
        """Read a subset of the files listed by ``read().inputFiles()``."""
        return self._scan(*map(unquote, files))

    def has_partial_append(self) -> bool:
        """Return whether an in-progress or failed append may be only partially visible."""
        return self.folder.holds(f"{_STAGING}/{_APPEND}-*/{_READY}")

    def time_span(self) -> TimeSpan:
        """Return the min and max stored time, scanning only the first and last partitions."""
        names = sorted(self.partitions(), key=self.partition.span)
        df = self._scan_partitions({names[0], names[-1]}) if names else self.read()
        return time_span(df, self.spec.time)

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream, oldest files first."""
        # By default the source ignores files more than a week older than the newest it has seen.
        options = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
        reader = self.spark.readStream.schema(self.spec.ddl).options(**options)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if self.folder.is_file():
            # The file source requires a directory or a glob, so match a single file with a glob.
            return reader.parquet(f"{self.path[:-1]}[{self.path[-1]}]")
        return reader.parquet(self.path)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without deduplicating. Missing non-key columns are written as null."""
        self._stage_and_publish(df, _APPEND)

    def append_new(self, df: DataFrame) -> None:
        """Append only the rows whose key is not already stored, so that retries are idempotent."""
        self.recover()
        if self.is_empty():
            self.append(df)
            return
        with cached(df) as df:
            affected_partitions, in_key_range = self._extent(df)
            if affected_partitions:
                existing_df = self._scan_partitions(
                    affected_partitions & set(self.partitions())
                ).filter(in_key_range)
                self.append(df.join(existing_df, list(self.spec.key), "left_anti"))

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df`` by key, reading and rewriting only the affected partitions."""
        self.recover()
        if self.is_empty():
            self.append(df)
            return
        with cached(df) as df:
            affected_partitions, _ = self._extent(df)
            if affected_partitions:
                existing_df = self._scan_partitions(
                    affected_partitions & set(self.partitions())
                )
                unchanged_df = existing_df.join(df, list(self.spec.key), "left_anti")
                self.replace_partitions(
                    unchanged_df.unionByName(df, allowMissingColumns=True)
                )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions that ``df`` has rows for.

        Spark swaps partitions one at a time, so a crash could lose the one being swapped. The new
        data is fully staged first so that ``recover`` can complete an interrupted swap.
        """
        self.recover()
        self._stage_and_publish(df, _APPEND if self.is_empty() else _SWAP)

    def recover(self) -> None:
        """Publish any writes that a previous writer staged but did not complete."""
        if not self.folder.holds(f"{_STAGING}/*/{_READY}"):
            return
        staging_root = self.folder.child(_STAGING)
        for staging_dir in map(staging_root.child, staging_root.names()):
            if staging_dir.holds(_READY):
                self._publish(staging_dir)

    def refresh_catalog(self) -> None:
        """Refresh the catalog so that SQL queries see new files and partitions."""
        if not self.catalog_name:
            return
        num_catalog_partitions = self.spark.sql(
            f"SHOW PARTITIONS {self.catalog_name}"
        ).count()
        if num_catalog_partitions == len(self.partitions()):
            self.spark.catalog.refreshTable(self.catalog_name)
        else:
            self.spark.catalog.recoverPartitions(self.catalog_name)

    def _stage_and_publish(self, df: DataFrame, operation: str) -> None:
        """Write via a private staging directory, since Hadoop committers cannot share one."""
        staging_dir = WorkFolder(self.folder.child(_STAGING), operation)
        try:
            self._write(self._laid_out(df), staging_dir.path, "append")
        except Exception:
            staging_dir.remove()
            raise
        staging_dir.mark(_READY)
        self._publish(staging_dir)
        staging_dir.remove()

    def _publish(self, staging_dir: Folder) -> None:
        if staging_dir.path.rpartition("/")[2].startswith(_APPEND):
            staging_dir.move_partition_files(self.folder)
        else:
            schema = f"{self.spec.ddl}, {self.partition.ddl}"
            staged_df = self.spark.read.schema(schema).parquet(staging_dir.path)
            self._write(self._sorted(staged_df), self.path, "overwrite")
        staging_dir.rename_marker(_READY, _PUBLISHED)
        self.refresh_catalog()

    def _scan(self, *paths: str) -> DataFrame:
        return (
            self.spark.read.schema(self.spec.ddl)
            .parquet(*paths)
            .drop(self.partition.name)
        )

    def _scan_partitions(self, names: Iterable[str]) -> DataFrame:
        return self._scan(*(f"{self.path}/{name}" for name in sorted(names)))

    def _write(self, df: DataFrame, path: str, mode: str) -> None:
        # A killed job leaves committed task files behind, and Hadoop's committer would publish them
        # along with the output of the next job that has the same attempt ID.
        options = {
            _ATTEMPT_ID_KEY: secrets.randbits(31),
            "partitionOverwriteMode": "dynamic",
        }
        with temporary_settings(df.sparkSession, _WRITE_SETTINGS):
            df.write.partitionBy(self.partition.name).options(**options).mode(
                mode
            ).parquet(path)

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Enforce the table schema and, if needed, rebalance and sort for large, sorted files."""
        input_columns = set(df.columns)
        df = df.selectExpr(
            *(self._stored_value(name, input_columns) for name in self.spec.columns)
        )
        df = df.withColumn(self.partition.name, partition_value(self.spec))
        if self.spec.arrives_in_order:
            return df
        rebalance_key = F.col(self.partition.name)
        if self.spec.columns.get(self.spec.time) == "TIMESTAMP":
            rebalance_key = bucket_start(self.spec.time, _WRITE_BUCKET_DURATION)
        return self._sorted(
            df.withColumn("_lot", rebalance_key).hint("rebalance", "_lot").drop("_lot")
        )

    def _stored_value(self, name: str, input_columns: set[str]) -> str:
        if name in self.spec.key:
            expr = f"coalesce(`{name}`, raise_error('{self.spec.name}.{name} may not be null'))"
        else:
            expr = f"`{name}`" if name in input_columns else "NULL"
        return f"CAST({expr} AS {self.spec.columns[name]}) AS `{name}`"

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(
            self.partition.name, self.spec.time or self.spec.key[0]
        )

    def _extent(self, df: DataFrame) -> tuple[set[str], Column]:
        """Return the partitions that ``df`` covers and a range filter on its timestamp keys."""
        ts_keys = [
            name for name in self.spec.key if self.spec.columns[name] == "TIMESTAMP"
        ]
        partition_values, *ts_ranges = df.agg(
            F.collect_set(partition_value(self.spec)).cast("array<string>"),
            *(
                F.array(F.unix_micros(F.min(name)), F.unix_micros(F.max(name)))
                for name in ts_keys
            ),
        ).first()
        in_key_range = F.lit(True)
        for name, (min_ts, max_ts) in zip(ts_keys, ts_ranges):
            in_key_range &= F.col(name).between(
                instant(min_ts or 0), instant(max_ts or 0)
            )
        return {
            f"{self.partition.name}={value}" for value in partition_values
        }, in_key_range
