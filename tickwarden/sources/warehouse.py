"""A directory of tables, each stored at ``<root>/<name>.parquet``, and their catalog entries."""

from __future__ import annotations

import json
from dataclasses import dataclass
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tickwarden.sources.folders import Folder
from tickwarden.sources.schemas import TableSpec
from tickwarden.sources.scratch import create_scratch_dir
from tickwarden.sources.tables import Table

DEFAULT_NAMESPACE = "ops"


@dataclass(frozen=True)
class Warehouse:
    """Tables stored under ``root``. Tables that a job creates are also registered in ``namespace``.

    Without a namespace the catalog is not modified. ``temporary`` makes views session-scoped.
    """

    spark: SparkSession
    root: str
    namespace: str | None = DEFAULT_NAMESPACE
    temporary: bool = False

    @classmethod
    def scratch(cls, spark: SparkSession, registered: bool = False) -> Warehouse:
        """Create an empty warehouse in the shared directory, deleted when the application exits."""
        namespace = f"{DEFAULT_NAMESPACE}_{uuid4().hex}" if registered else None
        return cls(
            spark, create_scratch_dir(spark, "warehouse"), namespace, temporary=True
        )

    def table(self, spec: TableSpec) -> Table:
        """Return a table for reading."""
        return Table(self.spark, spec, f"{self.root}/{spec.name}.parquet")

    def read(
        self, spec: TableSpec, start: int | None = None, end: int | None = None
    ) -> DataFrame:
        return self.table(spec).read(start, end)

    def stream(self, spec: TableSpec, files_per_batch: int | None = None) -> DataFrame:
        return self.table(spec).stream(files_per_batch)

    def create(self, spec: TableSpec) -> Table:
        """Return a writable table, creating any missing directory, namespace or catalog entry."""
        table = self.table(spec)
        folder = table.folder
        if folder.is_file() or folder.holds("*.parquet"):
            raise ValueError(
                f"{table.path} is not partitioned; load it into a new warehouse"
            )
        folder.create()
        if self.namespace:
            table.catalog_name = f"{_quote_identifier(self.namespace)}.{spec.name}"
            self._register(table)
        table.recover()
        return table

    def offer_view(self, table: Table) -> None:
        """Create a view so that a registered table can be queried by its unqualified name."""
        if table.catalog_name:
            name = table.spec.name
            view_clause = (
                f"TEMPORARY VIEW {name}" if self.temporary else f"VIEW default.{name}"
            )
            columns = ", ".join(map(_quote_identifier, table.spec.columns))
            query = f"SELECT {columns} FROM {table.catalog_name}"
            self.spark.sql(f"CREATE OR REPLACE {view_clause} AS {query}")

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this warehouse."""
        return f"{self.root}/checkpoints/{stream_name}"

    def _register(self, table: Table) -> None:
        location = table.folder.uri
        if self.spark.catalog.tableExists(table.catalog_name):
            metadata_json = self.spark.sql(
                f"DESCRIBE EXTENDED {table.catalog_name} AS JSON"
            ).first()[0]
            registered_location = unquote(json.loads(metadata_json)["location"])
            if Folder(self.spark, registered_location).uri != location:
                raise ValueError(
                    f"{table.catalog_name} is registered at {registered_location}"
                )
            return
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(self.namespace)}"
            f" LOCATION {_quote_literal(Folder(self.spark, self.root).child('catalog').uri)}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table.catalog_name} ({table.spec.ddl}) USING parquet"
            f" PARTITIONED BY ({table.partition.ddl}) LOCATION {_quote_literal(location)}"
        )
        if not table.is_empty():
            table.refresh_catalog()


def read_tables(spark: SparkSession, root: str, *specs: TableSpec) -> list[DataFrame]:
    return [Warehouse(spark, root).read(spec) for spec in specs]


def read_table(spark: SparkSession, root: str, spec: TableSpec) -> DataFrame:
    return Warehouse(spark, root).read(spec)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
