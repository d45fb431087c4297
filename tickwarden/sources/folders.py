"""Directory operations on the session's Hadoop file system: local, HDFS or an object store."""

from __future__ import annotations

from contextlib import suppress
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including the scheme."""
        return self._files.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        statuses = self._files.globStatus(self._location.suffix(f"/{pattern}"))
        if not statuses:
            return []
        # Fetch all paths in a single Py4J call, since a table may have thousands of partitions.
        apache = self.spark._jvm.org.apache
        paths = apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        joined_paths = apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
        parent = statuses[0].getPath().getParent().toString()
        return sorted(f",{joined_paths}".split(f",{parent}/")[1:])

    def holds(self, pattern: str) -> bool:
        return bool(self._files.globStatus(self._location.suffix(f"/{pattern}")))

    def modified_millis(self) -> int:
        return self._files.getFileStatus(self._location).getModificationTime()

    def read_bytes(self) -> bytes:
        """Read the whole file at this path into memory. Intended for small files."""
        stream = self._files.open(self._location)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def mark(self, marker: str, content: bytes = b"") -> None:
        """Write a small marker file to the directory."""
        stream = self._files.create(self._location.suffix(f"/{marker}"))
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename_marker(self, old_name: str, new_name: str) -> None:
        """Rename a marker file, unless a concurrent writer has already renamed it."""
        self._move(
            self._location.suffix(f"/{old_name}"), self._location.suffix(f"/{new_name}")
        )

    def move_partition_files(self, target: Folder) -> None:
        """Move each partition's Parquet files to the matching partition directory in ``target``."""
        for status in (
            self._files.globStatus(self._location.suffix("/*/*.parquet")) or ()
        ):
            file_path = status.getPath()
            *_, partition, file_name = file_path.toString().split("/")
            self._files.mkdirs(target._location.suffix(f"/{partition}"))
            self._move(file_path, target._location.suffix(f"/{partition}/{file_name}"))

    def child(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def _move(self, source, target) -> None:
        with suppress(Py4JJavaError):
            if self._files.rename(source, target):
                return
        if self._files.exists(source):
            raise OSError(f"Could not move {source.toString()} to {target.toString()}")


class WorkFolder(Folder):
    """A new, uniquely named directory owned by this run. Only this folder type can be deleted."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid4().hex}")
        self.create()

    def remove(self) -> None:
        self._files.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._location)
