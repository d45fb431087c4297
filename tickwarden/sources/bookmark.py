"""Job bookmarks for incremental reads of append-only tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from hashlib import blake2b

from pyspark.sql import DataFrame

from tickwarden.sources.folders import Folder
from tickwarden.sources.tables import Table
from tickwarden.sources.warehouse import Warehouse

_BOOKMARK_NAME = "files_read"
_DIGEST_BYTES = 12


@contextmanager
def unread_rows(table: Table, warehouse: Warehouse, job: str) -> Iterator[DataFrame]:
    """Yield the rows from files that ``job`` has not processed yet, regardless of event time.

    The bookmark is committed only when the block exits without an error. A job that fails before
    then receives the same rows again (at-least-once), so it must be idempotent.
    """
    folder = Folder(warehouse.spark, warehouse.checkpoint(job))
    bookmark = (
        folder.child(_BOOKMARK_NAME).read_bytes()
        if folder.holds(_BOOKMARK_NAME)
        else b""
    )
    processed = {
        bookmark[i : i + _DIGEST_BYTES] for i in range(0, len(bookmark), _DIGEST_BYTES)
    }
    files_by_digest = {
        blake2b(file.encode(), digest_size=_DIGEST_BYTES).digest(): file
        for file in table.read().inputFiles()
    }
    yield table.read_files(
        file for digest, file in files_by_digest.items() if digest not in processed
    )
    folder.mark(_BOOKMARK_NAME, b"".join(files_by_digest))
