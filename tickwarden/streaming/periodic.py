"""Run a batch job on a Spark trigger, for jobs that run on a schedule rather than on new files."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql.streaming import StreamingQuery

from tickwarden.functions.time import now_micros
from tickwarden.sources.warehouse import Warehouse
from tickwarden.streaming.runtime import start

log = logging.getLogger(__name__)


def start_periodic(
    job: Callable[[int], object], warehouse: Warehouse, name: str, every: int
) -> StreamingQuery:
    """Call ``job(now)`` at each interval. Failures are logged and do not stop later runs."""

    def run_job(*_) -> None:
        try:
            job(now_micros())
        except Exception:
            log.exception("A pass of %s failed", name)

    rate_stream = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return start(rate_stream, warehouse, name, run_job, every)
