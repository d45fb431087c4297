"""Group streaming alerts into incidents, allowing for out-of-order and arbitrarily late alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwarden.functions.time import (
    DAY,
    bucket_start,
    elapsed_micros,
    instant,
    time_span,
    time_spans,
)
from tickwarden.plans.alert_log import INCIDENT_GAP, INCIDENT_TOTALS, incidents
from tickwarden.sources.schemas import INCIDENTS, MARKET_KEY, MARKET_TIME_KEY
from tickwarden.sources.warehouse import Warehouse
from tickwarden.streaming.runtime import BatchStateStore, after, start


def start_incidents(
    alerts: DataFrame,
    warehouse: Warehouse,
    gap: int = INCIDENT_GAP,
    every: int | None = None,
) -> StreamingQuery:
    """Maintain the incident table. A late alert may extend an existing incident or merge two.

    An incident that is merged into another stays in the table, with ``merged_into`` set to the
    start time of its successor, so that existing links to it still resolve.
    """
    table = warehouse.create(INCIDENTS)
    change_store, extent_store = (
        BatchStateStore(warehouse, INCIDENTS.name, name)
        for name in ("changes", "reaches")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        changes = incidents(batch, gap)
        extents = extent_store.before(batch_id)
        if extents is None:
            extents = _get_incident_extent_by_day(table.read())
        if not table.is_empty():
            first, last = time_span(batch, "ts")
            is_within_gap = (F.col("first_ts") <= instant(last + gap)) & (
                F.col("last_ts") >= instant(first - gap)
            )
            day_spans = time_spans(extents.filter(is_within_gap), "first_ts")
            candidates = table.read_spans(
                span._replace(last=span.last + DAY - 1) for span in day_spans
            )
            changes = _merge_incidents(
                _standing(candidates.filter(is_within_gap)), changes, gap
            )
        # A retried batch reuses its saved result so that alerts are not double-counted.
        changes = change_store.save(batch_id, changes)
        extent_store.save(
            batch_id, _get_incident_extent_by_day(after(extents, changes))
        )
        table.upsert(changes)

    projected_alerts = alerts.select(*MARKET_TIME_KEY, "rule_id", "severity")
    return start(projected_alerts, warehouse, INCIDENTS.name, process_batch, every)


def get_current_incidents(warehouse: Warehouse) -> DataFrame:
    rule_count = F.size("rule_ids").cast("long").alias("rule_count")
    return _standing(warehouse.read(INCIDENTS)).select(
        *MARKET_KEY, "first_ts", "last_ts", "alerts", rule_count, "critical"
    )


def _get_incident_extent_by_day(df: DataFrame) -> DataFrame:
    """Return the latest incident end time in each daily partition, for partition pruning."""
    day = bucket_start("first_ts", DAY).alias("first_ts")
    return df.groupBy(day).agg(F.max("last_ts").alias("last_ts"))


def _standing(df: DataFrame) -> DataFrame:
    return df.filter(F.col("merged_into").isNull()).drop("merged_into")


def _merge_incidents(
    stored_incidents: DataFrame, new_incidents: DataFrame, gap: int
) -> DataFrame:
    """Return the rows to upsert: merged incidents, and redirects for the stored ones they supersede.

    Both inputs have at most one row per market for each ``gap`` interval in the batch's time span.
    """
    market_window = Window.partitionBy(*MARKET_KEY).orderBy("first_ts", "is_stored")
    previous_end = F.max("last_ts").over(
        market_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_start = F.when(
        elapsed_micros(previous_end, "first_ts") <= gap, None
    ).otherwise(F.col("first_ts"))
    sessionized = (
        stored_incidents.withColumn("is_stored", F.lit(True))
        .unionByName(new_incidents.withColumn("is_stored", F.lit(False)))
        .withColumn("start", session_start)
        .withColumn("start", F.max("start").over(market_window))
    )
    merged = sessionized.groupBy(*MARKET_KEY, F.col("start").alias("first_ts")).agg(
        F.max("last_ts").alias("last_ts"),
        *(agg_fn(name).alias(name) for name, agg_fn in INCIDENT_TOTALS.items()),
    )
    superseded = sessionized.filter("is_stored AND first_ts != start").drop("is_stored")
    redirects = superseded.withColumnRenamed("start", "merged_into")
    return merged.unionByName(redirects, allowMissingColumns=True)
