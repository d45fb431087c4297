"""Generate alerts and risk scores from a stream of feature rows.

A row is processed only if it advances its market's latest timestamp. Duplicate and late rows are
dropped, so written output never has to be retracted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwarden.functions.time import elapsed_micros
from tickwarden.jobs.alerts import append_new_alerts
from tickwarden.operators.lookup import lookup_join
from tickwarden.operators.running import with_running_max
from tickwarden.operators.timeline import Timeline
from tickwarden.plans.evaluation import completed_at
from tickwarden.plans.rules import (
    get_last_firings,
    generate_alerts,
    build_readings,
    with_metric_array,
)
from tickwarden.plans.scores import (
    SCORE_SPAN,
    compute_rolling_scores,
    compute_risk_flags,
)
from tickwarden.sources.rules import RuleBook
from tickwarden.sources.schemas import (
    ALERT_KEY,
    ALERTS,
    MARKET_KEY,
    MARKET_TIME_KEY,
    SCORES,
    TRACED_ALERTS,
)
from tickwarden.sources.scratch import cached, materialise
from tickwarden.sources.tables import write_concurrently
from tickwarden.sources.warehouse import Warehouse
from tickwarden.streaming.runtime import BatchStateStore, Notices, after, start

LIVE_RULE_STREAM = "live_rule_alerts"


def start_alerts(
    features: DataFrame | Notices,
    rules: RuleBook,
    warehouse: Warehouse,
    trigger_interval: int | None = None,
) -> StreamingQuery:
    """Evaluate each new feature row against the latest rule set and append alerts to the log."""
    pinned_rules = rules.pin()
    return _start_alert_stream(
        features, lambda: pinned_rules, warehouse, ALERTS.name, trigger_interval
    )


def start_live_rule_alerts(
    features: DataFrame | Notices,
    rule_store: Warehouse,
    warehouse: Warehouse,
    rule_file_path: str | None = None,
    trigger_interval: int | None = None,
) -> StreamingQuery:
    """Like ``start_alerts``, but evaluate each row against the rule set in effect at its time.

    The saved sets are reloaded for every batch, and cool-offs persist across rule changes.

    If ``rule_file_path`` is given, each batch instead uses that file's current contents, regardless
    of row age. Every edit is saved to ``rule_store`` as a new set; see ``RuleBook.following``.
    """

    def load_rules() -> RuleBook:
        return (
            RuleBook.following(rule_store, rule_file_path)
            if rule_file_path
            else RuleBook.load(rule_store)
        )

    return _start_alert_stream(
        features, load_rules, warehouse, LIVE_RULE_STREAM, trigger_interval
    )


def start_risk_scores(
    features: DataFrame | Notices,
    warehouse: Warehouse,
    trigger_interval: int | None = None,
) -> StreamingQuery:
    """Compute and append rolling risk scores for each new feature row."""
    scores_table = warehouse.create(SCORES)
    latest_row_state, window_state = (
        BatchStateStore(warehouse, SCORES.name, name) for name in ("newest", "recent")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        flags_df = after(
            window_state.before(batch_id),
            compute_risk_flags(
                _drop_out_of_order_rows(batch_df, batch_id, latest_row_state)
            ),
        )
        max_ts_df = flags_df.groupBy(*MARKET_KEY).agg(F.max("ts").alias("front"))
        in_window_df = lookup_join(flags_df, max_ts_df, MARKET_KEY, ("ts",)).filter(
            elapsed_micros("ts", "front") < SCORE_SPAN
        )
        write_concurrently(
            warehouse.spark,
            lambda: scores_table.append_new(
                compute_rolling_scores(flags_df).filter("is_new")
            ),
            lambda: window_state.save(batch_id, in_window_df.drop("front", "is_new")),
        )

    return start(features, warehouse, SCORES.name, process_batch, trigger_interval)


def _start_alert_stream(
    features: DataFrame | Notices,
    load_rules: Callable[[], RuleBook],
    warehouse: Warehouse,
    stream_name: str,
    trigger_interval: int | None,
) -> StreamingQuery:
    alert_log = warehouse.create(TRACED_ALERTS)
    latest_row_state, cooloff_state, alerts_state = (
        BatchStateStore(warehouse, stream_name, name)
        for name in ("newest", "last_fired", "alerts")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rules = load_rules()
        last_fired_df = cooloff_state.before(batch_id)
        readings_df = build_readings(
            _drop_out_of_order_rows(
                with_metric_array(batch_df), batch_id, latest_row_state
            ),
            completed_at(),
            rules,
        )
        # A retried batch reuses its original result, even if the rules have changed since.
        alerts_df = alerts_state.save(
            batch_id, generate_alerts(readings_df, rules, last_fired_df)
        )
        updated_last_fired_df = get_last_firings(
            after(last_fired_df, alerts_df.select(*ALERT_KEY))
        )
        write_concurrently(
            warehouse.spark,
            lambda: append_new_alerts(
                alert_log, alerts_df.withColumn("raised_by", F.lit(stream_name))
            ),
            lambda: cooloff_state.save(batch_id, updated_last_fired_df),
        )

    return start(features, warehouse, stream_name, process_batch, trigger_interval)


def _drop_out_of_order_rows(
    batch_df: DataFrame, batch_id: int, latest_row_state: BatchStateStore
) -> DataFrame:
    """Keep only the rows that are later than every row of the same market with a lower ``id``.

    Each row is compared with the running maximum by timestamp, with ties going to the earliest
    insertion. If the row is later, that maximum becomes its ``previous`` row. Rows without an id
    use their timestamp as the insertion order.
    """
    value_columns = batch_df.drop("id", *MARKET_TIME_KEY).columns
    df = batch_df.withColumn("id", F.coalesce("id", F.unix_micros("ts"))).withColumn(
        "row", F.struct("ts", F.bitwise_not("id").alias("seniority"), *value_columns)
    )
    state_df = latest_row_state.before(batch_id)
    with cached(df) as df:
        timeline = Timeline.of_counter(df, MARKET_KEY, "id")
        df = with_running_max(df, timeline, "previous", F.col("row"), include_own=False)
        if state_df is not None:
            lookup_df = state_df.withColumnRenamed("row", "carried")
            df = lookup_join(
                df, lookup_df, MARKET_KEY, ("id",), "left", table_rows=state_df.count()
            )
            is_state_superseded = "carried IS NULL OR previous.ts > carried.ts"
            df = df.withColumn(
                "previous", F.expr(f"if({is_state_superseded}, previous, carried)")
            )
        in_order_df = materialise(
            df.filter("previous IS NULL OR ts > previous.ts").select(
                *MARKET_KEY, "row", "previous"
            )
        )
    latest_row_state.save(
        batch_id,
        after(state_df, in_order_df)
        .groupBy(*MARKET_KEY)
        .agg(F.max("row").alias("row")),
    )
    return in_order_df.select("*", "row.*").select(
        *MARKET_TIME_KEY, *value_columns, "previous"
    )
