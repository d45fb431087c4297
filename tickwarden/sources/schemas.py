"""Explicit schemas for all stored tables. Schema inference is never used."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from tickwarden.functions.numbers import AMOUNT_TYPE, TOTAL_TYPE

MARKET_KEY = ("venue", "symbol")
MARKET_TIME_KEY = ("ts", *MARKET_KEY)
ALERT_KEY = (*MARKET_TIME_KEY, "rule_id")
QUOTE_VALUE_COLUMNS = ("bid_price", "bid_size", "ask_price", "ask_size")
TRADE_VALUE_COLUMNS = ("price", "size", "side")


@dataclass(frozen=True)
class TableSpec:
    """A table's name, columns and SQL types, key and partitioning.

    ``key`` lists the non-nullable columns that writers match on for idempotency. A table is
    partitioned by the UTC date of ``time``, or into a few shards if it has no time column.
    Frequently upserted tables are partitioned ``hourly`` to limit how much each upsert rewrites.
    ``arrives_in_order`` means that rows reach the writer roughly sorted by time, so they can be
    written without a shuffle.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    time: str | None = "ts"
    hourly: bool = False
    arrives_in_order: bool = False

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )


_MARKET_FIELDS = {"venue": "STRING", "symbol": "STRING"}
_MARKET_TIME_FIELDS = {"ts": "TIMESTAMP", **_MARKET_FIELDS}
_QUOTE_FIELDS = dict.fromkeys(QUOTE_VALUE_COLUMNS, AMOUNT_TYPE)
_TRADE_FIELDS = {"price": AMOUNT_TYPE, "size": AMOUNT_TYPE, "side": "STRING"}
_METRIC_FIELDS = {
    "spread_bps": "DOUBLE",
    "depth_10bps_bid": AMOUNT_TYPE,
    "depth_10bps_ask": AMOUNT_TYPE,
    "imbalance": "DOUBLE",
    "freshness_ms": "BIGINT",
}
_SCORE_FIELDS = dict.fromkeys(
    ("liq_score", "vol_score", "infra_score", "composite"), "INT"
)
_ALERT_FIELDS = {
    **_MARKET_TIME_FIELDS,
    "rule_id": "STRING",
    "severity": "STRING",
    "metric": "STRING",
    "value": "DOUBLE",
    "threshold": "DOUBLE",
    "message": "STRING",
    "actions": "ARRAY<STRING>",
}
METRIC_COLUMNS = tuple(_METRIC_FIELDS)
ALERT_COLUMNS = tuple(_ALERT_FIELDS)

# Raw rows have no unique key, and identical rows may be distinct trades. This key identifies
# the source frame, which is what re-ingestion must deduplicate on.
_RAW_RECORD_KEY = ("seq", "received_at", *MARKET_TIME_KEY)

FRAMES = TableSpec(
    "feed_frames",
    {
        "seq": "BIGINT",
        "venue": "STRING",
        "payload": "STRING",
        "received_at": "TIMESTAMP",
    },
    key=("seq",),
    time="received_at",
    arrives_in_order=True,
)
TRADES = TableSpec(
    "raw_trades",
    {
        "seq": "BIGINT",
        **_MARKET_TIME_FIELDS,
        **_TRADE_FIELDS,
        "received_at": "TIMESTAMP",
    },
    key=_RAW_RECORD_KEY,
    arrives_in_order=True,
)
# Ingestion's write schema for the same table. It adds each trade's position within its frame,
# which imported historical data lacks and readers do not need.
INGESTED_TRADES = replace(TRADES, columns={**TRADES.columns, "pos": "INT"})
QUOTES = TableSpec(
    "raw_book_l1",
    {
        "seq": "BIGINT",
        **_MARKET_TIME_FIELDS,
        **_QUOTE_FIELDS,
        "received_at": "TIMESTAMP",
    },
    key=_RAW_RECORD_KEY,
    arrives_in_order=True,
)
QUARANTINE = TableSpec(
    "rejected_records",
    {
        "seq": "BIGINT",
        "pos": "INT",
        "venue": "STRING",
        "reason": "STRING",
        "payload": "STRING",
        "received_at": "TIMESTAMP",
    },
    key=("seq", "pos", "received_at"),
    time="received_at",
    arrives_in_order=True,
)
SUBSCRIPTIONS = TableSpec(
    "subscriptions",
    {"subscription_id": "BIGINT", "venue": "STRING", "symbol_list": "STRING"},
    key=("subscription_id",),
    time=None,
)

# ``id`` is the insertion order of imported historical data. Rows upserted by the builder omit it.
FEATURES = TableSpec(
    "features_1m",
    {"id": "BIGINT", **_MARKET_TIME_FIELDS, **_METRIC_FIELDS},
    key=MARKET_TIME_KEY,
    hourly=True,
)
# The streaming builder stores the source quote of each feature row, and the finalized rows.
CLOSING_QUOTES = TableSpec(
    "closing_quotes",
    {
        "minute": "TIMESTAMP",
        **_MARKET_FIELDS,
        "ts": "TIMESTAMP",
        "seq": "BIGINT",
        **_QUOTE_FIELDS,
    },
    key=("minute", *MARKET_KEY),
    time="minute",
    hourly=True,
)
FINALIZED_FEATURES = replace(FEATURES, name="settled_features", hourly=False)
# Each completed append to FINALIZED_FEATURES, as a range of minutes per venue. A venue's first
# range has a null ``since``.
FINALIZED_RANGES = TableSpec(
    "settled_ranges",
    {"venue": "STRING", "since": "TIMESTAMP", "until": "TIMESTAMP"},
    key=("venue", "until"),
    time="until",
)
# The snapshot builder's state per market: the latest quote and the first and last arrival times.
STANDING_QUOTES = TableSpec(
    "standing_quotes",
    {**QUOTES.columns, "first_arrival": "TIMESTAMP", "last_arrival": "TIMESTAMP"},
    key=MARKET_KEY,
    time=None,
)
SNAPSHOTS = TableSpec(
    "feature_snapshots", {**_MARKET_TIME_FIELDS, **_METRIC_FIELDS}, key=MARKET_TIME_KEY
)
SNAPSHOT_RUNS = TableSpec(
    "snapshot_passes", {"ts": "TIMESTAMP", "rows_inserted": "BIGINT"}, key=("ts",)
)

RULE_SETS = TableSpec(
    "rule_sets",
    {
        "set_id": "BIGINT",
        "saved_at": "TIMESTAMP",
        "lookback_minutes": "INT",
        "min_rows": "INT",
        "cooloff_minutes": "INT",
    },
    key=("set_id",),
    time=None,
)
RULES = TableSpec(
    "risk_rules",
    {
        "entry_id": "BIGINT",
        "set_id": "BIGINT",
        "rule_id": "STRING",
        "description": "STRING",
        "metric": "STRING",
        "op": "STRING",
        "threshold": "DOUBLE",
        "severity": "STRING",
        "actions": "ARRAY<STRING>",
        "scope_venue": "STRING",
        "scope_symbol": "STRING",
    },
    key=("set_id", "entry_id"),
    time=None,
)
ALERTS = TableSpec("risk_events", {"id": "BIGINT", **_ALERT_FIELDS}, key=ALERT_KEY)
# Alert log write schema for jobs whose rules can change. It adds the rule set and the source job.
TRACED_ALERTS = replace(
    ALERTS, columns={**ALERTS.columns, "set_id": "BIGINT", "raised_by": "STRING"}
)
# All alerts fired by the engine cycle, including those that another job had already logged.
ENGINE_ALERTS = TableSpec(
    "engine_alerts",
    {**_ALERT_FIELDS, "set_id": "BIGINT", "feature_ts": "TIMESTAMP"},
    key=ALERT_KEY,
)
ENGINE_RUNS = TableSpec(
    "engine_passes",
    {
        "ts": "TIMESTAMP",
        "set_id": "BIGINT",
        "skipped": "BOOLEAN",
        "markets_checked": "BIGINT",
        "alerts_fired": "BIGINT",
    },
    key=("ts",),
)
SCORES = TableSpec(
    "risk_scores", {**_MARKET_TIME_FIELDS, **_SCORE_FIELDS}, key=MARKET_TIME_KEY
)

# Input tables for the named queries.
INPUT_TABLES = (
    FRAMES,
    TRADES,
    QUOTES,
    SUBSCRIPTIONS,
    FEATURES,
    RULE_SETS,
    RULES,
    ALERTS,
)

# Progress markers for each streaming stage. The downstream stage reads them as a stream.
INGEST_PROGRESS = TableSpec("ingest_progress", {"ts": "TIMESTAMP"}, key=("ts",))
FEATURE_PROGRESS = TableSpec("feature_progress", {"ts": "TIMESTAMP"}, key=("ts",))
ALERT_PROGRESS = TableSpec("alert_progress", {"ts": "TIMESTAMP"}, key=("ts",))

LATEST_QUOTES = TableSpec(
    "quote_board",
    {
        **_MARKET_FIELDS,
        "seq": "BIGINT",
        "ts": "TIMESTAMP",
        **_QUOTE_FIELDS,
        "valid": "BOOLEAN",
    },
    key=MARKET_KEY,
    time=None,
)
FEED_STATUS = TableSpec(
    "feed_status",
    {
        **_MARKET_FIELDS,
        "first_received_at": "TIMESTAMP",
        "last_received_at": "TIMESTAMP",
        "quiet_ms": "BIGINT",
        "silent": "BOOLEAN",
    },
    key=MARKET_KEY,
    time=None,
)
CLOSED_FEED_GAPS = TableSpec(
    "ended_silences",
    {
        **_MARKET_FIELDS,
        "silent_from": "TIMESTAMP",
        "resumed_at": "TIMESTAMP",
        "silent_ms": "BIGINT",
    },
    key=(*MARKET_KEY, "resumed_at"),
    time="resumed_at",
)
DUPLICATE_FRAMES = TableSpec(
    "resent_frames",
    {
        "seq": "BIGINT",
        "venue": "STRING",
        "previous_seq": "BIGINT",
        "gap_ms": "BIGINT",
        "received_at": "TIMESTAMP",
    },
    key=("seq", "received_at"),
    time="received_at",
)
TRADE_FLOW = TableSpec(
    "trade_flow",
    {
        **_MARKET_FIELDS,
        "window_start": "TIMESTAMP",
        "trades": "BIGINT",
        "buy_volume": TOTAL_TYPE,
        "sell_volume": TOTAL_TYPE,
        "flow_imbalance": "DOUBLE",
    },
    key=(*MARKET_KEY, "window_start"),
    time="window_start",
    hourly=True,
)
# ``trade_id`` distinguishes trades within a frame, including identical ones.
OFF_MARKET_TRADES = TableSpec(
    "off_market_trades",
    {
        "seq": "BIGINT",
        **_MARKET_TIME_FIELDS,
        **dict.fromkeys(("price", "size", "low_bid", "high_ask"), AMOUNT_TYPE),
        "trade_id": "BIGINT",
    },
    key=(*MARKET_KEY, "ts", "seq", "trade_id"),
)
# ``standing`` is false for retracted or finalized rows, which are deleted on the next write.
PROVISIONAL_OFF_MARKET_TRADES = replace(
    OFF_MARKET_TRADES,
    name="provisional_off_market_trades",
    columns={**OFF_MARKET_TRADES.columns, "standing": "BOOLEAN"},
    time=None,
)
INCIDENTS = TableSpec(
    "alert_incidents",
    {
        **_MARKET_FIELDS,
        "first_ts": "TIMESTAMP",
        "last_ts": "TIMESTAMP",
        "alerts": "BIGINT",
        "rule_ids": "ARRAY<STRING>",
        "critical": "BOOLEAN",
        "merged_into": "TIMESTAMP",
    },
    key=(*MARKET_KEY, "first_ts"),
    time="first_ts",
)

SCORECARD = TableSpec(
    "daily_scorecard",
    {
        "utc_date": "DATE",
        **_MARKET_FIELDS,
        "quotes": "BIGINT",
        "trades": "BIGINT",
        "volume": TOTAL_TYPE,
        "alerts": "BIGINT",
        "critical_alerts": "BIGINT",
        "feature_rows": "BIGINT",
        "fresh_rows": "BIGINT",
        "avg_spread_bps": "DOUBLE",
    },
    key=("utc_date", *MARKET_KEY),
    time="utc_date",
)
TAPE = TableSpec(
    "replay_tape",
    {
        **_MARKET_FIELDS,
        "tape_no": "BIGINT",
        "kind": "STRING",
        "seq": "BIGINT",
        "ts": "TIMESTAMP",
        **_TRADE_FIELDS,
        **_QUOTE_FIELDS,
    },
    key=(*MARKET_KEY, "tape_no"),
)
LATENCY_SUMMARIES = TableSpec(
    "latency_summaries",
    {"venue": "STRING", "hour_start": "TIMESTAMP", "histogram": "MAP<INT, BIGINT>"},
    key=("venue", "hour_start"),
    time="hour_start",
)
COVERAGE_SUMMARIES = TableSpec(
    "coverage_summaries",
    {
        "venue": "STRING",
        "hour_start": "TIMESTAMP",
        "row_count": "BIGINT",
        "markets": "BINARY",
        "market_seconds": "BINARY",
    },
    key=("venue", "hour_start"),
    time="hour_start",
)
