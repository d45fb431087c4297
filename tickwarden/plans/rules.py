"""Evaluate feature rows against rules and generate alerts from the breaches that fire.

Every alerting mode (single pass, replay or streaming) prepares *readings* and passes them to the
functions in this module. A reading is a feature row prepared for rule evaluation. It has:

* ``ts``, the evaluation time, and the row's ``venue``, ``symbol`` and ``feature_ts``;
* ``values``, the five metrics as an array of doubles;
* ``previous``, a struct with the ``ts`` and ``values`` of the market's previous row, or null;
* ``set_id`` and the settings of the rule set active at ``ts``.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.arrays import count_less_than
from tickwarden.functions.limits import COMPARISONS
from tickwarden.functions.numbers import zero_if_null
from tickwarden.functions.time import MINUTE, elapsed_micros, instant
from tickwarden.operators.cooloff import apply_cooloff
from tickwarden.operators.lookup import lookup_join
from tickwarden.operators.running import with_running_max
from tickwarden.operators.timeline import Timeline
from tickwarden.plans.features import current_features
from tickwarden.sources.rules import DEFAULT_SETTINGS, DEFAULT_SEVERITY, RuleBook
from tickwarden.sources.schemas import (
    ALERT_COLUMNS,
    ALERT_KEY,
    MARKET_KEY,
    METRIC_COLUMNS,
    RULES,
)

COOLOFF_KEY = ("rule_id", *MARKET_KEY)

# Description, metric, value, threshold, venue and symbol.
MESSAGE_FORMAT = "%s | %s=%.6f thr=%.6f | %s:%s"

# Field order matters: when two version structs are compared, the greater supersedes the other.
_VERSION_FIELDS = ("saved_at", "set_id", *DEFAULT_SETTINGS, "entry_count")
_VERSION_TYPE = (
    "STRUCT<" + ", ".join(f"{name}: BIGINT" for name in _VERSION_FIELDS) + ">"
)
_WILDCARD = "*"


def with_active_rule_set(df: DataFrame, rules: RuleBook) -> DataFrame:
    """Add ``rule_set``, the ``RuleSet`` active at ``ts`` as a struct, or null if there is none."""
    if rules.versions is None:
        active_sets = _get_rule_sets_as_of(df.select("ts").distinct(), rules.sets)
        return lookup_join(df, active_sets, ("ts",), spread_by=df.columns, how="left")
    sorted_versions = sorted(
        rules.versions, key=lambda version: (version.saved_at, version.set_id)
    )
    versions = F.from_json(
        F.lit(json.dumps([asdict(version) for version in sorted_versions])),
        f"ARRAY<{_VERSION_TYPE}>",
    )
    if rules.pinned or not sorted_versions:
        return df.withColumn("rule_set", F.get(versions, 0))
    saved_count = count_less_than(versions["saved_at"], F.unix_micros("ts") + 1)
    return df.withColumn("rule_set", F.get(versions, saved_count - 1))


def _get_rule_sets_as_of(timestamps: DataFrame, rule_sets: DataFrame) -> DataFrame:
    """Return the latest ``rule_set`` saved at or before each ``ts``."""
    version = F.struct(
        *(F.col(name).cast("long").alias(name) for name in _VERSION_FIELDS)
    )
    events = timestamps.withColumn("is_asked", F.lit(True)).unionByName(
        rule_sets.select(
            instant(F.col("saved_at")).alias("ts"), version.alias("rule_set")
        ),
        allowMissingColumns=True,
    )
    timeline = Timeline.of_series(events, (), "ts", "is_asked")
    active_sets = with_running_max(events, timeline, "rule_set", F.col("rule_set"))
    return active_sets.filter("is_asked").drop("is_asked")


def with_metric_array(features: DataFrame) -> DataFrame:
    """Replace the metric columns with a ``values`` array that rules can index into."""
    values = ", ".join(f"double({name})" for name in METRIC_COLUMNS)
    return features.withColumn("values", F.expr(f"array({values})")).drop(
        *METRIC_COLUMNS
    )


def previous_row_struct() -> Column:
    """Return a feature row as the struct stored in the next reading's ``previous`` column."""
    return F.struct("ts", "values")


def build_readings(
    features: DataFrame, evaluation_ts: Column, rules: RuleBook
) -> DataFrame:
    """Build readings from feature rows that have ``values`` and ``previous``.

    Rows evaluated while no rule is active are dropped. ``previous`` is set to null if it falls
    outside the rule set's lookback, or if the rule set reads only one row per market.
    """
    df = (
        with_active_rule_set(
            features.withColumns({"feature_ts": F.col("ts"), "ts": evaluation_ts}),
            rules,
        )
        .select("*", F.inline(F.array("rule_set")))
        .filter(F.col("entry_count") > 0)
        .withColumn("lookback", F.col("lookback_minutes") * MINUTE)
    )
    keep_previous = (F.col("min_rows") >= 2) & (
        elapsed_micros("previous.ts", "ts") <= F.col("lookback")
    )
    return df.select(
        "ts",
        *MARKET_KEY,
        "feature_ts",
        "values",
        F.when(keep_previous, F.col("previous")).alias("previous"),
        "set_id",
        (F.lit(None).cast("long") if rules.pinned else F.col("saved_at")).alias(
            "in_force_since"
        ),
        "min_rows",
        "lookback",
        (F.col("cooloff_minutes") * MINUTE).alias("cooloff"),
    )


def breaches(readings: DataFrame, rules: RuleBook) -> DataFrame:
    """Return one row per reading and breached rule entry, with ``value`` and ``prev_value``.

    Each reading is joined on two keys: its own symbol and the wildcard. This keeps the lookup an
    equi-join, so market-specific rules add no cost for other markets.
    """
    entries = rules.entries.filter(_entry_validation_error().isNull()).select(
        *("set_id", "entry_id", "rule_id", "metric", "op", "threshold", "scope_venue"),
        _scope_join_key("scope_symbol").alias("scope"),
        _index_of(METRIC_COLUMNS, "metric").alias("metric_no"),
        _index_of(COMPARISONS, "op").alias("op_no"),
    )
    candidates = lookup_join(
        readings.withColumn(
            "scope", F.explode(F.array(F.lit(_WILDCARD), _scope_join_key("symbol")))
        ),
        entries,
        on=("set_id", "scope"),
        spread_by=("ts", *MARKET_KEY),
        table_rows=rules.entry_count,
    )
    value = F.col("value")
    prev_value = F.col("prev_value")
    threshold = F.col("threshold")
    conditions = [
        compare(value, prev_value, threshold) for compare in COMPARISONS.values()
    ]
    return (
        candidates.filter("scope_venue IS NULL OR scope_venue = venue")
        .withColumn("value", F.get("values", "metric_no"))
        .withColumn("prev_value", F.get("previous.values", "metric_no"))
        .filter(_select_by_index(F.col("op_no"), conditions))
    )


def apply_rule_cooloff(
    breaches_df: DataFrame, last_fired: DataFrame | None = None
) -> DataFrame:
    """Drop breaches suppressed by the cool-off. Entries with the same rule id share a timer."""
    return apply_cooloff(
        breaches_df.select(
            *ALERT_KEY, "entry_id", "value", "feature_ts", "cooloff", "in_force_since"
        ),
        Timeline.of_series(breaches_df, COOLOFF_KEY, "ts", "entry_id"),
        F.col("cooloff"),
        holds_since=F.col("in_force_since"),
        last_fired=last_fired,
    )


def format_alerts(firings: DataFrame, rules: RuleBook) -> DataFrame:
    """Format fired breaches as alert rows, with ``set_id`` and ``feature_ts`` appended."""
    message_columns = ("description", "metric", "value", "threshold", *MARKET_KEY)
    return (
        lookup_join(
            firings.select("ts", *MARKET_KEY, "entry_id", "value", "feature_ts"),
            with_defaults(rules.entries),
            on=("entry_id",),
            spread_by=("ts", *MARKET_KEY),
            table_rows=rules.entry_count,
        )
        .withColumn("message", F.format_string(MESSAGE_FORMAT, *message_columns))
        .select(*ALERT_COLUMNS, "set_id", "feature_ts")
    )


def generate_alerts(
    readings: DataFrame, rules: RuleBook, last_fired: DataFrame | None = None
) -> DataFrame:
    """Generate alerts from readings. ``last_fired`` is ``get_last_firings`` of earlier alerts."""
    return format_alerts(
        apply_rule_cooloff(breaches(readings, rules), last_fired), rules
    )


def get_last_firings(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy(*COOLOFF_KEY).agg(F.max("ts").alias("ts"))


def with_defaults(entries: DataFrame) -> DataFrame:
    return entries.withColumns(
        {
            "description": F.coalesce("description", "rule_id"),
            "severity": F.coalesce("severity", F.lit(DEFAULT_SEVERITY)),
            "actions": F.coalesce("actions", F.array()),
        }
    )


def validate_rule_entries(rule_sets: DataFrame, entries: DataFrame) -> DataFrame:
    """Return every saved entry with its defaults, rule set settings and ``problem``, if any."""
    first_occurrences = entries.groupBy("set_id", "rule_id").agg(
        F.min("entry_id").alias("first_use")
    )
    duplicate_error = F.when(F.col("entry_id") > F.col("first_use"), "repeated_id")
    return (
        with_defaults(entries)
        .join(first_occurrences, ["set_id", "rule_id"], "left")
        .join(rule_sets, "set_id", "left")
        .fillna(DEFAULT_SETTINGS)
        .select(
            *RULES.columns,
            *DEFAULT_SETTINGS,
            F.coalesce(_entry_validation_error(), duplicate_error).alias("problem"),
        )
    )


def scope_coverage(features: DataFrame, rules: RuleBook) -> DataFrame:
    """Count the markets and feature rows in each entry's scope; zeros reveal a mistyped scope.

    A scope specifies a venue, a symbol, both or neither, matching the four grouping sets of a cube.
    """
    per_market = (
        current_features(features)
        .groupBy(*MARKET_KEY)
        .agg(
            F.count("*").alias("rows"),
            *(F.count(name).alias(name) for name in METRIC_COLUMNS),
        )
    )
    per_scope = (
        per_market.cube(*MARKET_KEY)
        .agg(
            F.count("*").alias("markets"),
            *(F.sum(n).alias(n) for n in ("rows", *METRIC_COLUMNS)),
        )
        .withColumns({name: _scope_join_key(name) for name in MARKET_KEY})
    )
    keyed_entries = rules.entries.withColumns(
        {name: _scope_join_key(f"scope_{name}") for name in MARKET_KEY}
    )
    return keyed_entries.join(per_scope, list(MARKET_KEY), "left").select(
        "entry_id",
        "rule_id",
        zero_if_null("markets").alias("markets"),
        zero_if_null("rows").alias("feature_rows"),
        zero_if_null(
            F.get(F.array(*METRIC_COLUMNS), _index_of(METRIC_COLUMNS, "metric"))
        ).alias("testable_rows"),
    )


def _entry_validation_error() -> Column:
    """Return the reason an entry can never fire, or null if the entry is valid."""
    is_incomplete = F.expr(
        "rule_id IS NULL OR metric IS NULL OR op IS NULL OR threshold IS NULL"
    )
    return (
        F.when(is_incomplete, "missing_field")
        .when(~F.col("metric").isin(*METRIC_COLUMNS), "unknown_metric")
        .when(~F.col("op").isin(*COMPARISONS), "unknown_op")
    )


def _scope_join_key(column: str) -> Column:
    """Build a non-null join key, prefixing real values so they cannot collide with the wildcard."""
    return F.coalesce(F.concat(F.lit("="), column), F.lit(_WILDCARD))


def _index_of(names: Iterable[str], column: str) -> Column:
    """Return the zero-based index of the column's value in ``names``, or -1 if not found."""
    return (F.array_position(F.lit(list(names)), F.col(column)) - 1).cast("int")


def _select_by_index(index: Column, options: list[Column]) -> Column:
    """Return the option at ``index``. Only the selected option is evaluated."""
    case_expr = F.when(index == 0, options[0])
    for i, option in enumerate(options[1:], start=1):
        case_expr = case_expr.when(index == i, option)
    return case_expr
