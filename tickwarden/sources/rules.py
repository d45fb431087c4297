"""Alert rules: the operator-edited YAML file and the tables that store each saved version."""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import cached_property
from importlib import resources
from typing import Any

import yaml
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.functions.numbers import zero_if_null
from tickwarden.functions.time import MILLISECOND, MINUTE, instant
from tickwarden.session import INLINED_RULE_SETS
from tickwarden.sources.folders import Folder
from tickwarden.sources.schemas import RULE_SETS, RULES
from tickwarden.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Defaults for settings that a rule set omits.
DEFAULT_SETTINGS = {"lookback_minutes": 5, "min_rows": 2, "cooloff_minutes": 3}
DEFAULT_SEVERITY = "warn"
DEFAULT_LOOKBACK = DEFAULT_SETTINGS["lookback_minutes"] * MINUTE
DEFAULT_COOLOFF = DEFAULT_SETTINGS["cooloff_minutes"] * MINUTE

# About two thousand years in minutes. Longer durations could overflow when summed.
_MAX_SETTING_VALUE = 10**9

_ENTRY_IDS_PER_SET = 10**9
_ENTRY_FIELDS = tuple(name for name in RULES.columns if name not in RULES.key)


class RuleFileError(ValueError):
    """Raised when text cannot be parsed as a rule file."""


@dataclass(frozen=True)
class RuleSet:
    """A saved version of the rules, with defaults applied."""

    set_id: int
    saved_at: int
    lookback_minutes: int
    min_rows: int
    cooloff_minutes: int
    entry_count: int


@dataclass(frozen=True)
class RuleBook:
    """Saved rule ``sets``, with the columns of ``RuleSet``, and their rule entries.

    Each set is effective from the time it was saved. If the rule book is pinned, the single
    ``chosen`` set, if any, applies to all timestamps instead.
    """

    sets: DataFrame | None
    entry_rows: DataFrame
    chosen: tuple[RuleSet, ...] = ()

    @classmethod
    def load(cls, warehouse: Warehouse) -> RuleBook:
        """Read the rule tables, or return an empty rule book if they do not exist yet."""
        if not all(
            warehouse.table(spec).folder.exists() for spec in (RULE_SETS, RULES)
        ):
            return cls(None, _create_entries_df(warehouse.spark, []))
        return cls.from_tables(warehouse.read(RULE_SETS), warehouse.read(RULES))

    @classmethod
    def from_tables(cls, rule_sets_df: DataFrame, entries_df: DataFrame) -> RuleBook:
        entry_counts_df = entries_df.groupBy("set_id").agg(
            F.count("*").alias("entry_count")
        )
        sets_df = (
            rule_sets_df.withColumn("saved_at", F.unix_micros("saved_at"))
            .join(entry_counts_df, "set_id", "left")
            .fillna({**DEFAULT_SETTINGS, "entry_count": 0})
        )
        return cls(sets_df, entries_df)

    @classmethod
    def from_file(cls, spark: SparkSession, rule_file: RuleFile) -> RuleBook:
        """Build a pinned rule book from a rule file without saving it."""
        version = RuleSet(
            0, 0, **rule_file.settings, entry_count=len(rule_file.entries)
        )
        return cls(None, _create_entries_df(spark, rule_file.numbered(0)), (version,))

    @classmethod
    def following(cls, rule_store: Warehouse, path: str) -> RuleBook:
        """Reload the rule file at ``path``, save it to ``rule_store`` if changed, and pin it.

        Falls back to the last valid set while the file is missing or unreadable.
        """
        try:
            rule_file = RuleFile.read(rule_store.spark, path)
            modified_at = Folder(rule_store.spark, path).modified_millis() * MILLISECOND
        except (FileNotFoundError, Py4JJavaError, RuleFileError) as error:
            log.warning("Keeping the saved rules: %r", error)
        else:
            save_rule_set(rule_store, rule_file, modified_at)
        return cls.load(rule_store).pin()

    def pin(self, versions_back: int = 0) -> RuleBook:
        """Return a rule book pinned to the latest or an earlier set; empty if there is none."""
        if self.pinned:
            return RuleBook(None, self.entry_rows, self.chosen[versions_back:])
        rows = self.sets.orderBy(F.desc("set_id")).offset(versions_back).take(1)
        return RuleBook(
            None, self.entry_rows, tuple(RuleSet(**row.asDict()) for row in rows)
        )

    @property
    def pinned(self) -> bool:
        return self.sets is None

    @cached_property
    def versions(self) -> tuple[RuleSet, ...] | None:
        """The sets ordered by ``set_id``, or None if there are too many to inline as literals."""
        if self.pinned:
            return self.chosen
        limit = INLINED_RULE_SETS.read(self.sets.sparkSession)
        rows = self.sets.orderBy("set_id").take(limit + 1)
        return (
            tuple(RuleSet(**row.asDict()) for row in rows)
            if len(rows) <= limit
            else None
        )

    @property
    def entries(self) -> DataFrame:
        if self.versions is None:
            return self.entry_rows.join(self.sets, "set_id", "left_semi")
        return self.entry_rows.filter(
            F.col("set_id").isin([v.set_id for v in self.versions])
        )

    @property
    def entry_count(self) -> int:
        return self._totals[0]

    @property
    def longest_lookback(self) -> int:
        return max(self._totals[1], 0) * MINUTE

    @property
    def longest_cooloff(self) -> int:
        return max(self._totals[2], 0) * MINUTE

    @cached_property
    def _totals(self) -> tuple[int, int, int]:
        if self.versions is None:
            agg_exprs = (
                F.sum("entry_count"),
                F.max("lookback_minutes"),
                F.max("cooloff_minutes"),
            )
            return self.sets.agg(*agg_exprs).first()
        return (
            sum(version.entry_count for version in self.versions),
            max((version.lookback_minutes for version in self.versions), default=0),
            max((version.cooloff_minutes for version in self.versions), default=0),
        )


@dataclass(frozen=True)
class RuleFile:
    """A parsed rule file: ``defaults`` for the whole set, and a list of ``rules``."""

    settings: dict[str, int]
    entries: list[dict[str, Any]]

    @classmethod
    def parse(cls, text: str | bytes) -> RuleFile:
        """Parse YAML. An empty file has no rules; incomplete rules are kept but never fire."""
        try:
            document = yaml.safe_load(text) or {}
            overrides = document.get("defaults") or {}
            settings = {
                name: (
                    default
                    if overrides.get(name) is None
                    else _parse_setting(name, overrides[name])
                )
                for name, default in DEFAULT_SETTINGS.items()
            }
            return cls(
                settings,
                [_parse_rule_entry(rule) for rule in document.get("rules") or ()],
            )
        except Exception as error:
            # YAML constructors raise many exception types, and none should crash a running job.
            raise RuleFileError(f"Unreadable rule file: {error}") from error

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> RuleFile:
        """Read a rule file from any file system that Spark can access."""
        file = Folder(spark, path)
        if not file.is_file():
            raise FileNotFoundError(path)
        return cls.parse(file.read_bytes())

    @classmethod
    def standard(cls) -> RuleFile:
        """Load the five standard rules bundled with the library."""
        resource = resources.files(__package__).joinpath("standard_rules.yaml")
        return cls.parse(resource.read_text(encoding="utf-8"))

    def numbered(self, set_id: int) -> list[dict[str, Any]]:
        return [
            {
                "entry_id": set_id * _ENTRY_IDS_PER_SET + position,
                "set_id": set_id,
                **entry,
            }
            for position, entry in enumerate(self.entries, start=1)
        ]


def save_rule_set(warehouse: Warehouse, rule_file: RuleFile, saved_at: int) -> int:
    """Save the file as a new version unless it matches the latest, and return its ``set_id``."""
    spark = warehouse.spark
    set_table = warehouse.create(RULE_SETS)
    entry_table = warehouse.create(RULES)
    latest_rules = RuleBook.load(warehouse).pin()
    if _has_same_rules(latest_rules, rule_file):
        return latest_rules.versions[0].set_id

    # Write the entries first so that readers never see a set without them. If writing the set
    # then fails, the next save skips its ID and the orphaned entries are ignored.
    used_ids_df = (
        set_table.read().select("set_id").union(entry_table.read().select("set_id"))
    )
    set_id = used_ids_df.agg(zero_if_null(F.max("set_id"))).first()[0] + 1
    entry_table.append(_create_entries_df(spark, rule_file.numbered(set_id)))
    values = {"set_id": set_id, "saved_at": instant(saved_at), **rule_file.settings}
    set_table.append(
        spark.range(1).withColumns({name: F.lit(v) for name, v in values.items()})
    )
    return set_id


def _has_same_rules(pinned_rules: RuleBook, rule_file: RuleFile) -> bool:
    if not pinned_rules.versions or pinned_rules.entry_count != len(rule_file.entries):
        return False
    if not rule_file.settings.items() <= asdict(pinned_rules.versions[0]).items():
        return False
    stored_rows = (
        pinned_rules.entries.orderBy("entry_id")
        .select(*_ENTRY_FIELDS)
        .take(pinned_rules.entry_count)
    )
    return [row.asDict() for row in stored_rows] == rule_file.entries


def _parse_setting(name: str, value: Any) -> int:
    if not abs(float(value)) <= _MAX_SETTING_VALUE:
        raise ValueError(f"{name} must be a number of at most {_MAX_SETTING_VALUE}")
    return int(value)


def _parse_rule_entry(rule: Mapping[str, Any]) -> dict[str, Any]:
    scope = rule.get("scope") or {}
    threshold = rule.get("threshold")
    if threshold is not None and not math.isfinite(float(threshold)):
        raise ValueError(f"the threshold {threshold} is not a finite number")
    actions = rule.get("actions")
    if actions is not None:
        actions = list(
            map(_to_text, actions if isinstance(actions, list) else [actions])
        )
    return {
        "rule_id": _to_text(rule.get("id")),
        "description": _to_text(rule.get("desc")),
        "metric": _to_text(rule.get("metric")),
        "op": _to_text(rule.get("op")),
        "threshold": None if threshold is None else float(threshold),
        "severity": _to_text(rule.get("severity")),
        "actions": actions,
        "scope_venue": _get_scope_field(scope, "venue"),
        "scope_symbol": _get_scope_field(scope, "symbol"),
    }


def _get_scope_field(scope: Mapping[str, Any], name: str) -> str | None:
    if name in scope and scope[name] is None:
        raise ValueError(f"scope.{name} is empty; leave it out to match every {name}")
    return _to_text(scope.get(name))


def _to_text(value: Any) -> str | None:
    """Pass strings and None through; serialize other values, such as action objects, to JSON."""
    if isinstance(value, str):
        return value.encode(errors="replace").decode()
    return None if value is None else json.dumps(value, default=str)


def _create_entries_df(spark: SparkSession, entries: list[dict[str, Any]]) -> DataFrame:
    entries_col = F.from_json(F.lit(json.dumps(entries)), f"ARRAY<STRUCT<{RULES.ddl}>>")
    return spark.range(0, 1, numPartitions=1).select(F.inline(entries_col))
