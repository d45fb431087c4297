"""Test the physical plan properties that queries need to scale on a large cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from tests.rows import micros_at
from tickwarden.operators.lookup import lookup_join
from tickwarden.plans import feeds
from tickwarden.queries import discover_queries
from tickwarden.session import BROADCAST_ROWS, temporary_settings
from tickwarden.sources.schemas import FRAMES, MARKET_KEY, QUOTES


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan.

    Automatic broadcast joins are disabled so that plans match those for large tables.
    """

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with temporary_settings(spark, settings):
        yield explain


def test_frames_are_parsed_without_a_shuffle(source, plan_of):
    plan = plan_of(feeds.feed_records(source.read(FRAMES)))
    assert "Exchange" not in plan and "EqualTo(venue,alder)" in plan


def test_scans_prune_columns_and_push_down_time_filters(spark, source, plan_of):
    coverage_plan = plan_of(discover_queries()["market_coverage"](spark, source.root))
    assert (
        "ReadSchema: struct<ts:timestamp,venue:string,symbol:string>" in coverage_plan
    )
    range_plan = plan_of(source.read(QUOTES, micros_at(0), micros_at(60)))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(ts,.*LessThan\(ts,", range_plan
    )


@pytest.mark.parametrize(("limit", "shuffled"), [("1000", False), ("3", True)])
def test_lookup_table_is_broadcast_only_below_the_limit(
    spark, source, plan_of, limit, shuffled
):
    quotes_df = source.read(QUOTES)
    with temporary_settings(spark, {BROADCAST_ROWS.name: limit}):
        plan = plan_of(
            lookup_join(
                quotes_df, quotes_df.groupBy(*MARKET_KEY).count(), MARKET_KEY, ("seq",)
            )
        )
    assert bool(re.search("SortMergeJoin .*_salt", plan)) == shuffled
