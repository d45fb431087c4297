"""Parse and apply the manually entered symbol lists that feed connectors were started with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.numbers import zero_if_null
from tickwarden.operators.lookup import lookup_join
from tickwarden.sources.schemas import MARKET_KEY

_WHITESPACE_CHARS = " \t\r\n"


def explode_subscribed_markets(subscriptions: DataFrame) -> DataFrame:
    """Return one row per subscription and listed market, with symbols trimmed and upper-cased."""
    entries = F.transform(
        F.split("symbol_list", ","),
        lambda entry: F.upper(F.btrim(entry, F.lit(_WHITESPACE_CHARS))),
    )
    symbols = F.array_remove(F.array_distinct(entries), "")
    return subscriptions.select(
        "subscription_id", "venue", F.explode(symbols).alias("symbol")
    )


def filter_subscribed(df: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Filter trades or quotes to subscribed markets, preserving duplicate input rows."""
    subscribed = explode_subscribed_markets(subscriptions).select(
        "venue", F.col("symbol").alias("listed_as")
    )
    return lookup_join(
        df.withColumn("listed_as", F.upper("symbol")),
        subscribed.distinct(),
        on=("venue", "listed_as"),
        spread_by=("seq",),
        how="left_semi",
    ).select(*df.columns)


def subscription_coverage(subscriptions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Reconcile subscriptions with quotes, labelling each market covered, silent or unlisted."""
    subscribed = (
        explode_subscribed_markets(subscriptions)
        .groupBy(*MARKET_KEY)
        .agg(F.count("*").alias("lists"))
    )
    quoted = quotes.groupBy("venue", F.upper("symbol").alias("symbol")).agg(
        F.count("*").alias("quotes"), F.max("ts").alias("last_ts")
    )
    status = (
        F.when(F.col("lists").isNull(), "unlisted")
        .when(F.col("quotes").isNull(), "silent")
        .otherwise("covered")
    )
    return subscribed.join(quoted, list(MARKET_KEY), "full").select(
        *MARKET_KEY,
        zero_if_null("lists").alias("subscription_count"),
        zero_if_null("quotes").alias("quotes"),
        "last_ts",
        status.alias("status"),
    )
