"""Parse the venues' JSON frames into trades, quotes and rejected records.

Two message formats are supported. A *ticker* venue sends one trade or one best bid and ask per
frame, under a ``stream`` name. A *book* venue sends lists of trades and full order books, under a
``channel`` name. Parsing is stateless and shuffle-free, so it works in both batch and streaming.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.functions import json
from tickwarden.functions.numbers import zero_if_null
from tickwarden.functions.time import MINUTE, bucket_start
from tickwarden.sources.schemas import (
    INGESTED_TRADES,
    QUARANTINE,
    QUOTE_VALUE_COLUMNS,
    QUOTES,
    TRADE_VALUE_COLUMNS,
)

TRADE, QUOTE = "trade", "quote"
RECORD_COLUMNS = (
    "seq",
    "pos",
    "kind",
    "ts",
    "venue",
    "symbol",
    *TRADE_VALUE_COLUMNS,
    *QUOTE_VALUE_COLUMNS,
)

# Wire format of a ticker venue: the suffix of each stream name, and the key of each field.
TICKER_STREAMS = {TRADE: "@trade", QUOTE: "@bookTicker"}
TICKER_FIELDS = {"symbol": "s", "traded_at": "T", "sent_at": "E", "is_sale": "m"}
TICKER_AMOUNTS = {
    TRADE: {"price": "p", "size": "q"},
    QUOTE: {"bid_price": "b", "bid_size": "B", "ask_price": "a", "ask_size": "A"},
}

# Wire format of a book venue: the name of each channel, and the fields of a trade or a book.
BOOK_CHANNELS = {TRADE: "trades", QUOTE: "l2Book"}
BOOK_RECORD_TYPE = (
    "STRUCT<coin: VARIANT, time: VARIANT, side: VARIANT, px: STRING, sz: STRING,"
    " levels: ARRAY<ARRAY<STRUCT<px: STRING, sz: STRING>>>>"
)

_FRAME_COLUMNS = ("seq", "venue", "payload", "received_at")
_EMPTY_STRUCT_TYPE = "STRUCT<>"


@dataclass(frozen=True)
class Venues:
    """Venue names by message format. Frames from unlisted venues are ignored."""

    ticker: tuple[str, ...] = ()
    book: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not (self.ticker or self.book) or set(self.ticker) & set(self.book):
            raise ValueError("Name at least one venue, and give each a single style")


DEFAULT_VENUES = Venues(ticker=("alder",), book=("birch",))


def parse_frames(frames: DataFrame) -> DataFrame:
    """Parse each JSON payload into a ``document`` column."""
    # By default Spark treats an object with duplicate keys as malformed; keep the last value instead.
    frames.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return frames.withColumn("document", json.parse_object(F.col("payload")))


def feed_records(frames: DataFrame, venues: Venues = DEFAULT_VENUES) -> DataFrame:
    """Return all trades, quotes and malformed frames, with a ``reason`` on rejected records."""
    parsers = ((ticker_records, venues.ticker), (book_records, venues.book))
    parsed_dfs = (
        parse(frames.filter(F.col("venue").isin(*names)))
        for parse, names in parsers
        if names
    )
    return reduce(DataFrame.unionByName, (df.drop("bids", "asks") for df in parsed_dfs))


def filter_accepted(records: DataFrame, kind: str) -> DataFrame:
    return records.filter((F.col("kind") == kind) & F.col("reason").isNull())


def select_accepted_trades(records: DataFrame) -> DataFrame:
    return filter_accepted(records, TRADE).select(*INGESTED_TRADES.columns)


def select_accepted_quotes(records: DataFrame) -> DataFrame:
    return filter_accepted(records, QUOTE).select(*QUOTES.columns)


def select_rejected_records(records: DataFrame) -> DataFrame:
    return records.filter(F.col("reason").isNotNull()).select(*QUARANTINE.columns)


def ticker_records(frames: DataFrame) -> DataFrame:
    """Return one record per trade, quote or malformed frame from a ticker venue."""
    document = F.col("document")
    data = F.col("data")
    kind = F.col("kind")
    record = F.struct(
        _classify_ticker_frame(document).alias("kind"),
        _extract_ticker_fields(document).alias("data"),
    )
    records = _explode_records(
        parse_frames(frames),
        F.when(_classify_ticker_frame(document).isNotNull(), F.array(record)),
    )

    is_trade = kind == TRADE
    raw_amounts = {
        name: F.when(kind == record_kind, data[name])
        for record_kind, names in TICKER_AMOUNTS.items()
        for name in names
    }
    event_time = F.coalesce(
        F.when(is_trade, json.json_null_to_null(data["traded_at"])), data["sent_at"]
    )
    side = F.when(json.is_truthy(data["is_sale"]), "sell").otherwise("buy")
    records = records.withColumns(
        {
            "symbol": F.lower(json.string_value(data["symbol"])),
            "ts": json.parse_epoch_millis(event_time),
            "side": F.when(is_trade, side),
            **{name: json.parse_amount(raw) for name, raw in raw_amounts.items()},
        }
    )
    parse_failures = (
        raw.isNotNull() & F.col(name).isNull() for name, raw in raw_amounts.items()
    )
    return _with_rejection_reason(records, {"bad_number": reduce(or_, parse_failures)})


def book_records(frames: DataFrame) -> DataFrame:
    """Return one record per trade, order book or malformed frame from a book venue.

    Order books keep their valid levels in ``bids`` and ``asks``, in the order they were sent.
    """
    document = F.col("document")
    data = F.col("data")
    kind = F.col("kind")
    channel = json.get_field(document, "channel", "string")

    def tag_with_kind(items: Column, record_kind: str) -> Column:
        kind_col = F.lit(record_kind).alias("kind")
        return F.transform(items, lambda item: F.struct(kind_col, item.alias("data")))

    trades = json.get_field(document, "data", f"ARRAY<{BOOK_RECORD_TYPE}>")
    books = F.array_compact(F.array(json.get_field(document, "data", BOOK_RECORD_TYPE)))
    records = _explode_records(
        parse_frames(frames),
        F.when(channel == BOOK_CHANNELS[QUOTE], tag_with_kind(books, QUOTE)).when(
            channel == BOOK_CHANNELS[TRADE], tag_with_kind(trades, TRADE)
        ),
    )

    is_trade = kind == TRADE
    book_sides = F.when(
        (kind == QUOTE) & (F.array_size(data["levels"]) == 2), data["levels"]
    )
    should_parse_time = is_trade | json.is_truthy(data["time"])
    records = (
        records.withColumns(
            {
                "symbol": F.lower(json.string_value(data["coin"])),
                "ts": json.parse_epoch_millis(F.when(should_parse_time, data["time"])),
                "side": F.lower(json.string_value(F.when(is_trade, data["side"]))),
                "price": json.parse_amount(F.when(is_trade, data["px"])),
                "size": json.parse_amount(F.when(is_trade, data["sz"])),
                "bids": _parse_valid_levels(F.get(book_sides, 0)),
                "asks": _parse_valid_levels(F.get(book_sides, 1)),
            }
        )
        .withColumns(
            {"bid_price": F.array_max("bids.px"), "ask_price": F.array_min("asks.px")}
        )
        .withColumns(
            {
                "bid_size": _size_at_price("bids", "bid_price"),
                "ask_size": _size_at_price("asks", "ask_price"),
            }
        )
    )
    rejection_rules = {
        "bad_side": is_trade & _is_blank("side"),
        "bad_number": is_trade & (F.col("price").isNull() | F.col("size").isNull()),
        "bad_book": ~is_trade
        & (F.col("bid_price").isNull() | F.col("ask_price").isNull()),
    }
    return _with_rejection_reason(records, rejection_rules, "bids", "asks")


def count_frames_by_route(
    frames: DataFrame, venues: Venues = DEFAULT_VENUES
) -> DataFrame:
    """Count frames and bytes per venue, arrival minute and route (trade, quote, ignored or invalid)."""
    document = F.col("document")
    venue = F.col("venue")
    kind = F.when(venue.isin(*venues.ticker), _classify_ticker_frame(document)).when(
        venue.isin(*venues.book), _classify_book_frame(document)
    )
    route = F.coalesce(
        F.when(~json.is_object(document), "invalid"), kind, F.lit("ignored")
    )
    return (
        parse_frames(frames)
        .withColumns(
            {"minute_start": bucket_start("received_at", MINUTE), "route": route}
        )
        .groupBy("venue", "minute_start", "route")
        .agg(
            F.count("*").alias("frames"),
            zero_if_null(F.sum(F.octet_length("payload"))).alias("payload_bytes"),
        )
    )


def profile_fields(frames: DataFrame, venues: Venues = DEFAULT_VENUES) -> DataFrame:
    """Profile each topic's fields by JSON type, with record counts and first and last seen times."""
    document = F.col("document")
    venue = F.col("venue")

    def get_string_field(name: str) -> Column:
        return json.string_value(json.get_field(document, name, "variant"))

    topic = F.when(
        venue.isin(*venues.ticker),
        F.substring_index(get_string_field("stream"), "@", -1),
    ).when(venue.isin(*venues.book), get_string_field("channel"))
    records = F.coalesce(
        json.get_field(document, "data", "ARRAY<MAP<STRING, VARIANT>>"),
        F.array(json.get_field(document, "data", "MAP<STRING, VARIANT>")),
    )
    topic_records = F.array(F.struct(topic.alias("topic"), records.alias("records")))
    return (
        parse_frames(frames)
        .select(
            "venue",
            "received_at",
            F.inline(F.when(json.is_object(document), topic_records)),
        )
        .filter(F.col("topic").isNotNull())
        .select("venue", "topic", "received_at", F.explode("records").alias("record"))
        .select(
            "venue",
            "topic",
            "received_at",
            F.explode("record").alias("field_name", "value"),
        )
        .groupBy(
            "venue",
            "topic",
            "field_name",
            json.json_type(F.col("value")).alias("json_type"),
        )
        .agg(
            F.count("*").alias("record_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def _classify_ticker_frame(document: Column) -> Column:
    stream = json.get_field(document, "stream", "string")
    return F.when(stream.endswith(TICKER_STREAMS[QUOTE]), QUOTE).when(
        stream.endswith(TICKER_STREAMS[TRADE]), TRADE
    )


def _classify_book_frame(document: Column) -> Column:
    channel = json.get_field(document, "channel", "string")
    is_list = json.get_field(
        document, "data", f"ARRAY<{_EMPTY_STRUCT_TYPE}>"
    ).isNotNull()
    is_object = json.get_field(document, "data", _EMPTY_STRUCT_TYPE).isNotNull()
    return F.when((channel == BOOK_CHANNELS[QUOTE]) & is_object, QUOTE).when(
        (channel == BOOK_CHANNELS[TRADE]) & is_list, TRADE
    )


def _extract_ticker_fields(document: Column) -> Column:
    """Extract and rename the fields, since Spark resolves ``b`` and ``B`` case-insensitively."""
    fields = [(name, key, "VARIANT") for name, key in TICKER_FIELDS.items()]
    for amount_fields in TICKER_AMOUNTS.values():
        fields += [(name, key, "STRING") for name, key in amount_fields.items()]
    source_schema = ", ".join(f"{key}: {sql_type}" for _, key, sql_type in fields)
    target_schema = ", ".join(f"{name}: {sql_type}" for name, _, sql_type in fields)
    return json.get_field(document, "data", f"STRUCT<{source_schema}>").cast(
        f"STRUCT<{target_schema}>"
    )


def _explode_records(parsed_frames: DataFrame, records: Column) -> DataFrame:
    """Explode an array of ``(kind, data)``. A malformed frame yields one record with a null kind."""
    record_array = F.when(json.is_object(F.col("document")), records).otherwise(
        F.array(F.lit(None))
    )
    return parsed_frames.select(
        *_FRAME_COLUMNS, F.posexplode(record_array).alias("pos", "record")
    ).select(*_FRAME_COLUMNS, "pos", "record.*")


def _with_rejection_reason(
    records: DataFrame, rules: dict[str, Column], *extra_columns: str
) -> DataFrame:
    """Add the first matching rejection ``reason``, and keep the payload of rejected records only."""
    reason = (
        F.when(F.col("kind").isNull(), "bad_json")
        .when(_is_blank("symbol"), "bad_symbol")
        .when(F.col("ts").isNull(), "bad_time")
    )
    for name, condition in rules.items():
        reason = reason.when(condition, name)
    # The generator blocks predicate pushdown, so downstream filters cannot repeat the parsing.
    output_struct = F.struct(*RECORD_COLUMNS, *extra_columns, reason.alias("reason"))
    return records.select(
        F.inline(F.array(output_struct)), "received_at", "payload"
    ).withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("payload")))


def _is_blank(col_name: str) -> Column:
    return F.coalesce(col_name, F.lit("")) == ""


def _parse_valid_levels(levels: Column) -> Column:
    def parse_level(level: Column) -> Column:
        return F.struct(
            *(json.parse_amount(level[name]).alias(name) for name in ("px", "sz"))
        )

    def is_valid(level: Column) -> Column:
        return level["px"].isNotNull() & level["sz"].isNotNull()

    return F.filter(F.transform(levels, parse_level), is_valid)


def _size_at_price(levels_col: str, price_col: str) -> Column:
    """Return the size of the first level whose price equals ``price_col``."""
    return F.get(
        levels_col,
        (F.array_position(f"{levels_col}.px", F.col(price_col)) - 1).cast("int"),
    )["sz"]
