"""Tests for parsing feed frames into records. Frames are synthetic, many deliberately malformed."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.rows import at, frame, records, table
from tickwarden.plans import books, feeds
from tickwarden.sources.schemas import FRAMES, QUOTE_VALUE_COLUMNS

NOW_MS = round(at(0).timestamp() * 1000)
ABSENT = object()


def _drop_absent_fields(fields: dict) -> dict:
    return {key: value for key, value in fields.items() if value is not ABSENT}


def make_ticker_trade(**overrides):
    data = {
        "s": "ABCUSD",
        "p": "100.5",
        "q": "2",
        "m": True,
        "T": NOW_MS,
        "E": NOW_MS + 1000,
    } | overrides
    return "alder", {"stream": "abcusd@trade", "data": _drop_absent_fields(data)}


def make_ticker_quote(**overrides):
    data = {
        "s": "ØREUSD",
        "b": "1",
        "B": "2",
        "a": "3",
        "A": "4",
        "T": 5,
        "E": NOW_MS,
    } | overrides
    return "alder", {"stream": "øreusd@bookTicker", "data": _drop_absent_fields(data)}


def make_trade_item(**overrides):
    defaults = {"coin": "ABC", "side": "B", "px": "7", "sz": "1", "time": NOW_MS}
    return _drop_absent_fields(defaults | overrides)


def make_trade_list(*items):
    return "birch", {"channel": "trades", "data": list(items)}


def levels(*pairs):
    return [{"px": price, "sz": size, "n": 1} for price, size in pairs]


def book(*sides, time=NOW_MS):
    return "birch", {
        "channel": "l2Book",
        "data": {"coin": "ABC", "time": time, "levels": sides},
    }


def rejected(reason):
    return {"reason": reason}


BIDS = levels(("9", "1"))
ASKS = levels(("11", "1"))
SELL_FLAGS_BY_SIDE = {
    "buy": [None, False, 0, 0.0, "", [], {}],
    "sell": [1, "0", "false"],
}
INVALID_AMOUNTS = (
    "",
    "NaN",
    "Infinity",
    "1,5",
    "9" * 25,
    "1e999999999",
    "x1e-99999",
    True,
    [1],
)
MALFORMED_PAYLOADS = (
    None,
    "",
    "17",
    "[]",
    '{"a": 1',
    '{"a": 1} x',
    '{"a": 1}]',
    "{}, {}",
    "{'a': 1}",
)
MALFORMED_PAYLOADS += ('{"a": 1},"end of payload"',)
TINY_AMOUNTS = {"1e-10000": 0, "-9.9e-999999999": 0, "1" + "0" * 10_000 + "e-10000": 1}
CASES = {
    "a trade": (
        make_ticker_trade(),
        [
            dict(
                kind="trade",
                symbol="abcusd",
                ts=at(0),
                price=100.5,
                size=2,
                side="sell",
            )
        ],
    ),
    "a quote, whose keys differ only by case": (
        make_ticker_quote(),
        [
            dict(symbol="øreusd", ts=at(0), side=None)
            | dict(zip(QUOTE_VALUE_COLUMNS, (1, 2, 3, 4)))
        ],
    ),
    **{
        f"sale flag {flag!r}": (make_ticker_trade(m=flag), [{"side": side}])
        for side, flags in SELL_FLAGS_BY_SIDE.items()
        for flag in flags
    },
    **{
        f"amount ending in {text[-16:]}": (make_ticker_trade(q=text), [{"size": size}])
        for text, size in TINY_AMOUNTS.items()
    },
    "no sale flag": (make_ticker_trade(m=ABSENT), [{"side": "buy"}]),
    "no trade time": (make_ticker_trade(T=ABSENT), [{"ts": at(1)}]),
    "null trade time": (make_ticker_trade(T=None), [{"ts": at(1)}]),
    "quote without send time": (make_ticker_quote(E=ABSENT), [rejected("bad_time")]),
    **{
        f"time {time!r}": (make_ticker_trade(T=time), [rejected("bad_time")])
        for time in (str(NOW_MS), NOW_MS + 0.5, True, 2**62, 10**30)
    },
    "no price": (make_ticker_trade(p=ABSENT, q=None), [{"price": None, "size": None}]),
    "exponents and rounding": (
        make_ticker_trade(p=1.25e-7, q="0.00000000005"),
        [{"price": Decimal("0.000000125"), "size": Decimal("0.0000000001")}],
    ),
    **{
        f"amount {amount!r}": (make_ticker_trade(p=amount), [rejected("bad_number")])
        for amount in INVALID_AMOUNTS
    },
    "a quote's field on a trade": (make_ticker_trade(b="junk"), [{"bid_price": None}]),
    "symbol is a number": (
        make_ticker_trade(s=404, T="x", p="x"),
        [rejected("bad_symbol")],
    ),
    "data is no object": (
        ("alder", {"stream": "x@trade", "data": []}),
        [rejected("bad_symbol")],
    ),
    "a repeated key": (
        ("alder", '{"stream": "x@trade", "data": {"s": "A", "s": "B", "T": 1}}'),
        [{"symbol": "b"}],
    ),
    **{
        f"payload {text!r}": (("birch", text), [rejected("bad_json")])
        for text in MALFORMED_PAYLOADS
    },
    "topic in the wrong case": (("alder", {"stream": "x@Trade", "data": {}}), []),
    "topic of the other venue": (("alder", make_trade_list(make_trade_item())[1]), []),
    "unknown venue": (("cedar", "junk"), []),
    "trades that are no list": (
        ("birch", {"channel": "trades", "data": make_trade_item()}),
        [],
    ),
    "a bad trade spares its neighbours": (
        make_trade_list(
            make_trade_item(time=ABSENT),
            "gap",
            make_trade_item(side=""),
            make_trade_item(sz=None),
            make_trade_item(px=0, time=0),
        ),
        [
            *map(rejected, ("bad_time", "bad_symbol", "bad_side", "bad_number")),
            {"pos": 4, "price": 0, "side": "b"},
        ],
    ),
    "the best level, and the first of a tie": (
        book(
            [None, *levels((9, 1), (10, 2), ("10.0", 9), (12, "bad")), "gap"],
            levels((13, 4), (11, 0), (11, 5)),
        ),
        [
            dict(
                kind="quote",
                bid_price=10,
                bid_size=2,
                ask_price=11,
                ask_size=0,
                price=None,
            )
        ],
    ),
    "one side": (book(BIDS), [rejected("bad_book")]),
    "three sides": (book(BIDS, ASKS, []), [rejected("bad_book")]),
    "an empty side": (book(BIDS, levels(("NaN", 1))), [rejected("bad_book")]),
    "a book at time zero": (book(BIDS, ASKS, time=0), [rejected("bad_time")]),
}


@pytest.fixture(scope="module")
def parsed(spark) -> list[dict]:
    frames = [
        frame(seq, *frame_args) for seq, (frame_args, _) in enumerate(CASES.values())
    ]
    return records(feeds.feed_records(table(spark, FRAMES, frames)), "seq", "pos")


@pytest.mark.parametrize("case", CASES)
def test_parses_frame_into_expected_records(parsed, case):
    _, expected = CASES[case]
    actual = [record for record in parsed if record["seq"] == list(CASES).index(case)]
    assert len(actual) == len(expected)
    for record, fields in zip(actual, expected):
        fields = {"reason": None} | fields
        assert {name: record[name] for name in fields} == fields


def test_venue_names_are_configurable(spark):
    frames_df = table(
        spark,
        FRAMES,
        [frame(1, "cedar", make_ticker_trade()[1]), frame(2, *make_ticker_trade())],
    )
    (record,) = records(feeds.feed_records(frames_df, feeds.Venues(ticker=("cedar",))))
    assert record["venue"] == "cedar"


def test_depth_band_bounds_are_inclusive(spark):
    bids = levels(("99.95", 1), ("99.9", 2), ("99.8999999999", 4))
    asks = levels(("100.05", 1), ("100.1", 2), ("100.1", 8), ("100.1000000001", 4))
    frames_df = table(spark, FRAMES, [frame(1, *book(bids, asks))])
    (depth,) = records(books.compute_depth_near_mid(books.parse_order_books(frames_df)))
    assert (depth["bid_depth"], depth["bid_levels"]) == (3, 2)
    assert (depth["ask_depth"], depth["ask_levels"]) == (11, 3)


def test_orders_walk_the_book_from_the_best_level(spark):
    frames_df = table(
        spark, FRAMES, [frame(1, *book(levels((9, 0)), levels((20, 4), (10, 3))))]
    )
    fills = records(
        books.compute_slippage(books.parse_order_books(frames_df), (5, 50)),
        "side",
        "order_size",
    )
    assert [
        (fill["filled"], fill["avg_price"], fill["worst_price"]) for fill in fills
    ] == [
        (5, 14.0, 20),
        (7, 110 / 7, 20),
        (0, None, None),
        (0, None, None),
    ]
