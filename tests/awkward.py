"""Generate small synthetic test tables covering the edge cases that the schemas allow.

Timestamps and values are sampled from coarse grids, so ties and exact boundary values (five
seconds, three minutes, rule thresholds) are common. The data is skewed, with a third of the rows in
one market. It also contains duplicate rows, may have nulls in any nullable column and spans
midnight.
"""

from __future__ import annotations

import json
from pathlib import Path
from random import Random

from tests.rows import make_alert, at, make_feature, frame, quote, trade, write_table
from tickwarden.sources import schemas

_WEIGHTED_MARKETS = [("alder", "abcusd")] * 3 + [
    ("alder", "øreusd"),
    ("alder", "1000xusd"),
    ("alder", "abc"),
    ("birch", "abc"),
    ("birch", "øre"),
    ("all", "ABC"),
]
_MICROSECOND_IN_SECONDS = 1e-6
_ARRIVAL_DELAYS = [0] * 8 + [
    -0.5,
    0.0005,
    0.0015,
    5,
    180,
    180 + _MICROSECOND_IN_SECONDS,
    235,
    900,
]
_EDGE_CASE_PRICES = [102, "102.01", "99.8001", "100.2001", "100.3", 97, 0, None]
_EDGE_CASE_SPREADS = [10.0, 25.0, 25.5, 60.0, 400.0, 0.0, -5.0, None]
_ACTIONS = [None, [], ["watch"], ["watch", "watch", None], ['{"a": 1}', "halt"]]
_RAW_SECONDS = [s for s in range(2700, 4200, 5) if not 3300 < s < 3320]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    rng = Random(seed)
    tables = {
        schemas.QUOTES.name: _quotes(rng),
        schemas.TRADES.name: _generate_trades(rng),
        schemas.FEATURES.name: _generate_features(rng),
        schemas.ALERTS.name: _generate_alerts(rng),
        schemas.FRAMES.name: _generate_frames(rng),
        schemas.SUBSCRIPTIONS.name: _generate_subscriptions(),
        schemas.RULE_SETS.name: _generate_rule_sets(),
        schemas.RULES.name: _generate_rules(rng),
    }
    for spec in schemas.INPUT_TABLES:
        rng.shuffle(tables[spec.name])
        write_table(output_dir, spec, tables[spec.name])


def _random_market(rng: Random) -> dict:
    return dict(zip(schemas.MARKET_KEY, rng.choice(_WEIGHTED_MARKETS)))


def _generate_arrivals(rng: Random, count: int) -> list[tuple[float, float, dict]]:
    """Return ``(arrival_time, event_time, market)`` tuples sorted by arrival time.

    One venue has a simulated outage of about three minutes.
    """
    arrivals = []
    for _ in range(count):
        arrival_time = rng.choice(_RAW_SECONDS) + rng.choice(
            [0, 0, 0, _MICROSECOND_IN_SECONDS]
        )
        market = _random_market(rng)
        if market["venue"] != "birch" or not 3500 < arrival_time < 3690:
            arrivals.append(
                (arrival_time, arrival_time - rng.choice(_ARRIVAL_DELAYS), market)
            )
    return sorted(arrivals, key=lambda item: item[0])


def _sample_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    """Sample rows to add as duplicates, repeating a few of them many times."""
    return rng.choices(rows, k=60) + rng.choices(rows, k=8) * 30


def _quotes(rng: Random) -> list[dict]:
    rows = []
    for seq, (arrival_time, event_time, market) in enumerate(
        _generate_arrivals(rng, 1500)
    ):
        values = (
            rng.choice(["99.9", "99.875", "100", "100.2", "99"] * 4 + [None, 0, -1]),
            rng.choice([6, 17, 5, "0.0000000001", "123456789012345.6789", 0, -3, None]),
            rng.choice(["100.1", "100.125", "100", "101"] * 4 + [None, 0]),
            rng.choice([2, 3, 5, 50, 0, None]),
        )
        if 3000 <= event_time < 3060:
            values = ("99.9", None, "100.1", 2)
        rows.append(
            quote(3 * seq, event_time, *values, received_at=at(arrival_time), **market)
        )
    future_quote = quote(1, 86_400 * 400, received_at=at(_RAW_SECONDS[0]))
    return [*rows, *_sample_duplicates(rng, rows), future_quote]


def _generate_trades(rng: Random) -> list[dict]:
    rows = [
        trade(
            seq // 2,
            event_time,
            rng.choice([100] * 12 + _EDGE_CASE_PRICES),
            rng.choice([1, 2, "0.0000000003", 40, 0, -1, None]),
            rng.choice(["buy", "sell", "b", "a", "BUY", "unknown", None]),
            received_at=at(arrival_time),
            **market,
        )
        for seq, (arrival_time, event_time, market) in enumerate(
            _generate_arrivals(rng, 900)
        )
    ]
    future_trade = trade(0, 86_400 * 400, received_at=at(_RAW_SECONDS[0]))
    return [
        *rows,
        *_sample_duplicates(rng, rows),
        future_trade,
        trade(9, 2800, symbol="unquoted"),
    ]


def _generate_features(rng: Random) -> list[dict]:
    rows = []
    for i in range(1100):
        minute = i // 14 - rng.choice([0] * 12 + [1, 4])
        minute += rng.choice([0] * 9 + [0.5, 0.01])
        if not 40 <= minute < 47:
            rows.append(
                make_feature(
                    7 * i - 100,
                    minute,
                    rng.choice([2.0, 3.0, 2.5, 4.0] * 6 + _EDGE_CASE_SPREADS),
                    depth_10bps_bid=rng.choice([50, 20, 5, "4.9999999999", 0, None]),
                    depth_10bps_ask=rng.choice([50, 60, 70, 5, 1, -1, None]),
                    imbalance=rng.choice([0.0, 0.1, 0.7, -0.7, -0.71, 3.0, None]),
                    freshness_ms=rng.choice([10, 15, 16, 5000, 5001, 2**40, -3, None]),
                    **_random_market(rng),
                )
            )
    return rows


def _generate_alerts(rng: Random) -> list[dict]:
    return [
        make_alert(
            row_id,
            rng.choice([0, 900, 1200, 3300, 3600, 7200])
            + rng.randrange(0, 420, 60)
            + rng.choice([0, 0, 0, _MICROSECOND_IN_SECONDS]),
            rng.choice(["wide", "wide", "Wide", "thin", "stale"]),
            severity=rng.choice(["warn", "WARN", "info", "Info", "Critical", "page"]),
            value=rng.choice([1.5, None]),
            message=rng.choice(["made up", None]),
            actions=rng.choice(_ACTIONS),
            **(
                _random_market(rng) if row_id % 20 else {"symbol": f"rare{row_id % 60}"}
            ),
        )
        for row_id in range(260)
    ]


def _generate_frames(rng: Random) -> list[dict]:
    def random_amount() -> object:
        valid_amounts = ["99.9", "100", "100.1", 100.125, "1.7e1", 3]
        return rng.choice(valid_amounts * 6 + ["0", "NaN", "", None])

    def random_amounts(keys: str) -> dict:
        return {key: random_amount() for key in keys}

    def maybe_corrupt(record: dict) -> dict:
        if rng.random() < 0.15:
            record[rng.choice(list(record))] = rng.choice([None, "", 0, "x", [], 1.5])
        if rng.random() < 0.05:
            del record[rng.choice(list(record))]
        return record

    def random_levels() -> list:
        levels = [
            {"px": random_amount(), "sz": random_amount()}
            for _ in range(rng.choice([0, 1, 3, 4, 5, 6]))
        ]
        return levels + rng.choice([[], [], [None], ["gap"]])

    rows = []
    for seq, (arrival_time, event_time, market) in enumerate(
        _generate_arrivals(rng, 500)
    ):
        symbol = market["symbol"].upper()
        event_ms = round(at(event_time).timestamp() * 1000)
        is_sell = rng.choice([True, False, 1, "0"])
        alder_data = {"s": symbol, "E": event_ms, "T": event_ms - 1, "m": is_sell}
        birch_data = {
            "coin": symbol,
            "time": event_ms,
            "side": "B",
            "px": random_amount(),
            "sz": random_amount(),
        }
        messages_by_venue = {
            "alder": [
                {
                    "stream": "x@trade",
                    "data": maybe_corrupt(alder_data | random_amounts("pq")),
                },
                *[
                    {
                        "stream": "x@bookTicker",
                        "data": maybe_corrupt(alder_data | random_amounts("bBaA")),
                    }
                ]
                * 2,
            ],
            "birch": [
                {
                    "channel": "trades",
                    "data": [maybe_corrupt(dict(birch_data)), "gap", birch_data],
                },
                {
                    "channel": "l2Book",
                    "data": maybe_corrupt(
                        birch_data | {"levels": [random_levels(), random_levels()]}
                    ),
                },
            ],
        }
        text = json.dumps(
            rng.choice(
                messages_by_venue.get(market["venue"], messages_by_venue["alder"])
            )
        )
        noise = [
            None,
            text[:-9],
            text + "]",
            "[]",
            '{"channel": "ping"}',
            '{"channel": "ping"}',
        ]
        payload = rng.choice([text] * 30 + noise)
        rows.append(frame(10_000 + seq, market["venue"], payload, arrival_time))
    return rows


def _generate_subscriptions() -> list[dict]:
    symbol_lists = [
        ("alder", " AbcUsd,\tØREUSD\n,, abcusd"),
        ("alder", "abcusd,ghost"),
        ("birch", None),
    ]
    symbol_lists += [("Birch", "abc"), ("all", "abc"), ("all", "")]
    return [
        {"subscription_id": subscription_id, "venue": venue, "symbol_list": symbol_list}
        for subscription_id, (venue, symbol_list) in enumerate(symbol_lists)
    ]


def _generate_rule_sets() -> list[dict]:
    versions = [
        (1, 300, None, None, None),
        (2, 1200, 9, 1, 10),
        (3, 1815, 2, 0, 3),
        (4, 2100, 5, 2, 3),
        (5, 2100, 10, 3, 0),
        (6, 3000, 5, 2, 3),
        (8, 3900, 3, 2, 7),
        (9, 3310, None, 2, None),
    ]
    columns = schemas.RULE_SETS.columns
    return [
        dict(zip(columns, (set_id, at(time), *rest)))
        for set_id, time, *rest in versions
    ]


def _generate_rules(rng: Random) -> list[dict]:
    rule_definitions = [
        ("wide", "spread_bps", ">", 25.0, None, None),
        ("wide", "spread_bps", ">=", 4.0, "alder", None),
        ("thin", "depth_10bps_bid", "<", 5.0, None, None),
        ("floor", "depth_10bps_ask", "<=", 5.0, "birch", "abc"),
        ("lean", "imbalance", "abs>", 0.7, None, "abcusd"),
        ("swing", "freshness_ms", "pct_change>", 50.0, None, None),
        ("starred", "spread_bps", ">", 0.0, None, "*"),
        ("odd_metric", "funding", ">", 0.0, None, None),
        ("odd_op", "spread_bps", "==", 2.0, None, None),
        ("no_limit", "spread_bps", ">", None, None, None),
        (None, "spread_bps", ">", 0.0, None, None),
    ]
    fields = ("rule_id", "metric", "op", "threshold", "scope_venue", "scope_symbol")
    return [
        dict(zip(fields, rule))
        | {
            "entry_id": 100 * set_id + i,
            "set_id": set_id,
            "description": rng.choice([None, "", "100% | odd"]),
            "severity": rng.choice([None, "info"]),
            "actions": rng.choice([None, [], ["watch", None]]),
        }
        for set_id in (1, 2, 3, 4, 5, 7, 8, 9)
        for i, rule in enumerate(rule_definitions)
    ]
