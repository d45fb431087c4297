"""Monitor perpetual-futures markets: one command per job, and ``query`` for the reports."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickwarden.functions.time import MINUTE, SECOND, epoch_micros, now_micros
from tickwarden.jobs import alerts, catalog, early_warning, features, reports, system
from tickwarden.plans import models
from tickwarden.plans.features import REFRESH_LOOKBACK
from tickwarden.plans.feeds import DEFAULT_VENUES, Venues
from tickwarden.queries import discover_queries
from tickwarden.session import build_session
from tickwarden.sources.rules import RuleBook, RuleFile, save_rule_set
from tickwarden.sources.schemas import (
    ALERTS,
    FEATURES,
    FRAMES,
    QUOTES,
    TAPE,
    TRADES,
    TableSpec,
)
from tickwarden.sources.tables import Table
from tickwarden.sources.warehouse import DEFAULT_NAMESPACE, Warehouse
from tickwarden.streaming import alerts as alert_streams
from tickwarden.streaming import features as feature_streams
from tickwarden.streaming import (
    feed_monitors,
    incidents,
    ingest,
    live,
    off_market,
    periodic,
)
from tickwarden.streaming import system as system_streams
from tickwarden.streaming.runtime import Notices

STANDARD_RULES = "standard"

_OPTIONS = {
    "--warehouse": dict(required=True, help="folder of the tables to write"),
    "--namespace": dict(
        default=DEFAULT_NAMESPACE, help="catalog namespace (default %(default)s)"
    ),
    "--source": dict(help="folder of the tables to read (default: the warehouse)"),
    "--frames": dict(required=True, help="file or folder of landed frames"),
    "--ticker-venue": dict(
        action="append", help="a venue that sends ticker frames; repeatable"
    ),
    "--book-venue": dict(
        action="append", help="a venue that sends book frames; repeatable"
    ),
    "--rules": dict(
        help=f"a YAML file, '{STANDARD_RULES}', or a folder of saved rule sets"
    ),
    "--as-of": dict(
        type=epoch_micros, help="ISO 8601 time to run as of (default: now)"
    ),
    "--start": dict(type=epoch_micros, help="ISO 8601 start of the range, included"),
    "--end": dict(type=epoch_micros, help="ISO 8601 end of the range, excluded"),
    "--until": dict(
        type=epoch_micros, help="time of the last pass (default: end of the data)"
    ),
    "--lookback-minutes": dict(
        type=int,
        default=REFRESH_LOOKBACK // MINUTE,
        help="how long a closed minute is revised",
    ),
    "--every-seconds": dict(
        type=int, help="keep running at this interval (default: run once)"
    ),
    "--files-per-batch": dict(type=int, help="most files to take into one micro-batch"),
    "--output": dict(
        help="new Parquet folder for the result (default: print its first rows)"
    ),
}
_TABLE_OPTIONS = ("--warehouse", "--namespace", "--source")
_FEED_OPTIONS = ("--frames", "--ticker-venue", "--book-venue")
_CLOCK_OPTIONS = ("--as-of", "--every-seconds")
_STREAM_OPTIONS = ("--every-seconds", "--files-per-batch")


@dataclass(frozen=True)
class Run:
    """A parsed command line, offered as the objects that jobs take."""

    spark: SparkSession
    args: argparse.Namespace

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.warehouse, self.args.namespace)

    @property
    def source(self) -> Warehouse:
        return Warehouse(
            self.spark, self.args.source or self.args.warehouse, namespace=None
        )

    @property
    def frames(self) -> Table:
        return Table(self.spark, FRAMES, self.args.frames)

    @property
    def venues(self) -> Venues:
        ticker = self.args.ticker_venue or ()
        book = self.args.book_venue or ()
        return Venues(tuple(ticker), tuple(book)) if ticker or book else DEFAULT_VENUES

    @property
    def names_rule_file(self) -> bool:
        return (self.args.rules or "").endswith((".yaml", ".yml"))

    @property
    def rule_file(self) -> RuleFile | None:
        if self.args.rules == STANDARD_RULES:
            return RuleFile.standard()
        return (
            RuleFile.read(self.spark, self.args.rules) if self.names_rule_file else None
        )

    @property
    def rule_store(self) -> Warehouse:
        return (
            Warehouse(self.spark, self.args.rules, None)
            if self.args.rules
            else self.source
        )

    @property
    def rules(self) -> RuleBook:
        if rule_file := self.rule_file:
            return RuleBook.from_file(self.spark, rule_file)
        return RuleBook.load(self.rule_store)

    @property
    def live_rules(self) -> tuple[Warehouse, str | None]:
        """Where changing rules are saved, and the file whose edits are followed, if any."""
        if self.args.rules == STANDARD_RULES:
            raise SystemExit(
                "The standard rules never change; save them with save-rules first"
            )
        if self.names_rule_file:
            return self.warehouse, self.args.rules
        return self.rule_store, None

    def current_rules(self) -> RuleBook:
        """The rules for a running job, which a bad edit of their file must not stop."""
        if self.names_rule_file:
            return RuleBook.following(self.warehouse, self.args.rules)
        return self.rules

    @property
    def now(self) -> int:
        return now_micros() if self.args.as_of is None else self.args.as_of

    @property
    def lookback(self) -> int:
        return self.args.lookback_minutes * MINUTE

    @property
    def every(self) -> int | None:
        return self.args.every_seconds and self.args.every_seconds * SECOND

    def stream(self, spec: TableSpec) -> DataFrame | Notices:
        if spec is FEATURES:
            return feature_streams.read_feature_stream(
                self.source, self.args.files_per_batch
            )
        table = self.frames if spec is FRAMES else self.source.table(spec)
        return table.stream(self.args.files_per_batch)

    def once_or_repeatedly(self, job: Callable[[int], object]) -> StreamingQuery | None:
        """Run ``job(now)`` once, or at every interval if one is given."""
        if not self.every:
            job(self.now)
            return None
        if self.args.as_of is not None:
            raise SystemExit("--as-of cannot be combined with --every-seconds")
        return periodic.start_periodic(
            job, self.warehouse, self.args.handler.__name__, self.every
        )

    def deliver(self, result: DataFrame) -> None:
        if self.args.output:
            result.write.parquet(self.args.output)
        else:
            result.show(truncate=False)


Handler = Callable[[Run], StreamingQuery | list[StreamingQuery] | None]
_COMMANDS: dict[Handler, Sequence[str]] = {}


def command(*options: str) -> Callable[[Handler], Handler]:
    """Offer a function as the command of the same name, with its docstring as the help."""

    def register(handler: Handler) -> Handler:
        _COMMANDS[handler] = options
        return handler

    return register


@command(*_TABLE_OPTIONS)
def register_tables(run: Run) -> None:
    """Create the namespace, core tables and view; load the history in --source once."""
    catalog.register_tables(run.warehouse, run.source if run.args.source else None)


@command("--warehouse", "--namespace", *_FEED_OPTIONS, *_STREAM_OPTIONS)
def ingest_frames(run: Run) -> StreamingQuery:
    """Store landed frames as raw trades and quotes, and quarantine bad records."""
    return ingest.start_ingestion(
        run.stream(FRAMES), run.warehouse, run.venues, run.every
    )


@command("--warehouse", "--namespace")
def bootstrap_features(run: Run) -> None:
    """Create the feature table and remove its repeated keys."""
    features.bootstrap_features(run.warehouse)


@command(*_TABLE_OPTIONS, *_CLOCK_OPTIONS, "--lookback-minutes")
def refresh_features(run: Run) -> StreamingQuery | None:
    """Rebuild the last few closed minutes of features."""
    quotes = run.source.table(QUOTES)
    return run.once_or_repeatedly(
        lambda now: features.refresh_features(quotes, run.warehouse, now, run.lookback)
    )


@command(*_TABLE_OPTIONS, "--start", "--end")
def backfill_features(run: Run) -> None:
    """Rebuild the features of a range of time, however late their quotes came."""
    quotes = run.source.table(QUOTES)
    features.backfill_features(quotes, run.warehouse, run.args.start, run.args.end)


@command(*_TABLE_OPTIONS, "--lookback-minutes", *_STREAM_OPTIONS)
def stream_features(run: Run) -> list[StreamingQuery]:
    """Keep the feature table current as quotes arrive, and pass settled minutes on to alerts."""
    quotes = run.source.table(QUOTES)
    shared = (run.warehouse, run.lookback, run.every)
    return [
        feature_streams.start_minute_features(run.stream(QUOTES), *shared),
        feature_streams.start_finalized_features(
            [quotes], *shared, run.args.files_per_batch
        ),
    ]


@command(*_TABLE_OPTIONS, *_CLOCK_OPTIONS)
def snapshot(run: Run) -> StreamingQuery | None:
    """Append a snapshot of every market's newest quote."""
    quotes = run.source.table(QUOTES)
    return run.once_or_repeatedly(
        lambda now: features.take_snapshot(quotes, run.warehouse, now)
    )


@command(*_TABLE_OPTIONS, "--until")
def snapshot_passes(run: Run) -> None:
    """Append the snapshot of every minute that has none yet."""
    features.take_minute_snapshots(
        run.source.table(QUOTES), run.warehouse, run.args.until
    )


@command("--warehouse", "--namespace", "--rules", "--as-of")
def save_rules(run: Run) -> None:
    """Save a rule file as a new rule set, in force from --as-of."""
    rule_file = run.rule_file
    if rule_file is None:
        raise SystemExit(f"--rules must name a YAML file or '{STANDARD_RULES}'")
    print(f"Rule set {save_rule_set(run.warehouse, rule_file, run.now)} is current")


@command(*_TABLE_OPTIONS, "--rules", *_CLOCK_OPTIONS)
def evaluate(run: Run) -> StreamingQuery | None:
    """Run a pass of the risk engine. The rules are read anew for every pass."""
    stored = run.source.table(FEATURES)
    return run.once_or_repeatedly(
        lambda now: alerts.run_alert_pass(stored, run.rules, run.warehouse, now)
    )


@command(*_TABLE_OPTIONS, "--rules", "--until")
def evaluate_passes(run: Run) -> None:
    """Run every thirty-second pass of the risk engine that has not run yet."""
    alerts.run_pending_alert_passes(
        run.source.table(FEATURES), run.rules, run.warehouse, run.args.until
    )


@command(*_TABLE_OPTIONS, "--rules", "--start", "--end")
def replay(run: Run) -> None:
    """Test each stored feature row once against the newest rules."""
    stored = run.source.table(FEATURES)
    alert_log = run.warehouse.create(ALERTS)
    alerts.replay(stored, run.rules.pin(), alert_log, run.args.start, run.args.end)


@command(*_TABLE_OPTIONS, "--rules", *_STREAM_OPTIONS)
def stream_alerts(run: Run) -> StreamingQuery:
    """Raise alerts as feature rows arrive, under the rules as they are at the start."""
    return alert_streams.start_alerts(
        run.stream(FEATURES), run.rules, run.warehouse, run.every
    )


@command(*_TABLE_OPTIONS, "--rules", *_STREAM_OPTIONS)
def stream_live_rule_alerts(run: Run) -> StreamingQuery:
    """Raise alerts as feature rows arrive, following edits of the rule file or new saved sets."""
    store, watched = run.live_rules
    return alert_streams.start_live_rule_alerts(
        run.stream(FEATURES), store, run.warehouse, watched, run.every
    )


@command(*_TABLE_OPTIONS, *_FEED_OPTIONS, "--rules")
def run_all(run: Run) -> None:
    """Turn landed frames into raw tables, features and alerts, in one batch."""
    system.run_all(run.frames.read(), run.rules, run.warehouse, run.venues)


@command(
    *_TABLE_OPTIONS, *_FEED_OPTIONS, "--rules", "--lookback-minutes", *_STREAM_OPTIONS
)
def stream_all(run: Run) -> list[StreamingQuery]:
    """Turn landed frames into raw tables, settled features and alerts, following rule edits."""
    if run.names_rule_file and not run.current_rules().versions:
        raise SystemExit(
            f"{run.args.rules} is unreadable, and no earlier version of it is saved"
        )
    return system_streams.start_all(
        run.stream(FRAMES),
        run.current_rules,
        run.warehouse,
        run.venues,
        run.lookback,
        run.every,
    )


@command(
    *_TABLE_OPTIONS, *_FEED_OPTIONS, "--rules", "--lookback-minutes", *_STREAM_OPTIONS
)
def stream_live(run: Run) -> list[StreamingQuery]:
    """Ingest each venue separately, and alert as each minute closes, following rule edits."""
    frames, (store, watched) = run.stream(FRAMES), run.live_rules
    return live.start_live_monitoring(
        frames,
        store,
        run.warehouse,
        run.venues,
        watched,
        lookback=run.lookback,
        every=run.every,
    )


@command(*_TABLE_OPTIONS, *_STREAM_OPTIONS)
def stream_monitors(run: Run) -> list[StreamingQuery]:
    """Keep the quote board, silences, trade flow, off-market trades, scores and incidents."""
    quotes = run.stream(QUOTES)
    trades = run.stream(TRADES)
    target = run.warehouse
    every = run.every
    return [
        feature_streams.start_latest_quotes(quotes, target, every),
        feed_monitors.start_feed_gap_monitor(quotes, target, every),
        feature_streams.start_trade_flow(trades, target, every=every),
        off_market.start_off_market_check(
            run.source, target, every=every, files_per_batch=run.args.files_per_batch
        ),
        alert_streams.start_risk_scores(run.stream(FEATURES), target, every),
        incidents.start_incidents(run.stream(ALERTS), target, every=every),
    ]


@command("--warehouse", "--namespace", "--frames", *_STREAM_OPTIONS)
def stream_resends(run: Run) -> StreamingQuery:
    """Record the frames that a venue sends twice."""
    return feed_monitors.start_duplicate_monitor(
        run.stream(FRAMES), run.warehouse, every=run.every
    )


@command(*_TABLE_OPTIONS)
def write_reports(run: Run) -> None:
    """Write the risk scores, the daily scorecard and the hourly latency and coverage summaries."""
    reports.write_risk_scores(run.source, run.warehouse)
    reports.write_scorecard(run.source, run.warehouse)
    reports.write_latency_summaries(run.source, run.warehouse)
    reports.write_coverage_summaries(run.source, run.warehouse)


@command(*_TABLE_OPTIONS)
def write_tape(run: Run) -> None:
    """Export trades and quotes as one numbered tape per market."""
    reports.write_tape(run.source, run.warehouse)


@command("--warehouse", "--namespace", "--start", "--end", "--output")
def read_tape(run: Run) -> None:
    """Read a range of time back from the exported tape."""
    run.deliver(run.warehouse.read(TAPE, run.args.start, run.args.end))


@command(*_TABLE_OPTIONS)
def train_warning(run: Run) -> None:
    """Train and save the model that warns of a liquidity breach a minute ahead."""
    early_warning.train(
        models.build_breach_examples(run.source.read(FEATURES)), run.warehouse
    )


@command(*_TABLE_OPTIONS, "--start", "--output")
def score_warning(run: Run) -> None:
    """Score the feature rows from --start on with the saved model."""
    run.deliver(
        early_warning.score(run.source.table(FEATURES), run.warehouse, run.args.start)
    )


def query(run: Run) -> None:
    """Run one of the named queries over a folder of tables."""
    run.deliver(discover_queries()[run.args.name](run.spark, run.args.source))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickwarden", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, such as local[8], unless already given"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(handler: Handler, options: Sequence[str]) -> argparse.ArgumentParser:
        name = handler.__name__.replace("_", "-")
        summary = handler.__doc__
        subparser = commands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(handler=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    for handler, options in _COMMANDS.items():
        add(handler, options)
    queries = add(query, ("--output",))
    queries.add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME", help="%(choices)s"
    )
    queries.add_argument("--source", required=True, help="folder of the tables to read")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    started = args.handler(Run(spark or build_session(args.master), args))
    if started:
        _await_all(started if isinstance(started, list) else [started])


def _await_all(streams: Sequence[StreamingQuery]) -> None:
    """Wait until all streams have ended. If one fails, stop the others and raise its error."""
    try:
        while not all([stream.awaitTermination(timeout=1) for stream in streams]):
            continue
    finally:
        for stream in streams:
            stream.stop()
