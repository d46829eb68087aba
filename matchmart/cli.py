"""Command-line interface. Run `python -m matchmart --help`."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from matchmart.marts.catalog import run_sql
from matchmart.plans import appends, full_refresh, merges, sync
from matchmart.plans.backfill import backfill_windows
from matchmart.plans.pulls import fetch_and_log
from matchmart.plans.standings import StoredStandings
from matchmart.registry import discover_queries
from matchmart.session import build_session
from matchmart.sources import pull, tables
from matchmart.sources.deliveries import get_latest_match_rows
from matchmart.sources.service import FeedClient, HttpFetcher
from matchmart.storage.reclaim import DEFAULT_RETENTION, find_unused
from matchmart.storage.scratch import materialize
from matchmart.storage.warehouse import Warehouse
from matchmart.streaming import loads, monitors, scores

# Read the API key from the environment to keep it out of process lists and shell history.
API_KEY_ENV_VAR = "API_KEY"

# Maps each stream name to its start function and source reader.
STREAMS = {
    "load-responses": (loads.load_responses, tables.stream_responses),
    "append-finished": (loads.append_finished_matches, tables.stream_deliveries),
    "scoreboard": (scores.keep_scoreboard, tables.stream_deliveries),
    "standings": (scores.keep_standings, tables.stream_deliveries),
    "goal-alerts": (scores.announce_goals, tables.stream_deliveries),
    "feed-health": (monitors.watch_feed_health, tables.stream_deliveries),
    "stalled-matches": (monitors.watch_stalled_matches, tables.stream_deliveries),
}

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], None]


def _date_window(text: str) -> pull.DateWindow:
    start, end = text.split(":")
    return date.fromisoformat(start), date.fromisoformat(end)


_OPTIONS = {
    "--warehouse": {"required": True, "help": "the warehouse's root folder"},
    "--data": {"required": True, "help": "a folder of input tables"},
    "--reports": {"required": True, "help": "the folder for the CSV reports"},
    "--source": {
        "required": True,
        "help": "the feed's http(s) address, or a folder of input tables",
    },
    "--leagues": {
        "nargs": "+",
        "default": [pull.DEFAULT_LEAGUE],
        "help": "the leagues to pull",
    },
    "--windows": {
        "nargs": "+",
        "type": _date_window,
        "default": pull.DEFAULT_WINDOWS,
        "metavar": "FROM:TO",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail at an unreadable value instead of storing null",
    },
    "--interval": {
        "help": "keep running and look for input this often, such as '1 minute'"
    },
    "--files-per-batch": {
        "type": int,
        "help": "the most input files in one micro-batch",
    },
    "--output": {
        "help": "write the result to this new folder as Parquet, instead of showing its start"
    },
    "--retention-hours": {
        "type": lambda hours: timedelta(hours=float(hours)),
        "default": DEFAULT_RETENTION,
        "dest": "retention",
        "help": "spare what was written or in use within this time",
    },
    "statement": {"help": "SQL text"},
    "stream": {"choices": STREAMS},
    "query": {
        "choices": discover_queries(),
        "metavar": "query",
        "help": "see the command list-queries",
    },
}
_SOURCE_OPTIONS = ("--source", "--leagues", "--windows")
_COMMANDS: dict[Command, Sequence[str]] = {}


def _register_command(*options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand of the same name, with the given `_OPTIONS` as arguments."""

    def register(function: Command) -> Command:
        _COMMANDS[function] = options
        return function

    return register


def _open_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    return Warehouse(spark, options.warehouse, catalog_prefix="")


def _is_http_url(source: str) -> bool:
    return source.startswith(("http://", "https://"))


def _create_fetcher(spark: SparkSession, source: str) -> pull.Fetcher:
    if not _is_http_url(source):
        return pull.RecordedFetcher(tables.read_responses(spark, source))
    if API_KEY_ENV_VAR not in os.environ:
        raise SystemExit(f"set {API_KEY_ENV_VAR} to the feed's access key")
    return HttpFetcher(FeedClient(source, os.environ[API_KEY_ENV_VAR]))


def _get_leagues(spark: SparkSession, options: Options) -> DataFrame:
    return spark.createDataFrame(options.leagues, "string").toDF("league_id")


def _get_responses(warehouse: Warehouse, options: Options) -> DataFrame:
    """Fetch API responses for the requested leagues and windows, or read all responses from an input directory."""
    spark = warehouse.spark
    if not _is_http_url(options.source):
        return tables.read_responses(spark, options.source)
    requests = pull.plan_requests(_get_leagues(spark, options), options.windows)
    return fetch_and_log(requests, _create_fetcher(spark, options.source), warehouse)


def _write_or_show(result: DataFrame, options: Options) -> None:
    if options.output:
        result.write.parquet(options.output)
    elif result.columns:
        result.show(truncate=False)


@_register_command(*_SOURCE_OPTIONS, "--warehouse", "--reports", "--strict")
def run(spark: SparkSession, options: Options) -> None:
    """Load the feed, build the marts and write the reports."""
    warehouse = _open_warehouse(spark, options)
    full_refresh.run_pipeline(
        _get_responses(warehouse, options), warehouse, options.reports, options.strict
    )


@_register_command(*_SOURCE_OPTIONS, "--warehouse")
def extract_load(spark: SparkSession, options: Options) -> None:
    """Overwrite the raw tables with the feed's documents."""
    warehouse = _open_warehouse(spark, options)
    full_refresh.extract_load(_get_responses(warehouse, options), warehouse)


@_register_command("--warehouse", "--strict")
def transform(spark: SparkSession, options: Options) -> None:
    """Rebuild all marts from the raw tables."""
    warehouse = _open_warehouse(spark, options)
    full_refresh.transform(
        tables.read_warehouse_raw(warehouse), warehouse, options.strict
    )


@_register_command("--warehouse", "--strict")
def resume(spark: SparkSession, options: Options) -> None:
    """Resume an interrupted upsert or mart build."""
    warehouse = _open_warehouse(spark, options)
    sync.finish_sync(warehouse)
    full_refresh.build_missing_marts(
        tables.read_warehouse_raw(warehouse), warehouse, options.strict
    )


@_register_command("--warehouse", "--reports")
def analytics(spark: SparkSession, options: Options) -> None:
    """Write the four reports from the stored marts."""
    full_refresh.write_reports(_open_warehouse(spark, options), options.reports)


@_register_command("statement", "--warehouse", "--output")
def sql(spark: SparkSession, options: Options) -> None:
    """Run SQL on the stored tables, such as analytics.dim_teams and raw.cards, or dim_teams and raw_cards."""
    warehouse = _open_warehouse(spark, options)
    warehouse.publish()
    stored_tables = {
        **tables.under_input_names(warehouse.raw.read_all()),
        **warehouse.marts.read_all(),
    }
    _write_or_show(run_sql(spark, stored_tables, options.statement), options)


@_register_command("--data", "--warehouse")
def import_raw(spark: SparkSession, options: Options) -> None:
    """Initialize the raw tables from an input directory. Its files are shared, so they must not be removed."""
    tables.import_raw(_open_warehouse(spark, options), options.data)


@_register_command("--data", "--warehouse")
def append(spark: SparkSession, options: Options) -> None:
    """Append delivered matches that are not yet in the raw tables."""
    incoming_rows = appends.raw_rows(tables.read_deliveries(spark, options.data))
    appends.append_new_matches(incoming_rows, _open_warehouse(spark, options))


@_register_command("--data", "--warehouse")
def upsert(spark: SparkSession, options: Options) -> None:
    """Upsert the latest delivered versions into all raw tables, the marts and the live players table."""
    deliveries = tables.read_deliveries(spark, options.data)
    warehouse = _open_warehouse(spark, options)
    sync.sync(deliveries, warehouse)
    merges.merge_players(deliveries, warehouse)


@_register_command("--data", "--warehouse")
def refresh_standings(spark: SparkSession, options: Options) -> None:
    """Upsert the latest delivered versions into the raw matches table and update the live standings."""
    latest_matches = materialize(
        get_latest_match_rows(tables.read_deliveries(spark, options.data))
    )
    StoredStandings(_open_warehouse(spark, options)).merge(latest_matches)


@_register_command("--warehouse")
def rebuild_standings(spark: SparkSession, options: Options) -> None:
    """Recompute the standings for all league seasons after another job has changed the raw matches."""
    StoredStandings(_open_warehouse(spark, options)).rebuild()


@_register_command(*_SOURCE_OPTIONS, "--warehouse")
def backfill(spark: SparkSession, options: Options) -> None:
    """Overwrite the raw matches for each league and date window, skipping windows with missing pages."""
    fetcher = _create_fetcher(spark, options.source)
    backfill_windows(
        _get_leagues(spark, options),
        options.windows,
        fetcher,
        _open_warehouse(spark, options),
    ).show()


@_register_command("--data", "--warehouse")
def refresh_seasons(spark: SparkSession, options: Options) -> None:
    """Overwrite the raw matches for each league season in the recorded responses, which must be complete."""
    merges.refresh_league_seasons(
        tables.read_responses(spark, options.data), _open_warehouse(spark, options)
    )


@_register_command("stream", "--data", "--warehouse", "--interval", "--files-per-batch")
def stream(spark: SparkSession, options: Options) -> None:
    """Start or resume a stream."""
    start_stream, read_stream = STREAMS[options.stream]
    input_stream = read_stream(spark, options.data, options.files_per_batch)
    start_stream(
        input_stream, _open_warehouse(spark, options), options.interval
    ).awaitTermination()


@_register_command("--warehouse")
def raise_alarms(spark: SparkSession, options: Options) -> None:
    """Raise stalled-match alarms that are due by wall-clock time, between runs of the stream."""
    monitors.raise_due_alarms(
        _open_warehouse(spark, options), datetime.now(UTC).replace(tzinfo=None)
    )


@_register_command("query", "--data", "--output")
def query(spark: SparkSession, options: Options) -> None:
    """Run one query on an input directory."""
    _write_or_show(discover_queries()[options.query](spark, options.data), options)


@_register_command("--warehouse")
def compact(spark: SparkSession, options: Options) -> None:
    """Compact every table that has multiple files."""
    for schema in _open_warehouse(spark, options).schemas:
        for table in map(schema.table, schema.table_names()):
            if len(table.paths()) > 1:
                table.compact()


@_register_command("--warehouse")
def drop_marts(spark: SparkSession, options: Options) -> None:
    """Drop the mart schema with all its tables."""
    _open_warehouse(spark, options).marts.recreate()


@_register_command("--warehouse", "--retention-hours")
def list_unused(spark: SparkSession, options: Options) -> None:
    """List the size in bytes and path of data left by dropped tables, superseded versions and interrupted writes."""
    for unused in find_unused(_open_warehouse(spark, options), options.retention):
        print(unused.size, unused.path, sep="\t")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="matchmart", description="Football match data on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for function, options in _COMMANDS.items():
        name = function.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        subparser.set_defaults(function=function)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("list-queries", help="Name and describe all queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list-queries":
        for name, function in discover_queries().items():
            print(f"{name:28}{inspect.getdoc(function)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("matchmart").setLevel(logging.INFO)
    options.function(SparkSession.getActiveSession() or build_session(), options)
