"""Command-line interface: `python -m throttlescope <command>`."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from throttlescope.operators.frames import create_empty_df
from throttlescope.operators.logs import DEFAULT_TOOL
from throttlescope.operators.quality import PERIODS
from throttlescope.plans import (
    adoption,
    conversion,
    dimensions,
    ingest,
    lookups,
    maintenance,
    publish,
    reconciliation,
    reports,
    weekly,
)
from throttlescope.plans.warehouse import HISTORY, Geography
from throttlescope.queries.catalog import get_queries
from throttlescope.queries.inputs import AS_OF_VARIABLE, resolve_as_of
from throttlescope.runtime import build_session
from throttlescope.schemas import FILE_LINES
from throttlescope.sources import archives, feeds
from throttlescope.sources.lines import read_lines
from throttlescope.sources.store import Store
from throttlescope.sources.tables import Tables
from throttlescope.streaming.ingest import watch_archive_folder


def _init(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create a store and load the lookup files."""
    feed_lines_df = feeds.read_feed_folder(spark, args.feeds)
    dimensions.init_warehouse(Store(spark, args.store), feed_lines_df).show()


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the lookup tables whose feed files have changed."""
    feed_lines_df = feeds.read_feed_folder(spark, args.feeds)
    available_feeds = feeds.list_feeds(spark, args.feeds)
    replaced = dimensions.refresh_dimensions(
        Store(spark, args.store), feed_lines_df, available_feeds
    )
    print("replaced:", ", ".join(replaced) or "nothing")


def _adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import existing history, ledger, network and lookup tables."""
    adoption.import_tables(Store(spark, args.store), Tables(spark, args.tables))


def _weekly(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest new archives and WHOIS responses, then update the results and the open-data CSV."""
    store = Store(spark, args.store)
    whois_df = (
        read_lines(spark, args.replies)
        if args.replies
        else create_empty_df(spark, FILE_LINES)
    )
    weekly.run_weekly(store, args.archives, whois_df, args.as_of, args.tool)
    result_exports = publish.BY_COUNTRY.export, publish.BY_ISP.export
    _print_folders(store, *result_exports, publish.CLEAN_CSV, lookups.LOOKUP_REQUESTS)


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream archives into the store as they land in a folder."""
    store = Store(spark, args.store)
    watch_archive_folder(store, args.archives, args.every, args.tool).awaitTermination()


def _convert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert archives to CSV lines and error lists without modifying the history table."""
    store = Store(spark, args.store)
    conversion.archives_to_csv(
        store, archives.read_archive_folder(spark, args.archives), args.tool
    )
    _print_folders(store, conversion.ARCHIVE_CSV, conversion.ARCHIVE_ERRORS)


def _append(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append tests from CSV files to the history table."""
    store = Store(spark, args.store)
    ingest.append_batches(
        store, read_lines(spark, args.batches), Geography.stored_in(store)
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the history table as clean (17-column) and enriched (25-column) open-data CSVs."""
    store = Store(spark, args.store)
    with store.run() as run:
        publish.update_open_csv(run)
        publish.export_enriched(
            run, reports.read_enriched_history(store, store.read(HISTORY))
        )
    _print_folders(store, publish.CLEAN_CSV, publish.ENRICHED_CSV)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute the report tables."""
    report_df = reports.build_report_from_history(
        Store(spark, args.store), args.period, args.as_of
    )
    report_df.show(truncate=False)


def _extended_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute the distribution tables and hypothesis tests."""
    reports.build_extended_report_from_history(Store(spark, args.store)).show(
        truncate=False
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact small files in the history table and in tables with many appends."""
    print(
        "compacted:",
        ", ".join(maintenance.compact(Store(spark, args.store))) or "nothing",
    )


def _deduplicate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove duplicate tests from the history table."""
    maintenance.deduplicate_history(Store(spark, args.store))


def _relocate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Re-geolocate all stored addresses and tests using a folder's country ranges and time zones."""
    required_feeds = (feeds.COUNTRY_RANGES, feeds.TIME_ZONES)
    available_feeds = feeds.list_feeds(spark, args.feeds)
    if missing := [feed.name for feed in required_feeds if feed not in available_feeds]:
        raise FileNotFoundError(f"{args.feeds} has no file for {', '.join(missing)}")
    feed_lines_df = feeds.read_feed_folder(spark, args.feeds)
    lookup_dfs = (feeds.load_feed(feed_lines_df, feed) for feed in required_feeds)
    maintenance.relocate_history(Store(spark, args.store), *lookup_dfs)


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reconcile every file in a folder against the ledger, history and quarantine tables."""
    archives_df = archives.read_archive_folder(spark, args.archives)
    _write_or_show(
        reconciliation.reconcile_archives(Store(spark, args.store), archives_df),
        args.output,
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a folder of Parquet tables."""
    query = get_queries()[args.name]
    query_kwargs = (
        {"as_of": args.as_of} if "as_of" in inspect.signature(query).parameters else {}
    )
    _write_or_show(query(spark, args.tables, **query_kwargs), args.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _print_folders(store: Store, *names: str) -> None:
    for name in names:
        print(*store.versions(name), sep="\n")


_COMMANDS = {
    "init": (_init, "store", "feeds"),
    "refresh": (_refresh, "store", "feeds"),
    "adopt": (_adopt, "store", "tables"),
    "weekly": (_weekly, "store", "archives", "--replies", "--as-of", "--tool"),
    "watch": (_watch, "store", "archives", "--every", "--tool"),
    "convert": (_convert, "store", "archives", "--tool"),
    "append": (_append, "store", "batches"),
    "export": (_export, "store"),
    "report": (_report, "store", "--period", "--as-of"),
    "extended-report": (_extended_report, "store"),
    "compact": (_compact, "store"),
    "deduplicate": (_deduplicate, "store"),
    "relocate": (_relocate, "store", "feeds"),
    "reconcile": (_reconcile, "store", "archives", "--output"),
    "query": (_query, "name", "tables", "--as-of", "--output"),
}


def _build_parser() -> argparse.ArgumentParser:
    argument_specs = {
        "store": {"help": "root folder of the store"},
        "feeds": {"help": "folder of lookup files, named like country_ranges.csv"},
        "tables": {"help": "folder of input tables, named like probe_tests.parquet"},
        "archives": {"help": "folder whose files, at any depth, are archives"},
        "batches": {"help": "folder of headerless 17-field CSV files"},
        "name": {
            "choices": list(get_queries()),
            "metavar": "name",
            "help": "%(choices)s",
        },
        "--replies": {"help": "folder of saved registry replies"},
        "--as-of": {
            "type": datetime.fromisoformat,
            "default": resolve_as_of(),
            "help": f"UTC time from which periods count (default: ${AS_OF_VARIABLE} or now)",
        },
        "--tool": {
            "default": DEFAULT_TOOL,
            "help": "word after the server in archive names",
        },
        "--every": {"help": 'keep running at this interval, such as "10 minutes"'},
        "--period": {"choices": list(PERIODS), "default": "all_data"},
        "--output": {
            "help": "new folder for the result as Parquet (default: show the first rows)"
        },
    }
    parser = argparse.ArgumentParser(
        prog="throttlescope", description="Measure traffic shaping."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, *argument_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for argument in argument_names:
            subparser.add_argument(argument, **argument_specs[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.handler(SparkSession.getActiveSession() or build_session(), args)
