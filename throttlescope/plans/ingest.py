"""Exactly-once ingestion of tests into the history table.

A batch's tests, IP addresses, rejects and ledger entries are committed atomically in a single
store run. Files recorded in the ledger are skipped by later runs.
"""

from collections.abc import Callable
from itertools import accumulate, groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from throttlescope.operators.frames import (
    with_columns,
    rebalance_for_write,
    project,
    add_missing_columns,
)
from throttlescope.operators.geo import attach_local_time, locate_country
from throttlescope.operators.joins import (
    DIMENSION_BROADCAST_BYTES,
    can_broadcast,
    lookup_join,
)
from throttlescope.operators.logs import DEFAULT_TOOL
from throttlescope.operators.quality import grade_quality, year_month_expr
from throttlescope.plans import numbering, quarantine
from throttlescope.plans.lookups import locating
from throttlescope.plans.warehouse import (
    ARCHIVE_LEDGER,
    BATCH_LEDGER,
    HISTORY,
    IP_LOCATIONS,
    Geography,
)
from throttlescope.runtime import run_concurrently, staged
from throttlescope.sources.archives import (
    list_archive_folder,
    open_archive_files,
    parse_archives,
    pending_contents,
)
from throttlescope.sources.batches import parse_lines
from throttlescope.sources.store import Run, Store, Table

# Approximate bytes per run when ingesting a folder's backlog. An interruption loses only one run.
DELIVERY_BYTES = 2**40

_HISTORY_IMPORTED_KEY = "history_imported"


def import_history(store: Store, tests: DataFrame, geography: Geography) -> None:
    """Seed the history with existing tests, preserving their ids. Repeated calls are no-ops."""
    if store.note(_HISTORY_IMPORTED_KEY):
        return
    if store.versions(HISTORY.name) and not store.read(HISTORY).isEmpty():
        raise ValueError(
            "tests with ids of their own can only be imported into an empty history"
        )
    with store.run() as run:
        run.notes[_HISTORY_IMPORTED_KEY] = True
        run_concurrently(
            store.spark,
            lambda: _write_history(run, tests, geography),
            lambda: numbering.reserve_existing_ids(run, tests),
        )


def import_ledger(store: Store, ledger: DataFrame) -> None:
    """Record archives already processed elsewhere, so that they are not ingested again."""
    with store.run() as run:
        run.save(ARCHIVE_LEDGER, with_columns(ledger, imported=True))


def ingest_archives(
    store: Store, archives: DataFrame, geography: Geography, tool: str = DEFAULT_TOOL
) -> None:
    """Ingest the archives that are not yet in the ledger.

    Corrupt archives count as processed. Those without content stay pending for the next download.
    """
    with pending_contents(archives, store.read(ARCHIVE_LEDGER)) as pending:
        _ingest_pending(store, pending, geography, tool)


def ingest_folder(
    store: Store,
    folder: str,
    geography: Geography,
    tool: str = DEFAULT_TOOL,
    delivery_bytes: int = DELIVERY_BYTES,
) -> None:
    """Ingest or quarantine each new file in a folder. Files in the ledger are never opened."""
    files = list_archive_folder(store.spark, folder, store.read(ARCHIVE_LEDGER))
    batch_ids = (
        total // delivery_bytes for total in accumulate(file.size for file in files)
    )
    for _, batch_files in groupby(
        zip(batch_ids, files, strict=True), key=lambda pair: pair[0]
    ):
        pending = open_archive_files(store.spark, [file for _, file in batch_files])
        _ingest_pending(store, pending, geography, tool)


def append_batches(store: Store, batch_lines: DataFrame, geography: Geography) -> None:
    """Ingest the CSV batches whose `file_name` is not yet in the ledger."""
    pending = lookup_join(
        batch_lines, store.read(BATCH_LEDGER), "file_name", "left_anti"
    )
    parsed = parse_lines(pending).withColumn(
        "line", expr("if(status = 'ok', NULL, line)")
    )
    _ingest(store, parsed, quarantine.line_rejects, BATCH_LEDGER, geography)


def _ingest_pending(
    store: Store, archives: DataFrame, geography: Geography, tool: str
) -> None:
    parsed = parse_archives(archives, tool).filter("state IS DISTINCT FROM 'missing'")
    _ingest(store, parsed, quarantine.archive_rejects, ARCHIVE_LEDGER, geography)


def _ingest(
    store: Store,
    parsed: DataFrame,
    extract_rejects: Callable[[DataFrame], DataFrame],
    ledger: Table,
    geography: Geography,
) -> None:
    """Write a parsed batch's tests and rejects, and record its files in the ledger."""
    with staged(with_columns(parsed, serial=numbering.SERIAL_EXPR)) as batch:
        partition_counts = numbering.count_rows_per_partition(batch)
        if not partition_counts:
            return
        processed_files = batch.select(next(iter(ledger.columns))).distinct()
        with store.run() as run:
            tests = batch.filter("status = 'ok'")
            tests = with_columns(
                tests, test_id=numbering.allocate_ids(run, partition_counts)
            )
            run_concurrently(
                store.spark,
                lambda: _write_history(run, tests, geography),
                lambda: quarantine.add_rejects(run, extract_rejects(batch)),
                lambda: run.save(
                    ledger, add_missing_columns(processed_files, ledger.columns)
                ),
            )


def _write_history(run: Run, tests: DataFrame, geography: Geography) -> None:
    """Geolocate, quality-grade and write tests. Each IP keeps its first assigned country."""
    is_initial_load = not run.store.versions(IP_LOCATIONS.name)
    ranges = geography.country_ranges
    with locating(run, tests, geography) as ip_locations:
        ip_countries = project(ip_locations, "ip", "country_code")
        is_large_initial_load = is_initial_load and not can_broadcast(ip_countries)
        if is_large_initial_load and can_broadcast(ranges, DIMENSION_BROADCAST_BYTES):
            # A range lookup gives the countries just stored without shuffling the whole history.
            geolocated = locate_country(tests.filter("ip IS NOT NULL"), ranges)
        else:
            geolocated = lookup_join(tests, ip_countries, "ip")
        graded = grade_quality(attach_local_time(geolocated, geography.time_zones))
        history_rows = with_columns(
            graded, ingest_run=run.number, month=year_month_expr("date_test")
        )
        run.save(
            HISTORY,
            add_missing_columns(
                rebalance_for_write(history_rows, "month"), HISTORY.columns
            ),
        )
