"""Store maintenance jobs. Each uses one or a few runs and can be safely interrupted and rerun."""

from collections import Counter

from pyspark.sql import DataFrame, Row

from throttlescope.operators import geo
from throttlescope.operators.frames import (
    aggregate,
    with_columns,
    deduplicate_by_key,
    rebalance_for_write,
    project,
)
from throttlescope.plans import lookups, publish, sums
from throttlescope.plans.warehouse import (
    HISTORY,
    IP_LOCATIONS,
    WORKING_TABLES,
    Geography,
    write_edition,
)
from throttlescope.runtime import run_concurrently
from throttlescope.schemas import TEST_FIELDS
from throttlescope.sources import feeds
from throttlescope.sources.store import Store

SMALL_FILE_BYTES = 16 * 2**20

# Target size of compacted files, as a multiple of the small-file threshold.
_MERGED_SIZE_FACTOR = 8


def compact(
    store: Store, min_versions: int = 100, small_bytes: int = SMALL_FILE_BYTES
) -> list[str]:
    """Run `compact_history` and compact other cumulative tables with `min_versions`+ versions.

    Table contents are unchanged. Returns the names of the rewritten tables.
    """
    cumulative = (
        t for t in (*WORKING_TABLES, sums.ADDRESS_SUMS) if t.cumulative and t != HISTORY
    )
    fragmented = [
        table for table in cumulative if len(store.versions(table.name)) >= min_versions
    ]
    for table in fragmented:
        with store.run() as run:
            run.replace(table, store.read(table).hint("rebalance", *table.partition_by))
    compacted = [HISTORY] if compact_history(store, small_bytes) else []
    return [table.name for table in (*compacted, *fragmented)]


def compact_history(store: Store, small_bytes: int = SMALL_FILE_BYTES) -> bool:
    """Compact the history until each month has at most one file under `small_bytes`.

    Only partitions containing small files are rewritten. If compaction shrinks the data so much
    that several files are still small, another pass runs. Returns whether anything was compacted.
    """
    passes = 0
    while True:
        partitions = _list_history_partitions(store, small_bytes)
        small_file_counts = Counter()
        for partition in partitions:
            small_file_counts[partition.month] += partition.small_files
        to_compact = [
            p for p in partitions if p.small_files and small_file_counts[p.month] > 1
        ]
        if not to_compact:
            return passes > 0
        _compact_partitions(
            store,
            to_compact,
            set(partitions) - set(to_compact),
            _MERGED_SIZE_FACTOR * small_bytes,
        )
        passes += 1


def read_history_with_file_metadata(store: Store) -> DataFrame:
    """Read the history with each row's file path (`data_file`) and file size (`file_bytes`)."""
    history = store.read(HISTORY)
    if not store.versions(HISTORY.name):
        return with_columns(
            history, data_file="string(NULL)", file_bytes="bigint(NULL)"
        )
    return with_columns(
        history, data_file="_metadata.file_path", file_bytes="_metadata.file_size"
    )


def deduplicate_history(store: Store) -> None:
    """Remove duplicate tests from the history, keeping the row with the lowest `test_id`."""
    deduplicated = deduplicate_by_key(
        store.read(HISTORY), list(TEST_FIELDS), ["test_id"]
    )
    with store.run() as run:
        run.replace(HISTORY, rebalance_for_write(deduplicated, "month"))
        sums.invalidate_sums(run)
        publish.invalidate_clean_csv(run)


def relocate_history(
    store: Store, country_ranges: DataFrame, time_zones: DataFrame
) -> None:
    """Store a new geography edition and use it to geolocate all stored IPs and tests from scratch.

    Lookups run map-side, so neither table is shuffled.
    """
    cities = Geography.stored_in(store).cities
    addresses = store.read(IP_LOCATIONS).select("ip", "first_run")
    tests = store.read(HISTORY).drop("country_code", "local_date_test")
    with store.run() as run:
        segments = write_edition(run, feeds.COUNTRY_RANGES, country_ranges)
        zones = write_edition(run, feeds.TIME_ZONES, time_zones)
        updated_locations = lookups.backfill_locations(
            addresses, Geography(segments, zones, cities), "first_run"
        )
        updated_history = geo.attach_local_time(
            geo.locate_country(tests, segments), zones
        )
        run_concurrently(
            store.spark,
            lambda: run.replace(IP_LOCATIONS, updated_locations),
            lambda: run.replace(HISTORY, updated_history),
        )
        sums.invalidate_sums(run)


def _list_history_partitions(store: Store, small_bytes: int) -> list[Row]:
    """Return the run, month, size and small-file count of each history partition directory."""
    files = project(
        read_history_with_file_metadata(store), "month", "data_file", "file_bytes"
    ).distinct()
    return aggregate(
        with_columns(files, run="split_part(data_file, '/', -3)"),
        ["run", "month"],
        size="sum(file_bytes)",
        small_files=f"count_if(file_bytes < {small_bytes})",
    ).collect()


def _compact_partitions(
    store: Store, to_compact: list[Row], to_retain: set[Row], target_file_bytes: int
) -> None:
    root = f"{store.root}/{HISTORY.name}"
    affected_runs = {partition.run for partition in to_compact}

    def get_path(partition: Row) -> str:
        return f"{root}/{partition.run}" + (
            f"/month={partition.month}" if partition.run in affected_runs else ""
        )

    bytes_per_month = Counter()
    for partition in to_compact:
        bytes_per_month[partition.month] += partition.size
    files_per_month = {
        month: max(size // target_file_bytes, 1)
        for month, size in bytes_per_month.items()
    }
    map_entries = ", ".join(
        f"{month}, {count}" for month, count in files_per_month.items()
    )
    tests = store.read_versions(HISTORY, list(map(get_path, to_compact)))
    bucketed = with_columns(
        tests, file=f"pmod(xxhash64(test_id), map({map_entries})[month])"
    )
    num_partitions = max(
        bytes_per_month.total() // target_file_bytes,
        store.spark.sparkContext.defaultParallelism,
    )
    with store.run() as run:
        retained_paths = sorted(set(map(get_path, to_retain)))
        run.replace(
            HISTORY,
            bucketed.repartition(num_partitions, "month", "file"),
            keeping=retained_paths,
        )
