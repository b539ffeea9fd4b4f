"""Definitions of the warehouse tables that the jobs maintain in a store."""

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from throttlescope import schemas
from throttlescope.operators.intervals import SEGMENT_SCHEMA, build_disjoint_segments
from throttlescope.runtime import run_concurrently
from throttlescope.sources import feeds
from throttlescope.sources.store import Run, Store, Table

HISTORY = Table("history", schemas.HISTORY, cumulative=True, partition_by=("month",))
BATCH_LEDGER = Table("batch_ledger", {"file_name": "string"}, cumulative=True)
QUARANTINE = Table(
    "quarantine", schemas.QUARANTINE, cumulative=True, partition_by=("reason",)
)
IP_LOCATIONS = Table("ip_locations", schemas.IP_LOCATIONS, cumulative=True)

# `imported` is true for archives that were processed before this store was initialized.
ARCHIVE_LEDGER = Table(
    "archive_ledger", {**schemas.ARCHIVE_LEDGER, "imported": "boolean"}, cumulative=True
)

# `is_new` distinguishes addresses merged from registry responses from imported ones.
IP_AS = Table("ip_as", {**schemas.IP_AS, "is_new": "boolean"}, cumulative=True)

COUNTRY_RESULTS = Table(
    "country_results", {**schemas.GRID_CELL, **schemas.COUNTRY_RATES}
)
ISP_RESULTS = Table("isp_results", {**schemas.GRID_CELL, **schemas.ISP_RATES})

WORKING_TABLES = (
    HISTORY,
    ARCHIVE_LEDGER,
    BATCH_LEDGER,
    QUARANTINE,
    IP_LOCATIONS,
    IP_AS,
    COUNTRY_RESULTS,
    ISP_RESULTS,
)

# Each version of an IP range table is stored with the disjoint segments used for lookups.
COUNTRY_SEGMENTS = Table(
    "country_segments",
    {**SEGMENT_SCHEMA, "country_code": "string", "country_name": "string"},
)
CITY_SEGMENTS = Table("city_segments", {**SEGMENT_SCHEMA, "loc_id": "int"})
_SEGMENT_TABLES_BY_FEED = {
    feeds.COUNTRY_RANGES.name: COUNTRY_SEGMENTS,
    feeds.CITY_BLOCKS.name: CITY_SEGMENTS,
}


@dataclass(frozen=True)
class Geography:
    """Lookup tables for resolving a test's country and local time.

    `cities` holds the city blocks, city locations and regions, if available. Instances with the
    same `edition` are guaranteed to geolocate every address identically.
    """

    country_ranges: DataFrame
    time_zones: DataFrame
    cities: tuple[DataFrame, ...] = ()
    edition: str = field(default_factory=lambda: uuid.uuid4().hex)

    @classmethod
    def stored_in(cls, store: Store) -> "Geography":
        city_tables = (CITY_SEGMENTS, feeds.CITY_LOCATIONS.table, feeds.REGIONS.table)
        version_paths = [
            path
            for table in (COUNTRY_SEGMENTS, *city_tables)
            for path in store.versions(table.name)
        ]
        return cls(
            store.read(COUNTRY_SEGMENTS),
            store.read(feeds.TIME_ZONES.table),
            (
                tuple(map(store.read, city_tables))
                if store.versions(CITY_SEGMENTS.name)
                else ()
            ),
            edition=" ".join(path.removeprefix(store.root) for path in version_paths),
        )


def write_edition(run: Run, feed: feeds.Feed, rows: DataFrame) -> DataFrame:
    """Overwrite a lookup table. Return its segments for a range table, otherwise the table."""
    if feed.name not in _SEGMENT_TABLES_BY_FEED:
        return run.write(feed.table, rows)
    segment_table = _SEGMENT_TABLES_BY_FEED[feed.name]
    value_columns = [
        name for name in segment_table.columns if name not in SEGMENT_SCHEMA
    ]
    segments, _ = run_concurrently(
        rows.sparkSession,
        lambda: run.write(segment_table, build_disjoint_segments(rows, value_columns)),
        lambda: run.save(feed.table, rows),
    )
    return segments


def read_isp_tables(store: Store) -> tuple[DataFrame, DataFrame]:
    """Read the `asn_map` and `isp_names` tables."""
    return store.read(feeds.ASN_MAP.table), store.read(feeds.ISP_NAMES.table)


def read_history_since(store: Store, run_number: int) -> DataFrame:
    """Read the tests ingested after `run_number` without listing older directories."""
    return store.read(HISTORY, after_run=run_number).filter(
        f"ingest_run > {run_number}"
    )
