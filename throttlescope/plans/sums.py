"""Incrementally update the aggregates used to compute the results.

Each test is added to its address's stored sums once, and old tests are not rescanned, so the cost
scales with the amount of changed data. A run retracts and reapplies only the addresses that have
new tests or were still missing a country or network. Trailing periods are recomputed from the few
monthly partitions they cover.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from throttlescope.operators import grid
from throttlescope.operators.frames import aggregate, with_columns, project
from throttlescope.operators.joins import dimension_join, can_broadcast, lookup_join
from throttlescope.operators.networks import get_address_networks, attach_network
from throttlescope.operators.quality import PERIODS, filter_period
from throttlescope.operators.rates import SINGLE_TEST_SUMS, merge_sums, sum_tests
from throttlescope.plans.warehouse import (
    HISTORY,
    IP_AS,
    IP_LOCATIONS,
    read_history_since,
)
from throttlescope.runtime import run_concurrently, staged
from throttlescope.schemas import GRID_CELL
from throttlescope.sources.store import Run, Store, Table

# A row's date range never crosses the allocation date of its address's network. Until the registry
# responds, this requires one row per day.
ADDRESS_SUMS = Table(
    "address_sums",
    {"ip": "string", "doubt": "int", **grid.SUMS_SCHEMA},
    cumulative=True,
)

# Addresses that a later lookup may still reassign to another group.
PENDING_ADDRESSES = Table(
    "open_addresses", {"ip": "string", "located": "boolean", "answered": "boolean"}
)

COUNTRY_TOTALS = Table(
    "country_totals", {**GRID_CELL, **grid.COUNTRY_SCHEMA, **grid.TOTALS_SCHEMA}
)
NETWORK_TOTALS = Table(
    "network_totals", {**GRID_CELL, **grid.NETWORK_SCHEMA, **grid.TOTALS_SCHEMA}
)

_ALL_DATA, _WIDEST_TRAILING, *_ = PERIODS
_GROUP_KEYS = ("ip", "origin", "recency", "doubt")
_LOOKUP_COLUMNS = (*grid.COUNTRY_SCHEMA, *grid.NETWORK_SCHEMA, "answered", "allocated")


@dataclass(frozen=True)
class Totals:
    """Totals by country and by network, plus the addresses with no registry response."""

    countries: DataFrame
    networks: DataFrame
    unanswered: DataFrame


def invalidate_sums(run: Run) -> None:
    """Force a full recompute on the next update. Call after changing stored tests or countries."""
    run.notes[ADDRESS_SUMS.name] = 0


def update_totals(run: Run, as_of: datetime) -> Totals:
    """Update the stored sums and totals to cover the full history at run time `as_of`."""
    store = run.store
    high_water_mark = store.note(ADDRESS_SUMS.name, 0)
    run.notes[ADDRESS_SUMS.name] = run.number
    with _load_affected_sums(store, high_water_mark, as_of) as sums:
        deltas = (
            sums.unionByName(_build_retractions(store, sums))
            if high_water_mark
            else sums
        )
        country_totals = grid.country_totals(
            deltas.filter("sign = 1 OR country_code IS NOT NULL")
        )
        network_totals = grid.network_totals(deltas)
        if high_water_mark:
            # The null-country group can lose addresses. They are all reprocessed, so it is rebuilt.
            all_data_filter = f"period = '{_ALL_DATA}'"
            stored_country_totals = store.read(COUNTRY_TOTALS).filter(
                f"{all_data_filter} AND country_code IS NOT NULL"
            )
            country_totals = grid.merge_totals(
                stored_country_totals,
                country_totals,
                [*GRID_CELL, *grid.COUNTRY_SCHEMA],
            )
            stored_network_totals = store.read(NETWORK_TOTALS).filter(all_data_filter)
            network_totals = grid.merge_totals(
                stored_network_totals,
                network_totals,
                [*GRID_CELL, *grid.NETWORK_SCHEMA],
            )
        lookup_status = project(
            sums, "ip", "answered", located="country_code IS NOT NULL"
        )
        incomplete_lookups = lookup_status.filter("NOT (located AND answered)")
        write_sums = run.save if high_water_mark else run.replace
        country_totals, network_totals, pending_addresses, _ = run_concurrently(
            store.spark,
            lambda: run.write(COUNTRY_TOTALS, country_totals),
            lambda: run.write(NETWORK_TOTALS, network_totals),
            lambda: run.write(PENDING_ADDRESSES, incomplete_lookups.distinct()),
            lambda: write_sums(ADDRESS_SUMS, sums.filter("origin = 'new'")),
        )
    return Totals(
        country_totals,
        network_totals,
        pending_addresses.filter("NOT answered").select("ip"),
    )


@contextmanager
def _load_affected_sums(
    store: Store, covered: int, as_of: datetime
) -> Iterator[DataFrame]:
    """Yield the sums needed for this update, joined to the current address lookups.

    `covered` is the last run already aggregated, or 0 for a full recompute. The `origin` column is
    `new` for unprocessed tests, `recent` for previously aggregated tests needed only for trailing
    periods, or `stored` for the existing sums of addresses that may have changed.
    """
    tests = with_columns(read_history_since(store, covered), origin="'new'")
    if covered:
        recent_tests = filter_period(store.read(HISTORY), _WIDEST_TRAILING, as_of)
        tests = tests.union(
            with_columns(
                recent_tests.filter(f"ingest_run <= {covered}"), origin="'recent'"
            )
        )
    ip_countries = project(store.read(IP_LOCATIONS), "ip", *grid.COUNTRY_SCHEMA)
    ip_networks = with_columns(get_address_networks(store.read(IP_AS)), has_answer=True)
    dated_tests = with_columns(grid.with_recency(tests, as_of), day="date(date_test)")
    if can_broadcast(ip_countries) and can_broadcast(ip_networks):
        partial_sums = project(
            dated_tests,
            *_GROUP_KEYS,
            **SINGLE_TEST_SUMS,
            begin_date="day",
            end_date="day",
        )
    else:
        # Pre-aggregate before the shuffle join to limit skew from addresses with many tests.
        partial_sums = sum_tests(dated_tests, [*_GROUP_KEYS, "day"]).drop("day")
    with ExitStack() as stack:
        enter_context = stack.enter_context
        if covered:
            partial_sums = enter_context(staged(partial_sums))
            affected_addresses = enter_context(
                staged(_find_affected_addresses(store, partial_sums))
            )
            stored_sums = _filter_by_addresses(
                store.read(ADDRESS_SUMS), affected_addresses.filter("changed")
            )
            partial_sums = partial_sums.unionByName(
                with_columns(stored_sums, origin="'stored'", recency=1)
            )
            ip_countries, ip_networks = _filter_by_addresses(
                ip_countries, affected_addresses
            ), _filter_by_addresses(ip_networks, affected_addresses)
        with_country = lookup_join(partial_sums, ip_countries, "ip", "left")
        with_network = attach_network(with_country, ip_networks, "left", day="end_date")
        enriched_sums = with_columns(
            with_network,
            answered="has_answer IS TRUE",
            day="if(answered, NULL, end_date)",
        )
        sums = merge_sums(enriched_sums, [*_GROUP_KEYS, *_LOOKUP_COLUMNS, "day"]).drop(
            "day"
        )
        yield with_columns(
            enter_context(staged(sums)),
            sign=1,
            first_period="if(origin = 'recent', 2, 1)",
        )


def _find_affected_addresses(store: Store, partial_sums: DataFrame) -> DataFrame:
    """Return the addresses that appear in `partial_sums` or have pending lookups.

    `changed` is true for addresses that have new tests or are pending.
    """
    tested_addresses = project(partial_sums, "ip", changed="origin = 'new'")
    pending_addresses = project(store.read(PENDING_ADDRESSES), "ip", changed=True)
    return aggregate(
        tested_addresses.union(pending_addresses), ["ip"], changed="any(changed)"
    )


def _filter_by_addresses(df: DataFrame, addresses: DataFrame) -> DataFrame:
    return dimension_join(df, addresses.select("ip"), "ip", "left_semi")


def _build_retractions(store: Store, sums: DataFrame) -> DataFrame:
    """Return the affected stored sums as previously counted in the totals, with `sign` -1."""
    previous_status = project(
        store.read(PENDING_ADDRESSES),
        "ip",
        had_country="located",
        had_answer="answered",
    )
    stored_sums = lookup_join(
        sums.filter("origin = 'stored'"), previous_status, "ip", "left"
    )
    overrides = {
        "country_code": "if(NOT had_country, NULL, country_code)",
        "as_number": "if(NOT had_answer, NULL, as_number)",
        "sign": -1,
    }
    return project(stored_sums, *sums.drop(*overrides).columns, **overrides)
