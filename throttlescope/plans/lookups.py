"""IP geolocation and network lookup tables. Each value is resolved once and then persisted."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from throttlescope.operators import geo
from throttlescope.operators.frames import with_columns, add_missing_columns
from throttlescope.operators.joins import narrowed, anti_join_existing
from throttlescope.operators.networks import find_new_addresses
from throttlescope.plans.warehouse import IP_AS, IP_LOCATIONS, Geography
from throttlescope.sources import whois
from throttlescope.sources.store import Run, Store

LOOKUP_REQUESTS = "exports/lookup_requests"


def update_locations(store: Store, tests: DataFrame, geography: Geography) -> DataFrame:
    """Execute `locating` in its own run. Returns the full IP location table."""
    with store.run() as run, locating(run, tests, geography):
        pass
    return store.read(IP_LOCATIONS)


@contextmanager
def locating(run: Run, tests: DataFrame, geography: Geography) -> Iterator[DataFrame]:
    """Geolocate and store the new IPs in `tests`, and yield a lookup covering all of its IPs.

    Existing values are never overwritten, but nulls are backfilled. Only a new geography edition
    can fill them, so existing rows are reprocessed only when the edition changes. `first_run`,
    `located_run` and `region_run` hold sequence numbers of this table's committed updates.
    """
    previous_state = run.store.note(
        IP_LOCATIONS.name, {"updates": 0, "edition": geography.edition}
    )
    update_number = previous_state["updates"] + 1
    run.notes[IP_LOCATIONS.name] = {
        "updates": update_number,
        "edition": geography.edition,
    }
    stored = run.store.read(IP_LOCATIONS)
    with narrowed(stored, tests, "ip") as existing:
        new_addresses = with_columns(
            find_new_addresses(tests, existing), first_run=update_number
        )
        if previous_state["edition"] == geography.edition:
            yield existing.union(
                run.write(
                    IP_LOCATIONS,
                    backfill_locations(new_addresses, geography, update_number),
                )
            )
            return
        all_addresses = stored.unionByName(new_addresses, allowMissingColumns=True)
        folder = run.replace(
            IP_LOCATIONS, backfill_locations(all_addresses, geography, update_number)
        )
    with narrowed(
        run.store.read_versions(IP_LOCATIONS, [folder]), tests, "ip"
    ) as updated:
        yield updated


def backfill_locations(
    addresses: DataFrame, geography: Geography, run_number: int | str
) -> DataFrame:
    """Fill missing location fields, recording `run_number` as the run that resolved them."""
    filled = geo.fill_country(
        add_missing_columns(addresses, IP_LOCATIONS.columns), geography.country_ranges
    )
    if geography.cities:
        filled = geo.fill_city(filled, *geography.cities)
    audit_columns = {"located_run": "country_code", "region_run": "region_name"}
    audit_exprs = {
        run_col: f"nvl({run_col}, nvl2({value_col}, {run_number}, NULL))"
        for run_col, value_col in audit_columns.items()
    }
    return filled.withColumns(
        {name: F.expr(expr) for name, expr in audit_exprs.items()}
    )


def import_networks(store: Store, ip_as: DataFrame) -> None:
    """Import an existing network table, leaving IPs that are already stored unchanged."""
    with store.run() as run:
        _insert_networks(run, with_columns(ip_as, is_new=False))


def merge_whois_replies(store: Store, whois_lines: DataFrame) -> DataFrame:
    """Insert WHOIS results for IPs that are not yet stored. Returns the full network table."""
    with store.run() as run:
        _insert_networks(run, with_columns(whois.parse_whois(whois_lines), is_new=True))
    return store.read(IP_AS)


def _insert_networks(run: Run, networks: DataFrame) -> None:
    run.save(IP_AS, anti_join_existing(networks, run.store.read(IP_AS), ["ip"]))


def request_lookups(run: Run, addresses: DataFrame) -> None:
    """Overwrite the list of IP addresses to submit to the WHOIS registry."""
    whois.write_requests(addresses, run.folder(LOOKUP_REQUESTS))
