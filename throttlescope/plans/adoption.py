"""Migrate an existing installation's tables into a store."""

from collections.abc import Sequence
from functools import partial

from throttlescope.plans import ingest, lookups
from throttlescope.plans.warehouse import Geography, write_edition
from throttlescope.runtime import run_concurrently
from throttlescope.sources import feeds
from throttlescope.sources.store import Store
from throttlescope.sources.tables import Tables


def import_tables(store: Store, tables: Tables) -> None:
    """Import the history, the archive ledger, the network table and the lookup tables in use."""

    def import_lookups_and_history() -> None:
        active_feeds = (feeds.COUNTRY_RANGES, feeds.TIME_ZONES, *feeds.ISP_FEEDS)
        import_lookup_tables(store, tables, active_feeds)
        ingest.import_history(store, tables["probe_tests"], Geography.stored_in(store))

    run_concurrently(
        store.spark,
        import_lookups_and_history,
        lambda: ingest.import_ledger(store, tables["archive_ledger"]),
        lambda: lookups.import_networks(store, tables["ip_as"]),
    )


def import_lookup_tables(
    store: Store, tables: Tables, selected_feeds: Sequence[feeds.Feed]
) -> None:
    """Overwrite the selected lookup tables with the input tables of the same name."""
    with store.run() as run:
        write_tasks = (
            partial(write_edition, run, feed, tables[feed.name])
            for feed in selected_feeds
        )
        run_concurrently(store.spark, *write_tasks)
