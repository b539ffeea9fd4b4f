"""Initialise a store and refresh its lookup tables."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from throttlescope.functions.syntax import text
from throttlescope.operators.frames import (
    aggregate,
    create_empty_df,
    create_literal_df,
    has_same_rows,
)
from throttlescope.plans.warehouse import WORKING_TABLES, write_edition
from throttlescope.runtime import run_concurrently
from throttlescope.sources import feeds
from throttlescope.sources.feeds import Feed
from throttlescope.sources.store import Run, Store, Table

log = logging.getLogger(__name__)

FEED_AUDIT = Table(
    "feed_account",
    {
        "feed": "string",
        "n_lines": "bigint",
        "n_preamble": "bigint",
        "n_rejected": "bigint",
        "n_duplicates": "bigint",
        "n_loaded": "bigint",
    },
)


def init_warehouse(store: Store, feed_lines: DataFrame) -> DataFrame:
    """Create missing tables and populate empty lookup tables, leaving existing data unchanged.

    Returns `FEED_AUDIT`, which holds each feed's line counts by outcome.
    """
    spark = store.spark
    missing_tables = [
        table for table in WORKING_TABLES if not store.versions(table.name)
    ]
    with store.run() as run:
        load_tasks = [
            partial(_load_feed_if_empty, run, feed_lines, feed)
            for feed in feeds.ALL_FEEDS
        ]
        create_tasks = [
            partial(run.save, t, create_empty_df(spark, t.columns))
            for t in missing_tables
        ]
        audit_rows = run_concurrently(spark, *load_tasks, *create_tasks)[
            : len(load_tasks)
        ]
        return run.write(FEED_AUDIT, create_literal_df(spark, audit_rows))


def _load_feed_if_empty(
    run: Run, feed_lines: DataFrame, feed: Feed
) -> dict[str, object]:
    """Load a feed if its table is missing or empty, and return its `FEED_AUDIT` row."""
    line_counts = aggregate(
        feed_lines.filter(f"feed = {text(feed.name)}"),
        [],
        total="count(*)",
        preamble=f"count_if({feeds.is_preamble(feed)})",
    ).first()
    if not line_counts.total:
        log.warning("the lookup file %s is missing or empty", feed.name)
    valid_rows = feeds.parse_valid_lines(feed_lines, feed)
    deduplicated = feeds.deduplicate_feed(valid_rows, feed)
    n_existing = (
        run.store.read(feed.table).count() if run.store.versions(feed.name) else 0
    )
    if not n_existing:
        write_edition(run, feed, deduplicated)
    n_valid = valid_rows.count()
    n_distinct = deduplicated.count()
    return {
        "feed": text(feed.name),
        "n_lines": line_counts.total,
        "n_preamble": line_counts.preamble,
        "n_rejected": line_counts.total - line_counts.preamble - n_valid,
        "n_duplicates": n_valid - n_distinct,
        "n_loaded": n_existing or n_distinct,
    }


def refresh_dimensions(
    store: Store, feed_lines: DataFrame, selected_feeds: Sequence[Feed]
) -> list[str]:
    """Atomically overwrite the selected feeds' tables with their new snapshots.

    Tables whose content is unchanged are skipped. Returns the names of the updated tables.
    """

    def refresh_feed(run: Run, feed: Feed) -> bool:
        snapshot = feeds.load_feed(feed_lines, feed)
        unchanged = store.versions(feed.name) and has_same_rows(
            store.read(feed.table), snapshot
        )
        if not unchanged:
            write_edition(run, feed, snapshot)
        return not unchanged

    with store.run() as run:
        updated_flags = run_concurrently(
            store.spark, *[partial(refresh_feed, run, feed) for feed in selected_feeds]
        )
    return [
        feed.name
        for feed, updated in zip(selected_feeds, updated_flags, strict=True)
        if updated
    ]
