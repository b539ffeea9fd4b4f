"""Quarantine rejected archives, logs and CSV lines with their source and rejection reason."""

from pyspark.sql import DataFrame

from throttlescope.operators.frames import (
    with_columns,
    filter_without_pushdown,
    project,
    add_missing_columns,
)
from throttlescope.operators.joins import narrowed, anti_join_existing
from throttlescope.plans.warehouse import QUARANTINE
from throttlescope.sources.archives import parse_archives
from throttlescope.sources.batches import parse_lines
from throttlescope.sources.store import Run, Store


def archive_rejects(parsed_archives: DataFrame) -> DataFrame:
    """Return quarantine rows for corrupt archives and for logs without a valid test."""
    annotated = with_columns(
        parsed_archives,
        source_kind="if(state IS NULL, 'log', 'archive')",
        origin="archive_path",
        text="log_text",
        reason="coalesce(state, status)",
    )
    return _to_quarantine_rows(annotated, "state = 'corrupt_archive' OR status != 'ok'")


def line_rejects(parsed_lines: DataFrame) -> DataFrame:
    """Return quarantine rows for CSV lines without a valid test."""
    annotated = with_columns(
        parsed_lines,
        source_kind="'line'",
        origin="file_name",
        text="line",
        reason="status",
    )
    return _to_quarantine_rows(annotated, "status != 'ok'")


def _to_quarantine_rows(annotated: DataFrame, reject_condition: str) -> DataFrame:
    return filter_without_pushdown(
        add_missing_columns(annotated, QUARANTINE.columns),
        reject_condition,
        QUARANTINE.columns,
    )


def add_rejects(run: Run, rejects: DataFrame) -> None:
    """Append the rejects that are not already in the quarantine table."""
    position_expr = "coalesce(line_no, member_no, 0)"
    stored_keys = project(
        run.store.read(QUARANTINE), "source_kind", "origin", position=position_expr
    )
    with narrowed(stored_keys, rejects, "origin") as existing:
        new_rejects = anti_join_existing(
            with_columns(rejects, position=position_expr), existing, existing.columns
        )
        run.save(QUARANTINE, new_rejects)


def quarantine_rejects(
    store: Store, archives: DataFrame, batch_lines: DataFrame
) -> DataFrame:
    """Quarantine a batch's rejects without ingesting its tests. Returns the quarantine table."""
    rejects = archive_rejects(parse_archives(archives))
    with store.run() as run:
        add_rejects(run, rejects.unionByName(line_rejects(parse_lines(batch_lines))))
    return store.read(QUARANTINE)
