"""CSV ingestion path: convert archives to CSV lines, then validate, parse and stage them."""

import logging

from pyspark.sql import DataFrame

from throttlescope.functions.syntax import explode_records, text
from throttlescope.operators.frames import aggregate, with_columns, project
from throttlescope.operators.logs import DEFAULT_TOOL, STATUSES
from throttlescope.plans import quarantine
from throttlescope.runtime import run_concurrently, staged
from throttlescope.schemas import DIRECTIONS, FILE_LINES, TEST_FIELDS
from throttlescope.sources import batches
from throttlescope.sources.archives import parse_archives
from throttlescope.sources.store import Store, Table

log = logging.getLogger(__name__)

ARCHIVE_CSV = "exports/archive_csv"
ARCHIVE_ERRORS = "exports/archive_errors"

LOG_COUNTS = {
    "n_logs": "count(member_no)",
    **{f"n_{status}": f"count_if(status = '{status}')" for status in STATUSES},
    "n_unsupported": "count_if(unsupported)",
}

# An archive's `n_ok` CSV lines start at `first_line` of the file in partition `shard=<shard>`.
ARCHIVE_AUDIT = Table(
    "archive_account",
    {
        "archive_path": "string",
        "state": "string",
        **dict.fromkeys(LOG_COUNTS, "bigint"),
        "shard": "int",
        "first_line": "bigint",
    },
)

VALIDATED_LINES = Table(
    "checked_lines",
    {**FILE_LINES, "is_valid": "boolean", "reason": "string"},
    partition_by=("is_valid",),
)

STAGING = Table("staging", {"file_name": "string", "line_no": "bigint", **TEST_FIELDS})


def archives_to_csv(
    store: Store, archives: DataFrame, tool: str = DEFAULT_TOOL
) -> DataFrame:
    """Write the tests from all archives as CSV, plus errors and warnings partitioned by reason.

    Output is sharded, since one file per archive would create millions of small files.
    Returns `ARCHIVE_AUDIT`, which holds each archive's log counts and the location of its lines.
    """
    num_shards = int(store.spark.conf.get("spark.sql.shuffle.partitions"))
    logs = with_columns(
        parse_archives(archives, tool), shard=f"pmod(hash(archive_path), {num_shards})"
    )
    with staged(logs) as parsed, store.run() as run:
        audit, _, _ = run_concurrently(
            store.spark,
            lambda: run.write(ARCHIVE_AUDIT, _build_archive_audit(parsed)),
            lambda: _write_csv_shards(parsed, num_shards, run.folder(ARCHIVE_CSV)),
            lambda: _write_error_lists(parsed, run.folder(ARCHIVE_ERRORS)),
        )
    n_unsupported = aggregate(audit, [], n="sum(n_unsupported)").first().n
    if n_unsupported:
        errors_path = store.current(ARCHIVE_ERRORS)
        log.warning(
            "%d logs have an unsupported verdict; each is named in %s",
            n_unsupported,
            errors_path,
        )
    return audit


def _build_archive_audit(parsed: DataFrame) -> DataFrame:
    return with_columns(
        aggregate(parsed, ["shard", "archive_path"], state="max(state)", **LOG_COUNTS),
        first_line="sum(n_ok) OVER (PARTITION BY shard ORDER BY archive_path) - n_ok + 1",
    )


def _write_csv_shards(parsed: DataFrame, num_shards: int, path: str) -> None:
    sort_columns = ("shard", "archive_path", "member_no")
    lines = project(
        parsed.filter("status = 'ok'"), *sort_columns, line=batches.csv_line_expr()
    )
    sorted_lines = lines.repartitionById(num_shards, "shard").sortWithinPartitions(
        *sort_columns
    )
    writer = sorted_lines.select("shard", "line").write.option("maxRecordsPerFile", 0)
    writer.partitionBy("shard").text(path)


def _write_error_lists(parsed: DataFrame, path: str) -> None:
    """Write an error for each rejected record and a warning for each unsupported verdict."""
    error_reason = "if(state = 'corrupt_archive', state, nullif(status, 'ok'))"
    entries = [{"level": text("ERROR"), "reason": error_reason}]
    for direction in DIRECTIONS:
        warning_reason = f"if(unsupported AND {direction}shaper IS NULL, 'unsupported_{direction}stream', NULL)"
        entries.append({"level": text("WARNING"), "reason": warning_reason})
    exploded = project(parsed, explode_records(entries), "archive_path", "member_path")
    issues = exploded.filter("reason IS NOT NULL")
    issues.write.partitionBy("reason").csv(path, header=True, escape='"')


def partition_lines_by_validity(store: Store, batch_lines: DataFrame) -> DataFrame:
    """Write the raw lines partitioned by validity. Returns both valid and invalid lines."""
    with store.run() as run:
        return run.write(VALIDATED_LINES, batches.validate_lines(batch_lines))


def stage_batches(store: Store, batch_lines: DataFrame) -> DataFrame:
    """Overwrite the staging table with the valid tests and quarantine the remaining lines."""
    rejects = quarantine.line_rejects(batches.parse_lines(batch_lines))
    with store.run() as run:
        staging, _ = run_concurrently(
            store.spark,
            lambda: run.write(STAGING, batches.parse_valid_tests(batch_lines)),
            lambda: quarantine.add_rejects(run, rejects),
        )
    return staging
