"""Allocate surrogate keys for a batch of tests. Hashes would collide among billions of tests."""

from itertools import accumulate

from pyspark.sql import DataFrame

from throttlescope.operators.frames import aggregate, with_columns
from throttlescope.plans.warehouse import HISTORY
from throttlescope.sources.store import Run

# Materialised with each batch to give its rows unique ids that stay stable across reads.
SERIAL_EXPR = "monotonically_increasing_id()"

# The lower bits of `serial` hold the row number within its partition.
_ROW_BITS = 33
_PARTITION_ID_EXPR = f"int(shiftright(serial, {_ROW_BITS}))"

_FREE_IDS_KEY = "free_test_ids"
_SEARCH_BITS = 16


def count_rows_per_partition(batch: DataFrame) -> list[int]:
    """Return row counts indexed by the partition id encoded in `serial`."""
    counts = dict(
        aggregate(
            with_columns(batch, task=_PARTITION_ID_EXPR), ["task"], n="count(*)"
        ).collect()
    )
    return [
        counts.get(partition_id, 0)
        for partition_id in range(max(counts, default=-1) + 1)
    ]


def allocate_ids(run: Run, partition_counts: list[int]) -> str:
    """Reserve consecutive unused ids and return a SQL expression mapping `serial` to its id."""
    needed = sum(partition_counts)
    start, stop = run.store.note(_FREE_IDS_KEY, (0, 0))
    if stop - start < needed:
        start, stop = _find_free_id_range(run.store.read(HISTORY), needed)
    run.notes[_FREE_IDS_KEY] = [start + needed, stop]
    offsets = ", ".join(
        f"{offset}L" for offset in accumulate(partition_counts[:-1], initial=start)
    )
    return f"array({offsets})[{_PARTITION_ID_EXPR}] + (serial & {2**_ROW_BITS - 1})"


def reserve_existing_ids(run: Run, tests: DataFrame) -> None:
    """Start the free id range after the highest id of the tests that seed the history."""
    run.notes[_FREE_IDS_KEY] = _find_free_id_range(tests, needed=0)


def _find_free_id_range(history: DataFrame, needed: int) -> tuple[int, int]:
    """Return the range above the max id if large enough, else the widest gap between id buckets."""
    bucketed = with_columns(history, band=f"shiftright(test_id, {64 - _SEARCH_BITS})")
    buckets = sorted(
        aggregate(bucketed, ["band"], low="min(test_id)", high="max(test_id)").collect()
    )
    if not buckets:
        return 1, 2**63
    starts = [bucket.high + 1 for bucket in buckets]
    stops = [bucket.low for bucket in buckets]
    gaps = list(zip([-(2**63), *starts], [*stops, 2**63], strict=True))
    for start, stop in (gaps[-1], max(gaps, key=lambda gap: gap[1] - gap[0])):
        if stop - start >= needed:
            return start, stop
    raise ValueError(
        f"no {needed} consecutive test ids are free; deliver fewer tests at a time"
    )
