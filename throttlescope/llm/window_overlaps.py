"""Find a document's windows that share a passage, using a sweep line over their start offsets."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from throttlescope.llm.compact_windows import PassageRule
from throttlescope.llm.tasks import rebatch_by_key
from throttlescope.schemas import to_ddl

_OVERLAP_COLUMNS = {
    "joints": "array<struct<signature bigint, start int, length int>>",
    "crowded_start": "int",
    "crowded_end": "int",
}


def find_overlapping_windows(paired_windows: DataFrame, rule: PassageRule) -> DataFrame:
    """Return the windows that could reach `rule.min_votes` by sharing a passage with another.

    `joints` holds the unions of a window with earlier overlapping windows from a different source
    location. Only the latest window of each hash function can overlap it, so there is at most one
    union per function. `crowded_start` and `crowded_end` bound its union with windows from the same
    source location, where both windows have more than two `members`.
    """
    windows = paired_windows.drop("length")
    passthrough_columns = dict(windows.drop("signature").dtypes)

    def sweep_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "doc_id"):
            overlap_columns, is_candidate = _sweep_windows(batch, rule)
            columns = [*batch.select([*passthrough_columns]).columns, *overlap_columns]
            yield pa.record_batch(
                columns, [*passthrough_columns, *_OVERLAP_COLUMNS]
            ).filter(is_candidate)

    sorted_windows = windows.repartition("doc_id").sortWithinPartitions(
        "doc_id", "start", "function"
    )
    return sorted_windows.mapInArrow(
        sweep_partition, to_ddl(passthrough_columns | _OVERLAP_COLUMNS)
    )


def _sweep_windows(
    batch: pa.RecordBatch, rule: PassageRule
) -> tuple[list[pa.Array], np.ndarray]:
    """Return overlap columns for sorted windows and a mask of those that can reach `min_votes`."""
    hash_function, signature, members = _to_numpy_arrays(
        batch, "function", "signature", "members"
    )
    doc_id, start, slack, end = _to_numpy_arrays(
        batch, "doc_id", "start", "slack", "end"
    )
    source_id, source_start, source_end = _to_numpy_arrays(
        batch, "source_id", "source_start", "source_end"
    )

    # For each window, find the index of the latest preceding window per hash function.
    prev_idx = np.full((len(batch), rule.hash_functions), -1)
    prev_idx[np.arange(1, len(batch)), hash_function[:-1]] = np.arange(len(batch) - 1)
    prev_idx, max_start = np.maximum.accumulate(prev_idx, axis=0), start + slack
    overlaps = (
        (prev_idx >= 0)
        & (doc_id[prev_idx] == doc_id[:, None])
        & (max_start[prev_idx] >= start[:, None])
    )
    idx, prev_idx = overlaps.nonzero()[0], prev_idx[overlaps]
    is_candidate = np.append(
        (doc_id[1:] == doc_id[:-1]) & (start[1:] <= max_start[:-1]), False
    )
    is_candidate[idx] = True

    sources_disjoint = (source_start[prev_idx] > source_end[idx]) | (
        source_end[prev_idx] < source_start[idx]
    )
    is_frequent = members > 2
    is_cross_source = (is_frequent[idx] | is_frequent[prev_idx]) & (
        sources_disjoint | (source_id[idx] != source_id[prev_idx])
    )
    union_start = start[prev_idx]
    union_end = np.maximum(end[idx], end[prev_idx])
    union_fields = (
        values[is_cross_source]
        for values in (
            signature[idx] ^ signature[prev_idx],
            union_start,
            union_end - union_start,
        )
    )
    joints = pa.ListArray.from_arrays(
        np.searchsorted(idx[is_cross_source], np.arange(len(batch) + 1)).astype(
            np.int32
        ),
        pa.StructArray.from_arrays(
            list(union_fields), ["signature", "start", "length"]
        ),
    )

    has_merged_span, merged_start, merged_end = is_frequent, start.copy(), end.copy()
    if rule.min_votes > 1:
        should_merge = is_frequent[idx] & is_frequent[prev_idx] & ~is_cross_source
        has_merged_span = np.bincount(idx[should_merge], minlength=len(batch)) > 0
        np.minimum.at(merged_start, idx[should_merge], union_start[should_merge])
        np.maximum.at(merged_end, idx[should_merge], union_end[should_merge])
    bounds = [
        pa.array(bound, mask=~has_merged_span) for bound in (merged_start, merged_end)
    ]
    return [joints, *bounds], is_candidate | (rule.min_votes == 1)


def _to_numpy_arrays(batch: pa.RecordBatch, *columns: str) -> list[np.ndarray]:
    return [batch[name].to_numpy() for name in columns]
