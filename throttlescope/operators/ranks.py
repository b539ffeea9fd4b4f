"""Running totals over all distinct values, without sorting a whole group in one task.

Values are split into fixed-width buckets (the `band` column). Each bucket is sorted independently,
and its running total is offset by the sum of the preceding buckets.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from throttlescope.operators.frames import (
    aggregate,
    with_columns,
    repartition_by_size,
    project,
)

# A bucket holds at most 2^15 distinct values, and capacities in hundredths span under 2^20 buckets.
BUCKET_BITS = 15


def add_running_totals(
    counts: DataFrame, by: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Add a running total `<weight>_upto`, ordered by `value`, and a group total `<weight>_total`.

    `counts` must have one row per group and `value`, which must be a non-null integer (see
    `measures.to_hundredths`).
    """
    partition_keys = ", ".join(by)
    bucketed_counts = with_columns(counts, band=f"shiftright(value, {BUCKET_BITS})")
    bucket_totals = aggregate(
        bucketed_counts,
        [*by, "band"],
        **{weight: f"sum({weight})" for weight in weights},
    )
    # Each bucket gets a row holding its offset and the group total. Its null value sorts first.
    bucket_offsets = project(
        bucket_totals,
        *by,
        "band",
        **{
            w: f"sum({w}) OVER (PARTITION BY {partition_keys} ORDER BY band) - {w}"
            for w in weights
        },
        **{
            f"{w}_carried": f"sum({w}) OVER (PARTITION BY {partition_keys})"
            for w in weights
        },
    )
    running_window = f"OVER (PARTITION BY band, {partition_keys} ORDER BY value ROWS UNBOUNDED PRECEDING)"
    return project(
        repartition_by_size(
            bucketed_counts.unionByName(bucket_offsets, allowMissingColumns=True),
            "band",
            *by,
        ),
        *counts.columns,
        **{f"{weight}_upto": f"sum({weight}) {running_window}" for weight in weights},
        **{
            f"{weight}_total": f"max({weight}_carried) {running_window}"
            for weight in weights
        },
    ).filter("value IS NOT NULL")
