"""Exact quantiles and trimmed means, without sorting or shuffling the raw values.

The first pass counts values in narrow buckets (the `band` column) to find which buckets contain
the required positions in the sort order. The second pass counts each distinct value in those few
buckets. Every other bucket is represented by its count and mean.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from throttlescope.functions.syntax import any_of
from throttlescope.operators.frames import (
    aggregate,
    with_columns,
    project,
    add_placeholder_rows,
)
from throttlescope.runtime import checkpoint

# Bucket width grows with the square root of the value. A 32-bit measure with two decimals thus has
# under 400,000 buckets of under 2.4 million distinct values each; plausible capacities have 2,200
# buckets of up to 28,000.
_BUCKET_EXPR = "floor(4 * sign(value) * sqrt(abs(value)))"

_MAX_BROADCAST_BUCKETS = 10**6


@dataclass(frozen=True)
class Statistic:
    """An aggregate over sorted values, and the zero-based positions where it needs exact values.

    The input is run-length encoded: each row represents `n` occurrences of `value`, with the
    cumulative count in `n_upto` and the group size in `n_total`.
    """

    expression: str
    positions: tuple[str, ...] = ()


def value_at(position: str, scale: int, value_expr: str = "value") -> Statistic:
    """Build a statistic for the value at `position / scale`, interpolated between its neighbours.

    Positions are integers in units of 1/scale, which keeps the weights exact for any group size.
    `value_expr` may be an increasing function of the value, to interpolate on another scale.
    """
    weight = _overlap_expr(position, f"{position} + {scale}", scale)
    lower_index = f"({position}) div {scale}"
    return Statistic(
        f"sum({value_expr} * ({weight} / {scale}))", (lower_index, f"{lower_index} + 1")
    )


def quantile(numerator: int, denominator: int, value_expr: str = "value") -> Statistic:
    """Build a statistic for the `numerator / denominator` quantile, with linear interpolation."""
    return value_at(f"(n_total - 1) * {numerator}", denominator, value_expr)


def trimmed_mean(percent: int) -> Statistic:
    """Build a mean that trims `percent`% of the values from each tail, rounding the count down."""
    trim_count = f"(n_total * {percent} div 100)"
    weight = _overlap_expr(trim_count, f"n_total - {trim_count}")
    return Statistic(
        f"try_divide(sum(value * {weight}), sum({weight}))",
        (trim_count, f"n_total - {trim_count}"),
    )


def _overlap_expr(start: str, stop: str, scale: int = 1) -> str:
    """Build an expression for a run's overlap with positions [start, stop), in units of 1/scale."""
    run_start = f"{scale} * (n_upto - n)"
    run_end = f"{scale} * n_upto"
    return f"greatest(0, least({run_end}, {stop}) - greatest({run_start}, {start}))"


COUNT = Statistic("coalesce(sum(n), 0)")
MEAN = Statistic("sum(value * n) / sum(n)")
MEDIAN = quantile(1, 2)


def compute_order_statistics(
    df: DataFrame,
    by: Sequence[str],
    statistics: Mapping[str, Statistic],
    always: Iterable[Mapping[str, object]] | None = None,
) -> DataFrame:
    """Compute statistics over the non-null `value` entries of each group.

    Groups listed in `always` get a row even if they have no data. `df` is scanned twice, so
    materialise it first if it is expensive to compute.
    """
    positions = dict.fromkeys(
        pos for statistic in statistics.values() for pos in statistic.positions
    )
    runs = _runs(
        with_columns(df.filter("value IS NOT NULL"), band=_BUCKET_EXPR),
        by,
        list(positions),
    )
    if always:
        runs = add_placeholder_rows(runs, always)
    return aggregate(
        runs, by, **{name: statistics[name].expression for name in statistics}
    )


def _runs(
    bucketed_values: DataFrame, by: Sequence[str], positions: Sequence[str]
) -> DataFrame:
    """Return one run per distinct value in buckets containing `positions`, and one per other bucket."""
    partition_keys = ", ".join(by)
    position_conditions = (
        f"n_before <= {pos} AND {pos} < n_before + n" for pos in positions
    )
    bucket_counts = with_columns(
        aggregate(bucketed_values, [*by, "band"], n="count(*)", value="avg(value)"),
        n_before=f"sum(n) OVER (PARTITION BY {partition_keys} ORDER BY band) - n",
        n_total=f"sum(n) OVER (PARTITION BY {partition_keys})",
    )
    buckets = checkpoint(
        with_columns(bucket_counts, wanted=any_of(["false", *position_conditions]))
    )

    join_keys = {f"wanted_{name}": name for name in (*by, "band")}
    target_buckets = project(
        buckets.filter("wanted"), "n_before", "n_total", **join_keys
    )
    if target_buckets.count() <= _MAX_BROADCAST_BUCKETS:
        target_buckets = broadcast(target_buckets)
    join_condition = " AND ".join(
        f"{name} <=> {alias}" for alias, name in join_keys.items()
    )
    columns = [*by, "band", "n_before", "n_total", "value"]
    value_counts = aggregate(
        bucketed_values.join(target_buckets, expr(join_condition)),
        columns,
        n="count(*)",
    )
    return with_columns(
        value_counts.union(project(buckets.filter("NOT wanted"), *columns, "n")),
        n_upto=f"n_before + sum(n) OVER (PARTITION BY {partition_keys}, band ORDER BY value)",
    )
