"""Histograms, empirical CDFs and kernel density estimates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from throttlescope.functions.measures import CAPACITIES, to_hundredths
from throttlescope.functions.syntax import explode_records, number, text
from throttlescope.operators.frames import (
    aggregate,
    with_columns,
    create_literal_df,
    project,
)
from throttlescope.operators.ranks import add_running_totals
from throttlescope.operators.summaries import unpivot_measures

# Exclusive upper capacity limits for zoomed histograms, in Kbps.
ZOOM_LIMITS = {"up": 20_000, "down": 120_000}
CAPACITY_BINS = 29

_CAPACITIES_IN_HUNDREDTHS = {
    direction: to_hundredths(expr) for direction, expr in CAPACITIES.items()
}

# Pre-binning at this resolution changes the density by less than 0.0001 of its peak.
_CELLS_PER_BANDWIDTH = 50
# Kernel cutoff in bandwidths. Beyond it, the kernel is less than 1e-13 of its peak.
_KERNEL_RADIUS = 8


def right_closed_bin_expr(numerator: str, denominator: str | int, bins: int) -> str:
    """Return SQL for the 1-based bin index of an integer ratio, using equal-width bins on [0, 1].

    Bins are right-closed, and the first also includes 0. Integer arithmetic avoids rounding errors.
    """
    return (
        f"int(if({numerator} = 0, 0, {bins} * {numerator} - 1) div {denominator} + 1)"
    )


def count_bins(
    binned: DataFrame, groups: Sequence[Mapping[str, object]], bins: int
) -> DataFrame:
    """Return the row count `n` per `bin` for the given groups, including empty bins."""
    spine = create_literal_df(binned.sparkSession, groups)
    empty_bins = with_columns(spine, bin=f"explode(sequence(1, {bins}))", n=0)
    observations = project(binned.filter("bin IS NOT NULL"), *spine.columns, "bin", n=1)
    return aggregate(
        observations.union(empty_bins), [*spine.columns, "bin"], n="sum(n)"
    )


def capacity_histogram(
    tests: DataFrame,
    zoom_limits: Mapping[str, int] = ZOOM_LIMITS,
    bins: int = CAPACITY_BINS,
) -> DataFrame:
    """Count tests in equal-width capacity bins, for both the zoomed and the full range."""
    capacities = project(tests, **_CAPACITIES_IN_HUNDREDTHS)
    maxima = aggregate(
        capacities, [], **{direction: f"max({direction})" for direction in CAPACITIES}
    ).first()
    groups, records = [], []
    for direction in CAPACITIES:
        extents = [
            ("zoom", 100 * zoom_limits[direction], "<"),
            ("full", maxima[direction], "<="),
        ]
        for extent, limit, comparison_op in extents:
            if limit is not None and limit > 0:
                group = {
                    "direction": text(direction),
                    "extent": text(extent),
                    "top": f"{limit}L",
                }
                in_range = f"{direction} >= 0 AND {direction} {comparison_op} {limit}"
                bin_expr = f"if({in_range}, {right_closed_bin_expr(direction, limit, bins)}, NULL)"
                groups.append(group)
                records.append({**group, "bin": bin_expr})
    return project(
        count_bins(project(capacities, explode_records(records)), groups, bins),
        "direction",
        "extent",
        "bin",
        bin_low=f"top * (bin - 1) / {100 * bins}",
        bin_high=f"top * bin / {100 * bins}",
        n_tests="n",
    )


def capacity_ecdf(tests: DataFrame) -> DataFrame:
    """Compute the fraction of tests at or below each distinct capacity, per direction."""
    capacities = unpivot_measures(tests, "direction", _CAPACITIES_IN_HUNDREDTHS).filter(
        "value IS NOT NULL"
    )
    counts = aggregate(capacities, ["direction", "value"], n="count(*)")
    return project(
        add_running_totals(counts, ["direction"], ["n"]),
        "direction",
        capacity="CAST(value * 0.01 AS decimal(10,2))",
        n_tests="n",
        n_at_most="n_upto",
        share="n_upto / n_total",
    )


def kernel_density(
    tests: DataFrame,
    series: Mapping[str, str],
    bandwidth: float = 0.1,
    num_points: int = 512,
) -> DataFrame:
    """Estimate a Gaussian kernel density for each named expression on an evenly spaced grid.

    The grid extends three bandwidths beyond the minimum and maximum values. Values are pre-binned
    into narrow cells, so the kernel is evaluated once per cell and nearby grid point, regardless
    of the number of tests.
    """
    h = number(bandwidth)
    values = unpivot_measures(tests, "series", series).filter("value IS NOT NULL")
    cells = aggregate(
        with_columns(values, cell=f"floor(value / {h} * {_CELLS_PER_BANDWIDTH})"),
        ["series", "cell"],
        n="count(*)",
        centre="avg(value)",
        low=f"min(value) - 3 * {h}",
        high=f"max(value) + 3 * {h}",
    )
    series_window = "OVER (PARTITION BY series)"
    gridded = with_columns(
        cells,
        weight=f"n / sum(n) {series_window}",
        origin=f"min(low) {series_window}",
        step=f"(max(high) {series_window} - min(low) {series_window}) / {num_points - 1}",
    )
    first_index = (
        f"greatest(0, floor((centre - {_KERNEL_RADIUS} * {h} - origin) / step))"
    )
    last_index = f"least({num_points - 1}, ceil((centre + {_KERNEL_RADIUS} * {h} - origin) / step))"
    # Extend the lowest cell to the end of the grid, so points with no nearby data still get a row.
    point_indices = f"explode(sequence(int({first_index}), int(if(low = origin, {num_points - 1}, {last_index}))))"
    pairs = with_columns(
        with_columns(gridded, point_no=point_indices), x="origin + point_no * step"
    )
    kernel = f"exp(-pow((x - centre) / {h}, 2) / 2) / ({h} * sqrt(2 * pi()))"
    return aggregate(
        pairs, ["series", "point_no"], x="min(x)", density=f"sum(weight * {kernel})"
    )
