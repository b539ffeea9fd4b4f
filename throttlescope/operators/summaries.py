"""Exact summary statistics for the report's tests: coverage, averages, deciles and box plots.

Functions that compute quantiles scan their input more than once, so materialise it first.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from throttlescope.functions.measures import CAPACITIES, MEASURES, capacity
from throttlescope.functions.syntax import explode_records, text
from throttlescope.operators import quantiles
from throttlescope.operators.frames import aggregate, with_columns, project
from throttlescope.operators.league import (
    CAPACITY_SUPPORT,
    SupportThresholds,
    filter_support,
)
from throttlescope.operators.quantiles import (
    COUNT,
    MEAN,
    MEDIAN,
    compute_order_statistics,
)
from throttlescope.schemas import DIRECTIONS

# Exclusive upper bounds on capacity, in Kbps, for the box plots by shaping verdict.
BOXPLOT_LIMITS = {"up": 10_000, "down": 100_000}


def unpivot_measures(
    tests: DataFrame,
    label_column: str,
    measures: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per test and measure, with its name in `label_column` and its `value`."""
    unpivot_expr = explode_records(
        {label_column: text(name), "value": measure}
        for name, measure in measures.items()
    )
    return project(tests, *by, unpivot_expr)


def dataset_summary(tests: DataFrame) -> DataFrame:
    """Return one row with the time range and exact test, IP, country, ISP and server counts."""
    # Each distinct count needs its own copy of the input, so pre-aggregate to reduce its size.
    preaggregated = aggregate(
        tests,
        ["ip", "country_name", "isp_name", "server"],
        first_test="min(date_test)",
        last_test="max(date_test)",
        n_tests="count(*)",
    )
    return aggregate(
        preaggregated,
        [],
        first_test="min(first_test)",
        last_test="max(last_test)",
        n_tests="coalesce(sum(n_tests), 0)",
        n_ips="count(DISTINCT ip)",
        n_countries="count(DISTINCT country_name)",
        n_isps="count(DISTINCT isp_name)",
        n_servers="count(DISTINCT server)",
    )


def measure_summary(
    tests: DataFrame, measures: Mapping[str, str] = MEASURES, trim_percent: int = 20
) -> DataFrame:
    """Compute the count, mean, median and trimmed mean of each measure."""
    trimmed_mean = quantiles.trimmed_mean(trim_percent)
    statistics = {
        "n": COUNT,
        "mean": MEAN,
        "median": MEDIAN,
        "trimmed_mean": trimmed_mean,
    }
    return _compute_measure_stats(tests, measures, statistics)


def compute_deciles(
    tests: DataFrame, measures: Mapping[str, str] = MEASURES
) -> DataFrame:
    """Compute the exact deciles of each measure, from the minimum (0) to the maximum (10)."""
    statistics = {
        f"decile_{decile}": quantiles.quantile(decile, 10) for decile in range(11)
    }
    unpivot_expr = f"posexplode(array({', '.join(statistics)})) AS (decile, value)"
    return project(
        _compute_measure_stats(tests, measures, statistics), "measure", unpivot_expr
    )


def _compute_measure_stats(
    tests: DataFrame,
    measures: Mapping[str, str],
    statistics: Mapping[str, quantiles.Statistic],
) -> DataFrame:
    required_groups = [{"measure": text(name)} for name in measures]
    return compute_order_statistics(
        unpivot_measures(tests, "measure", measures),
        ["measure"],
        statistics,
        required_groups,
    )


def capacity_by_shaping(tests: DataFrame) -> DataFrame:
    """Compute the mean and median capacity of shaped and unshaped tests in each direction."""
    unpivot_expr = explode_records(
        {
            "direction": text(direction),
            "shaped": f"{direction}shaper",
            "value": capacity(direction),
        }
        for direction in DIRECTIONS
    )
    return compute_order_statistics(
        project(tests, unpivot_expr).filter("shaped IS NOT NULL"),
        ["direction", "shaped"],
        {"n": COUNT, "mean_capacity": MEAN, "median_capacity": MEDIAN},
        always=[
            {"direction": text(d), "shaped": s}
            for d in DIRECTIONS
            for s in (True, False)
        ],
    )


def capacity_by_country(
    tests: DataFrame, support: SupportThresholds = CAPACITY_SUPPORT
) -> DataFrame:
    """Compute the median capacities of each country that meets the support thresholds."""
    values = unpivot_measures(tests, "direction", CAPACITIES, by=["country_code"])
    medians = compute_order_statistics(
        values, ["country_code", "direction"], {"median": MEDIAN}
    )
    pivot_aggs = {
        f"median_{direction}capacity": f"max(median) FILTER (WHERE direction = '{direction}')"
        for direction in DIRECTIONS
    }
    sample_sizes = aggregate(
        tests, ["country_code"], number_ip="count(DISTINCT ip)", number_tests="count(*)"
    )
    countries = filter_support(sample_sizes, support).join(
        aggregate(medians, ["country_code"], **pivot_aggs), "country_code", "left"
    )
    return project(countries, "country_code", *pivot_aggs, "number_ip", "number_tests")


def boxplot_stats(
    tests: DataFrame, limits: Mapping[str, int] = BOXPLOT_LIMITS
) -> DataFrame:
    """Compute Tukey box plot stats for capacity by verdict and overall log downstream capacity."""
    series = {"down_log": capacity("down")}
    for direction, limit in limits.items():
        for name, verdict in (
            ("shaped", f"{direction}shaper"),
            ("unshaped", f"NOT {direction}shaper"),
        ):
            condition = f"{verdict} AND {direction}capacity < {limit}"
            series[f"{direction}_{name}"] = (
                f"if({condition}, {capacity(direction)}, NULL)"
            )
    values = unpivot_measures(tests, "series", series).filter("value IS NOT NULL")

    # The logarithm is monotonic, so all series are ranked by capacity. Linear series are scaled
    # by 100 until the final aggregation, so that a value on a Tukey fence compares exactly.
    scaled_value = "if(series = 'down_log', log1p(value), rint(100 * value))"
    scale_factor = "if(series = 'down_log', 1, 100)"
    hinge_depth = "((n_total + 1) div 2 - 1)"
    box_stats = {
        "low": quantiles.value_at(hinge_depth, 2, scaled_value),
        "middle": quantiles.quantile(1, 2, scaled_value),
        "high": quantiles.value_at(
            f"2 * (n_total - 1) - {hinge_depth}", 2, scaled_value
        ),
    }
    # The statistics have one row per series defined above, so they are safe to broadcast.
    flagged = with_columns(
        values.join(
            broadcast(compute_order_statistics(values, ["series"], box_stats)), "series"
        ),
        height=scaled_value,
        inside="height BETWEEN low - 1.5D * (high - low) AND high + 1.5D * (high - low)",
    )
    return aggregate(
        flagged,
        ["series"],
        n="count(*)",
        lower_whisker=f"min(height) FILTER (WHERE inside) / {scale_factor}",
        lower_hinge=f"min(low) / {scale_factor}",
        median=f"min(middle) / {scale_factor}",
        upper_hinge=f"min(high) / {scale_factor}",
        upper_whisker=f"max(height) FILTER (WHERE inside) / {scale_factor}",
        n_outliers="count_if(NOT inside)",
    )
