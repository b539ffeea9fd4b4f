"""Confidence intervals for shaping rates, and comparisons by month, time of day and server.

All functions use the either-direction rate and aggregate per address first, so that a high-volume
address cannot create or mask a difference.
"""

from pyspark.sql import DataFrame

from throttlescope.functions.distributions import Z_95
from throttlescope.operators.frames import aggregate, with_columns, project
from throttlescope.operators.rates import RATE_INPUTS

# The first and last local hour of the evening peak.
PEAK_HOURS = (18, 23)

# Minimum number of address-months required on each side of a change point.
MIN_SEGMENT_SIZE = 20

_RATE_COLUMN = "up_or_down_shape_rate"
_SHAPED_EXPR = RATE_INPUTS[_RATE_COLUMN]


def compute_rate_confidence_intervals(address_rates: DataFrame, by: str) -> DataFrame:
    """Compute each group's mean non-null address rate, standard error and 95% confidence interval."""
    group_stats = aggregate(
        address_rates.filter(f"{_RATE_COLUMN} IS NOT NULL"),
        [by],
        number_ip="count(*)",
        shape_rate=f"avg({_RATE_COLUMN})",
        std_error=_standard_error_expr(_RATE_COLUMN),
    )
    margin = f"{Z_95} * std_error"
    return with_columns(
        group_stats,
        ci_low=f"nvl2(std_error, greatest(shape_rate - {margin}, 0), NULL)",
        ci_high=f"nvl2(std_error, least(shape_rate + {margin}, 1), NULL)",
    )


def detect_change_points(
    address_months: DataFrame, min_segment_size: int = MIN_SEGMENT_SIZE
) -> DataFrame:
    """Find the `month` of the strongest change point in each ISP's monthly address rates.

    `z` is the rate change divided by its binomial standard error. Use it to rank ISPs, not as a
    test statistic: it is the best of many splits, and the same addresses appear on both sides.
    Ties resolve to the earliest month.
    """
    monthly_totals = aggregate(
        address_months.filter(f"{_RATE_COLUMN} IS NOT NULL"),
        ["isp_id", "month"],
        n="count(*)",
        shaped=f"sum({_RATE_COLUMN})",
    )
    window_prefix = "PARTITION BY isp_id ORDER BY month ROWS BETWEEN"
    before_window = f"OVER ({window_prefix} UNBOUNDED PRECEDING AND 1 PRECEDING)"
    after_window = f"OVER ({window_prefix} CURRENT ROW AND UNBOUNDED FOLLOWING)"
    splits = project(
        monthly_totals,
        "isp_id",
        "month",
        n_before=f"sum(n) {before_window}",
        n_after=f"sum(n) {after_window}",
        rate_before=f"sum(shaped) {before_window} / sum(n) {before_window}",
        rate_after=f"sum(shaped) {after_window} / sum(n) {after_window}",
    ).filter(f"n_before >= {min_segment_size} AND n_after >= {min_segment_size}")
    pooled_rate = (
        "(n_before * rate_before + n_after * rate_after) / (n_before + n_after)"
    )
    std_error = (
        f"sqrt({pooled_rate} * (1 - {pooled_rate}) * (1 / n_before + 1 / n_after))"
    )
    scored = with_columns(
        splits, z=f"nvl(try_divide(rate_after - rate_before, {std_error}), 0)"
    )
    # Round so that floating-point summation order cannot break ties between equal changes.
    rank_expr = (
        "row_number() OVER (PARTITION BY isp_id ORDER BY round(abs(z), 6) DESC, month)"
    )
    return with_columns(scored, place=rank_expr).filter("place = 1").drop("place")


def compare_peak_rates(
    local_tests: DataFrame, peak_hours: tuple[int, int] = PEAK_HOURS
) -> DataFrame:
    """Compare each ISP's peak and off-peak rates, using only addresses with tests in both.

    Pairing by address controls for different customers testing at different hours.
    """
    is_peak = f"hour(local_date_test) BETWEEN {peak_hours[0]} AND {peak_hours[1]}"
    address_rates = aggregate(
        local_tests,
        ["ip", "isp_id", "isp_name"],
        peak=f"avg({_SHAPED_EXPR}) FILTER (WHERE {is_peak})",
        off_peak=f"avg({_SHAPED_EXPR}) FILTER (WHERE NOT {is_peak})",
    )
    return aggregate(
        address_rates.filter("peak IS NOT NULL AND off_peak IS NOT NULL"),
        ["isp_id", "isp_name"],
        number_ip="count(*)",
        peak_rate="avg(peak)",
        off_peak_rate="avg(off_peak)",
        difference="avg(peak - off_peak)",
        std_error=_standard_error_expr("peak - off_peak"),
    )


def compute_server_bias(address_servers: DataFrame) -> DataFrame:
    """Compare each server's measured rate with the rate expected from its clients' ISPs.

    A congested or faulty server reports shaping that other servers do not see for the same ISPs.
    """
    server_isp_totals = aggregate(
        address_servers.filter(f"{_RATE_COLUMN} IS NOT NULL"),
        ["server", "isp_id"],
        n="count(*)",
        shaped=f"sum({_RATE_COLUMN})",
    )
    isp_window = "OVER (PARTITION BY isp_id)"
    return aggregate(
        with_columns(
            server_isp_totals,
            expected=f"n * sum(shaped) {isp_window} / sum(n) {isp_window}",
        ),
        ["server"],
        number_ip="sum(n)",
        measured_rate="sum(shaped) / sum(n)",
        expected_rate="sum(expected) / sum(n)",
        bias="sum(shaped - expected) / sum(n)",
    )


def _standard_error_expr(expr: str) -> str:
    return f"stddev_samp({expr}) / sqrt(count({expr}))"
