"""Shaping rates per address, country, region and ISP.

Each rate is a mean of means: first over the tests of each address, then over addresses with equal
weight. A client that ran thousands of tests therefore counts once. The first step also limits
skew, since partial aggregation reduces each address to one row per task before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from throttlescope.functions.measures import (
    SHAPED_EITHER_STRICT,
    burst_midpoint,
    capacity,
    speed_reduction,
)
from throttlescope.functions.syntax import explode_records, text
from throttlescope.operators.frames import (
    aggregate,
    with_columns,
    repartition_by_size,
    project,
)
from throttlescope.operators.joins import can_broadcast
from throttlescope.operators.networks import (
    get_address_networks,
    attach_isp,
    attach_network,
)
from throttlescope.operators.quality import MIN_REPEATS, REPORT_TIER, filter_quality
from throttlescope.schemas import DIRECTIONS, RATES

# Per-test input for each rate; null when the test has no data for that rate.
RATE_INPUTS = {
    "up_shape_rate": "double(upshaper)",
    "down_shape_rate": "double(downshaper)",
    "up_or_down_shape_rate": f"double({SHAPED_EITHER_STRICT})",
    "up_speed_reduction_rate": speed_reduction("up"),
    "down_speed_reduction_rate": speed_reduction("down"),
}

# Two-stage mean: compute partial sums and counts, then merge and divide them.
RATE_SUMS = {
    f"{rate}_{agg_func}": f"{agg_func}({rate})"
    for rate in RATES
    for agg_func in ("sum", "count")
}
RATES_FROM_SUMS = {
    rate: f"try_divide(sum({rate}_sum), sum({rate}_count))" for rate in RATES
}

# Aggregates for the test count and date range: one set for individual tests and one for
# pre-aggregated rows.
TEST_COVERAGE_AGGS = {
    "number_tests": "count(*)",
    "begin_date": "date(min(date_test))",
    "end_date": "date(max(date_test))",
}
GROUP_COVERAGE_AGGS = {
    "number_tests": "sum(number_tests)",
    "begin_date": "min(begin_date)",
    "end_date": "max(end_date)",
}

# Partial sums and counts for a single test, computed without aggregation.
SINGLE_TEST_SUMS = {
    **{f"{rate}_sum": expr for rate, expr in RATE_INPUTS.items()},
    **{f"{rate}_count": f"nvl2({expr}, 1L, 0L)" for rate, expr in RATE_INPUTS.items()},
    "number_tests": "1L",
}


def compute_address_rates(
    tests: DataFrame, by: Sequence[str] = (), **extra_aggs: str
) -> DataFrame:
    """Compute the five rates, test count and date range, grouped by address and the `by` columns.

    `extra_aggs` are computed in the same pass over the tests.
    """
    mean_aggs = {rate: f"avg({expr})" for rate, expr in RATE_INPUTS.items()}
    return aggregate(
        tests, ["ip", *by], **mean_aggs, **TEST_COVERAGE_AGGS, **extra_aggs
    )


def compute_repeat_tester_rates(
    graded_tests: DataFrame, min_tests: int = MIN_REPEATS
) -> DataFrame:
    """Compute per-address rates over the tests that `mark_repeat_testers` would grade as good.

    A single aggregation counts all tests of an address and averages the plausible ones.
    """
    quality_filter = "FILTER (WHERE nvl(data_quality, 0) = 0)"
    address_rates = aggregate(
        graded_tests,
        ["ip"],
        **{rate: f"avg({expr}) {quality_filter}" for rate, expr in RATE_INPUTS.items()},
        number_tests=f"count(*) {quality_filter}",
        begin_date=f"date(min(date_test) {quality_filter})",
        end_date=f"date(max(date_test) {quality_filter})",
        ip_tests="count(*)",
    )
    return address_rates.filter(f"ip_tests >= {min_tests} AND number_tests > 0").drop(
        "ip_tests"
    )


def sum_tests(tests: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each rate's partial sum and count, plus the test count and date range, per group."""
    return aggregate(
        with_columns(tests, **RATE_INPUTS), by, **RATE_SUMS, **TEST_COVERAGE_AGGS
    )


def merge_sums(
    partial_sums: DataFrame, by: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Merge partial aggregates from `sum_tests`, grouping by the `by` columns."""
    sum_aggs = {name: f"sum({name})" for name in RATE_SUMS}
    return aggregate(partial_sums, by, **sum_aggs, **GROUP_COVERAGE_AGGS, **extra_aggs)


def sum_tests_by_network(
    tests: DataFrame, ip_as: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Apply `sum_tests` per address with a known network, split by the `allocated` flag.

    If the networks table is too large to broadcast, tests are pre-aggregated by day before the
    join. Even the most active address then has only a few thousand rows, so no salting is needed.
    """
    networks = get_address_networks(ip_as)
    group_keys = ["ip", *by, "as_number", "country_code_as", "allocated"]
    if can_broadcast(networks):
        return sum_tests(attach_network(tests, networks), group_keys)
    daily_sums = sum_tests(
        with_columns(tests, day="date(date_test)"), ["ip", *by, "day"]
    )
    return merge_sums(
        attach_network(repartition_by_size(daily_sums, "ip"), networks, day="day"),
        group_keys,
    )


def compute_rates_from_sums(partial_sums: DataFrame) -> DataFrame:
    """Replace each row's sums and counts from `sum_tests` with the resulting rates."""
    rate_exprs = {rate: f"try_divide({rate}_sum, {rate}_count)" for rate in RATES}
    return with_columns(partial_sums, **rate_exprs).drop(*RATE_SUMS)


def compute_allocated_address_rates(
    graded_tests: DataFrame,
    ip_as: DataFrame,
    by: Sequence[str] = (),
    tier: str = REPORT_TIER,
) -> DataFrame:
    """Compute per-address rates with network columns, using tests in `tier` since allocation."""
    partial_sums = sum_tests_by_network(filter_quality(graded_tests, tier), ip_as, by)
    return compute_rates_from_sums(partial_sums.filter("allocated"))


def average_address_rates(address_rates: DataFrame, by: Sequence[str]) -> DataFrame:
    """Average per-address rates over each group."""
    mean_aggs = {rate: f"avg({rate})" for rate in RATES}
    return aggregate(
        address_rates, by, **mean_aggs, number_ip="count(*)", **GROUP_COVERAGE_AGGS
    )


def compute_country_rates(
    geolocated_addresses: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute rates per country code. Addresses with no geolocation are grouped under null."""
    group_keys = [*by, "country_code"]
    # Spark uses sort-based aggregation for min() on strings, so pre-aggregate by country name.
    sums_by_name = aggregate(
        geolocated_addresses,
        [*group_keys, "country_name"],
        **RATE_SUMS,
        n="count(*)",
        **GROUP_COVERAGE_AGGS,
    )
    return aggregate(
        sums_by_name,
        group_keys,
        country_name="min(country_name)",
        **RATES_FROM_SUMS,
        number_ip="sum(n)",
        **GROUP_COVERAGE_AGGS,
    )


def compute_region_rates(geolocated_addresses: DataFrame) -> DataFrame:
    """Compute rates per country and region. An unknown country or region forms its own group."""
    return average_address_rates(
        geolocated_addresses, ["country_code", "region_code", "region_name"]
    )


def compute_isp_rates(
    addresses_with_isp: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute rates per ISP and registry country, since one ISP may serve several countries."""
    address_rates = addresses_with_isp.withColumnRenamed(
        "country_code_as", "country_code"
    )
    return average_address_rates(
        address_rates, [*by, "isp_id", "country_code", "isp_name"]
    )


def shaping_by_isp(
    graded_tests: DataFrame,
    ip_as: DataFrame,
    asn_map: DataFrame,
    isp_names: DataFrame,
    tier: str = REPORT_TIER,
) -> DataFrame:
    """Compute per-ISP rates from graded tests, excluding those before the network's allocation."""
    address_rates = compute_allocated_address_rates(graded_tests, ip_as, tier=tier)
    return compute_isp_rates(attach_isp(address_rates, asn_map, isp_names))


def estimate_shaper_settings(tests_with_isp: DataFrame) -> DataFrame:
    """Estimate the mean burst size and shaping rate per ISP and direction from shaped tests only.

    `mean_burst_seconds` is the burst duration at full capacity.
    """
    directions_expr = explode_records(
        {
            "direction": text(side),
            "shaped": f"{side}shaper",
            "mean_burst_kb": burst_midpoint(side),
            "mean_burst_seconds": f"try_divide(8 * {burst_midpoint(side)}, {capacity(side)})",
            "mean_shaping_rate": f"{side}shapingrate",
        }
        for side in DIRECTIONS
    )
    group_keys = ["isp_id", "isp_name", "direction"]
    mean_aggs = {
        name: f"avg({name})"
        for name in ("mean_burst_kb", "mean_burst_seconds", "mean_shaping_rate")
    }
    shaped_tests = project(
        tests_with_isp, "ip", "isp_id", "isp_name", directions_expr
    ).filter("shaped")
    address_means = aggregate(
        shaped_tests, ["ip", *group_keys], **mean_aggs, n="count(*)"
    )
    return aggregate(
        address_means,
        group_keys,
        **mean_aggs,
        number_ip="count(*)",
        number_tests="sum(n)",
    )


def compute_yearly_isp_trend(
    graded_tests: DataFrame, ip_as: DataFrame, asn_map: DataFrame, isp_names: DataFrame
) -> DataFrame:
    """Compute each ISP's yearly either-direction shaping rate and the previous calendar year's."""
    address_rates = compute_allocated_address_rates(
        with_columns(graded_tests, year="year(date_test)"), ip_as, ["year"]
    )
    return project(
        average_address_rates(
            attach_isp(address_rates, asn_map, isp_names), ["isp_id", "year"]
        ),
        "isp_id",
        "year",
        "number_ip",
        "number_tests",
        "up_or_down_shape_rate",
        previous_rate="""max(up_or_down_shape_rate) OVER (
            PARTITION BY isp_id ORDER BY year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)""",
    )
