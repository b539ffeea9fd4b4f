"""Compute rates for every period and quality tier in a single pass over the tests.

Periods and tiers are both nested, so a test belongs to several of the twelve grid cells. Tests are
pre-aggregated by address, `recency` and `doubt`, and only these few partial sums per address are
exploded into their cells.

Per-address rates are then summed into *totals* per country or network. Unlike means, totals can be
updated incrementally: a changed address is retracted with `sign` -1 and re-added with its new
values.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from throttlescope.functions.syntax import explode_records, text, sum_of
from throttlescope.operators.frames import (
    aggregate,
    with_columns,
    repartition_by_size,
    project,
)
from throttlescope.operators.networks import attach_isp
from throttlescope.operators.quality import (
    DOUBT_SCORE_EXPR,
    PERIODS,
    TIERS,
    in_period_expr,
)
from throttlescope.operators.rates import (
    GROUP_COVERAGE_AGGS,
    RATE_SUMS,
    RATES_FROM_SUMS,
    merge_sums,
    sum_tests,
    sum_tests_by_network,
)
from throttlescope.schemas import GRID_CELL, RATES, RESULT_MEASURES

COUNTRY_SCHEMA = {"country_code": "string", "country_name": "string"}
NETWORK_SCHEMA = {"as_number": "bigint", "country_code_as": "string"}

_COVERAGE_SCHEMA = {name: RESULT_MEASURES[name] for name in GROUP_COVERAGE_AGGS}
SUMS_SCHEMA = {
    name: "bigint" if name.endswith("_count") else "double" for name in RATE_SUMS
} | _COVERAGE_SCHEMA

# Totals store rates as fixed-point integers, so that retractions leave no floating-point error.
_FIXED_POINT_SCALE = 2**52
TOTALS_SCHEMA = (
    SUMS_SCHEMA
    | {f"{rate}_sum": "decimal(38,0)" for rate in RATES}
    | {"number_ip": "bigint"}
)

# Tiers that accept lower-quality tests also accept tests that predate the network's allocation.
_ALLOCATION_RULE = "allocated OR tier IN ('1', '2')"


def with_recency(graded: DataFrame, as_of: datetime) -> DataFrame:
    """Add each test's `doubt` score and `recency`, the number of periods that contain it."""
    recency = sum_of(f"int({in_period_expr(period, as_of)})" for period in PERIODS)
    return with_columns(graded, recency=recency, doubt=DOUBT_SCORE_EXPR)


def compute_partial_sums(graded: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate the sums and counts for each rate by address, `recency` and `doubt`."""
    return sum_tests(with_recency(graded, as_of), ["ip", "recency", "doubt"])


def compute_partial_sums_by_network(
    graded: DataFrame, ip_as: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute partial sums for addresses with a network, adding network and allocation columns."""
    return sum_tests_by_network(
        with_recency(graded, as_of), ip_as, ["recency", "doubt"]
    )


def build_country_grid(geolocated_sums: DataFrame) -> DataFrame:
    """Compute rates per period, tier and country from geolocated partial sums."""
    return country_results(country_totals(geolocated_sums))


def build_isp_grid(
    network_sums: DataFrame, asn_map: DataFrame, isp_names: DataFrame
) -> DataFrame:
    """Compute rates per period, tier, ISP and registry country."""
    return isp_results(network_totals(network_sums), asn_map, isp_names)


def country_totals(geolocated_sums: DataFrame) -> DataFrame:
    return sum_address_rates(
        _compute_address_cell_rates(geolocated_sums, COUNTRY_SCHEMA),
        [*GRID_CELL, *COUNTRY_SCHEMA],
    )


def network_totals(network_sums: DataFrame) -> DataFrame:
    with_asn = network_sums.filter("as_number IS NOT NULL")
    return sum_address_rates(
        _compute_address_cell_rates(with_asn, NETWORK_SCHEMA, _ALLOCATION_RULE),
        [*GRID_CELL, *NETWORK_SCHEMA],
    )


def sum_address_rates(addresses: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum per-address rates into group totals, weighting each row by its `sign`."""
    return aggregate(
        addresses,
        by,
        **{
            f"{rate}_sum": f"sum({_fixed_point_expr(f'sign * {rate}')})"
            for rate in RATES
        },
        **{f"{rate}_count": f"sum(nvl2({rate}, sign, 0))" for rate in RATES},
        **GROUP_COVERAGE_AGGS
        | {"number_tests": "sum(sign * number_tests)", "number_ip": "sum(sign)"},
    )


def merge_totals(totals: DataFrame, deltas: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge `deltas` into `totals`. No group may lose an address, as date ranges can only grow."""
    return merge_sums(totals.unionByName(deltas), by, number_ip="sum(number_ip)")


def country_results(
    totals: DataFrame, by: Sequence[str] = tuple(GRID_CELL)
) -> DataFrame:
    """Compute rates per country code. Addresses with no country are grouped under a null code."""
    return _compute_means(
        totals, [*by, "country_code"], country_name="min(country_name)"
    )


def isp_results(
    totals: DataFrame, asn_map: DataFrame, isp_names: DataFrame
) -> DataFrame:
    """Compute rates per ISP and registry country. The totals can be reused with a new ASN map."""
    networks = totals.withColumnRenamed("country_code_as", "country_code")
    keys = [*GRID_CELL, "isp_id", "country_code", "isp_name"]
    return _compute_means(attach_isp(networks, asn_map, isp_names), keys)


def _fixed_point_expr(rate: str) -> str:
    # Casting via bigint is much faster, and would overflow only for implausibly large rates.
    scaled = f"rint({rate} * {_FIXED_POINT_SCALE})"
    return f"if(abs({rate}) < 1024, bigint({scaled}), CAST({scaled} AS decimal(38,0)))"


def _compute_means(totals: DataFrame, by: Sequence[str], **labels: str) -> DataFrame:
    means = {
        r: f"try_divide(double(sum({r}_sum)) / {_FIXED_POINT_SCALE}, sum({r}_count))"
        for r in RATES
    }
    return aggregate(
        totals, by, **labels, **means, number_ip="sum(number_ip)", **GROUP_COVERAGE_AGGS
    )


def _compute_address_cell_rates(
    sums: DataFrame, attributes: Sequence[str], rule: str = "true"
) -> DataFrame:
    """Compute per-address rates for each grid cell from its partial sums that satisfy `rule`.

    `sums` may include a `sign` column, and a 1-based `first_period` to skip the widest periods.
    """
    defaults = {
        name: 1 for name in ("sign", "first_period") if name not in sums.columns
    }
    cells = explode_records(
        {
            "period": text(period),
            "tier": text(tier),
            "period_no": period_no,
            "max_doubt": max_doubt,
        }
        for period_no, period in enumerate(PERIODS, start=1)
        for tier, max_doubt in TIERS.items()
    )
    # Repartition before exploding, so the aggregation does not shuffle the exploded rows. Spark
    # skips this shuffle if the sums already have the same partitioning.
    cell_sums = project(
        repartition_by_size(with_columns(sums, **defaults), "ip"), "*", cells
    ).filter(
        f"period_no BETWEEN first_period AND recency AND doubt <= max_doubt AND ({rule})"
    )
    keys = ["ip", "sign", *GRID_CELL, *attributes]
    return aggregate(cell_sums, keys, **RATES_FROM_SUMS, **GROUP_COVERAGE_AGGS)
