"""Test averages of per-IP rates, result grids and rankings against hand-computed values."""

from datetime import date, datetime

import pytest

from tests.support import (
    fill_test_defaults,
    collect_dicts,
    make_df,
    collect_as_map,
    make_tests,
    collect_tuples,
)
from throttlescope import schemas
from throttlescope.operators import grid, league, quality, rates
from throttlescope.operators.frames import with_columns

LINK_CAPACITIES = {"upcapacity": 1000, "downcapacity": 8000}
UNSHAPED = {"upshaper": False, "downshaper": False}
FREQUENT_IP_TESTS = [
    {
        "ip": "a",
        **LINK_CAPACITIES,
        "upshaper": True,
        "upshapingrate": 600,
        "downshaper": False,
    },
    {"ip": "a", **LINK_CAPACITIES, **UNSHAPED},
    {"ip": "a", **LINK_CAPACITIES, **UNSHAPED},
]
OTHER_IP_TESTS = [
    {"ip": "b", **LINK_CAPACITIES, "upshaper": True, "upshapingrate": 800}
    | {"downshaper": True, "downshapingrate": 2000},
    {"ip": "c", **LINK_CAPACITIES, "upshaper": True, "upshapingrate": 400},
]


def make_single_isp_tables(spark, allocation_date: date):
    return (
        make_df(spark, schemas.IP_AS, [("192.0.2.1", 7, "XA", allocation_date, None)]),
        make_df(spark, schemas.ASN_MAP, [(7, 1)]),
        make_df(spark, schemas.ISP_NAMES, [(1, "One")]),
    )


@pytest.mark.parametrize("repeats", [1, 500])
def test_country_rates_weight_each_ip_equally(spark, repeats):
    tests = make_tests(spark, FREQUENT_IP_TESTS * repeats + OTHER_IP_TESTS)
    geolocated_rates = with_columns(
        rates.compute_address_rates(tests), country_code="'XA'", country_name="ip"
    )
    (country,) = collect_dicts(rates.compute_country_rates(geolocated_rates))
    expected = [7 / 9, 1 / 2, 2 / 3, 0.4, 0.75]
    assert [country[rate] for rate in schemas.RATES] == pytest.approx(expected)
    assert (country["number_ip"], country["number_tests"]) == (3, 3 * repeats + 2)
    assert country["country_name"] == "a"


def test_only_strict_tiers_exclude_tests_before_network_allocation(spark):
    before_allocation = datetime(2012, 12, 31, 23, 59)
    allocated_at = datetime(2013, 1, 1)
    cases = [
        (before_allocation, 0),
        (before_allocation, None),
        (allocated_at, 0),
        (allocated_at, None),
        (allocated_at, 2),
    ]
    rows = fill_test_defaults(
        {"date_test": ts, "data_quality": grade} for ts, grade in cases
    )
    graded = make_df(spark, {**schemas.TESTS, "data_quality": "int"}, rows)
    ip_as, *isp_tables = make_single_isp_tables(spark, allocated_at.date())
    sums = grid.compute_partial_sums_by_network(
        graded, ip_as, as_of=datetime(2013, 7, 1)
    )
    assert collect_tuples(
        grid.build_isp_grid(sums, *isp_tables), "period", "tier", "number_tests"
    ) == [
        ("all_data", "0", 1),
        ("all_data", "1", 4),
        ("all_data", "2", 5),
        ("all_data", "NULL", 2),
        ("last_6_months", "0", 1),
        ("last_6_months", "1", 2),
        ("last_6_months", "2", 3),
        ("last_6_months", "NULL", 2),
    ]


def test_trend_previous_rate_is_null_after_missing_year(spark):
    shaped_by_year = {2010: True, 2011: False, 2013: True}
    rows = (
        {**UNSHAPED, "upshaper": v, "date_test": datetime(y, 6, 1)}
        for y, v in shaped_by_year.items()
    )
    graded = quality.grade_quality(make_tests(spark, rows))
    trend = rates.compute_yearly_isp_trend(
        graded, *make_single_isp_tables(spark, date(2000, 1, 1))
    )
    assert collect_as_map(trend, "year", "previous_rate") == {
        2010: None,
        2011: 1.0,
        2013: None,
    }


def test_support_thresholds_are_exclusive(spark):
    schema = {"country_code": "string", "number_ip": "bigint", "number_tests": "bigint"}
    rows = [
        ("XA", 50, 101),
        ("XB", 51, 100),
        *((c, 51, 101) for c in ("NA", "A1", "A2", None)),
    ]
    filtered = league.filter_support(
        make_df(spark, schema, rows), league.COUNTRY_SUPPORT
    )
    assert collect_tuples(filtered, "country_code") == [("A2",), ("NA",)]


def test_floating_point_error_does_not_affect_rank_or_shaping_flag(spark):
    rate_by_isp = {"B": 0.3, "A": 0.1 + 0.2, "C": 0.30001, "D": None}
    support = {"country_code": "XA", "number_ip": 21, "number_tests": 51}
    rows = [
        {**support, "isp_name": n, "up_or_down_shape_rate": r}
        for n, r in rate_by_isp.items()
    ]
    ranking = league.build_isp_ranking(make_df(spark, schemas.ISP_RATES, rows))
    assert collect_tuples(ranking, "position", "isp_name", "likely_shaping") == [
        (1, "D", False),
        (2, "A", False),
        (3, "B", False),
        (4, "C", True),
    ]
