"""Check summary statistics and hypothesis tests on hand-computed cases and very large counts."""

import math
import random
from datetime import date, datetime
from statistics import NormalDist

import numpy as np
import pytest

from tests import textbook
from tests.support import (
    collect_dicts,
    make_df,
    collect_as_map,
    make_tests,
    collect_tuples,
)
from throttlescope.functions import distributions
from throttlescope.operators import (
    association,
    densities,
    quantiles,
    reliability,
    summaries,
    timeline,
)
from throttlescope.operators.frames import aggregate, project


def make_up_capacity_tests(spark, *capacities):
    return make_tests(
        spark, ({"upcapacity": value, "upshaper": True} for value in capacities)
    )


def test_reliability_metrics_for_frequent_testers(spark):
    counts_by_ip = {
        "a": (40, 10),
        "b": (0, 60),
        "c": (25, 25),
        "d": (5, 45),
        "too few": (20, 29),
    }
    tests = [
        {"ip": ip, "upshaper": n < n_shaped}
        for ip, (n_shaped, n_unshaped) in counts_by_ip.items()
        for n in range(n_shaped + n_unshaped)
    ]
    error_rates = reliability.compute_error_rates(
        reliability.find_frequent_testers(make_tests(spark, tests))
    )
    is_upstream = "flag = 'up'"
    assert collect_as_map(error_rates.filter(is_upstream), "ip", "error_rate") == dict(
        a=0.2, b=0, c=0.5, d=0.1
    )

    summary = {
        row[0]: row[1:]
        for row in collect_tuples(reliability.error_rate_summary(error_rates))
    }
    assert summary["up"] == pytest.approx(
        (4, 4, 0.2, 0.2 - 0.2117, 0.2 + 0.2117), abs=1e-4
    )
    assert summary["down"] == (4, 0, None, None, None)

    (matrix,) = collect_dicts(
        reliability.confusion_matrix(error_rates).filter(is_upstream)
    )
    cells = [matrix[name] for name in ("true_ips", "false_ips", "tp", "fn", "fp", "tn")]
    assert cells == [2, 2, 66, 34, 5, 105]
    assert matrix["correction"] == pytest.approx(29 / 210)

    bins = collect_as_map(
        reliability.error_rate_histogram(error_rates).filter(is_upstream),
        "bin",
        "n_ips",
    )
    assert list(bins.values()) == [1, 1, 0, 1, 0, 0, 0, 0, 0, 1]


def test_quantiles_of_sparse_dense_and_tiny_groups(spark):
    rng = random.Random(1)
    groups = {
        None: [rng.randrange(-(10**7), 10**7) for _ in range(667)] + [12345] * 333,
        "crowded": [rng.randrange(10**6, 10**6 + 10**5) / 100 for _ in range(4003)],
        "one": [5.5],
        "two": [-1, 2**31],
    }
    rows = [(name, float(value)) for name in groups for value in groups[name]] + [
        ("one", None)
    ]
    statistics = {f"q{k}": quantiles.quantile(k, 7) for k in range(8)}
    statistics |= {"trimmed": quantiles.trimmed_mean(20), "mean": quantiles.MEAN}
    df = make_df(spark, {"g": "string", "value": "double"}, rows)
    actual = {
        g: stats
        for g, *stats in collect_tuples(
            quantiles.compute_order_statistics(df, ["g"], statistics)
        )
    }
    for name, values in groups.items():
        n_trim = len(values) // 5
        means = np.mean(sorted(values)[n_trim : len(values) - n_trim]), np.mean(values)
        expected = [*np.quantile(values, np.arange(8) / 7), *means]
        assert actual[name] == pytest.approx(expected, rel=1e-12)


def test_quantiles_are_exact_for_trillions_of_values(spark):
    trillion = 10**12
    schema = {"value": "double", "n": "bigint", "n_upto": "bigint", "n_total": "bigint"}
    value_counts = [
        (100.0, 3 * trillion, 3 * trillion, 10 * trillion),
        (1e6, 7 * trillion, 10 * trillion, 10 * trillion),
    ]
    actual = aggregate(
        make_df(spark, schema, value_counts), [], q=quantiles.quantile(3, 10).expression
    )
    assert collect_tuples(actual) == [(0.3 * 100 + 0.7 * 10**6,)]


def test_boxplot_uses_tukey_hinges_and_inclusive_fences(spark):
    tests = make_up_capacity_tests(
        spark, 69.79, 100.1, 100.1, 110, 111, 120.3, 120.3, 150.6, 10000
    )
    assert collect_tuples(summaries.boxplot_stats(tests)) == [
        ("up_shaped", 8, 100.1, 100.1, 110.5, 120.3, 150.6, 1)
    ]


def test_histogram_bins_include_upper_edge(spark):
    tests = make_up_capacity_tests(spark, 0, 10, 10.01, 20, 40)
    histogram = densities.capacity_histogram(tests, {"up": 20, "down": 2}, bins=2)
    assert collect_tuples(histogram) == [
        ("down", "zoom", 1, 0, 1, 0),
        ("down", "zoom", 2, 1, 2, 0),
        ("up", "full", 1, 0, 20, 4),
        ("up", "full", 2, 20, 40, 1),
        ("up", "zoom", 1, 0, 10, 2),
        ("up", "zoom", 2, 10, 20, 1),
    ]


def test_kernel_density_handles_widely_separated_values(spark):
    curve = densities.kernel_density(
        make_up_capacity_tests(spark, 1, 21), {"s": "upcapacity"}
    )
    x, density = np.array(collect_tuples(curve, "x", "density")).T
    assert len(x) == 512 and density.min() == 0
    assert np.trapezoid(density, x) == pytest.approx(NormalDist().cdf(3), abs=1e-3)


def test_calendar_grid_covers_leap_year_starting_on_sunday(spark):
    calendar = timeline.calendar_grid(
        make_tests(spark, [{"date_test": datetime(2012, 3, 1)}])
    )
    days = collect_tuples(calendar, "test_date", "weekday", "week", "n_tests")
    assert len(days) == 366
    assert days[0] == (date(2012, 1, 1), 0, 2, None)
    assert days[-1] == (date(2012, 12, 31), 1, 54, None)
    assert [day for day in days if day[3] is not None] == [(date(2012, 3, 1), 4, 10, 1)]


def test_student_t_distribution_matches_closed_forms(spark):
    df = make_df(spark, {"dof": "double"}, [(1.0,), (2.0,), (1e12,), (None,)])
    tail_prob = distributions.student_two_sided("3D", "dof")
    actual = project(
        df, "dof", tail=tail_prob, critical=distributions.student_critical_95("dof")
    )
    null_dof, cauchy, two_dof, normal = (row[1:] for row in collect_tuples(actual))
    assert null_dof == (None, None)
    assert cauchy == pytest.approx(
        (1 - 2 * math.atan(3) / math.pi, math.tan(0.475 * math.pi))
    )
    assert two_dof == pytest.approx(
        (1 - 3 / math.sqrt(11), 0.95 * math.sqrt(2 / (1 - 0.95**2)))
    )
    assert normal == pytest.approx(
        (2 * NormalDist().cdf(-3), NormalDist().inv_cdf(0.975))
    )


def make_contingency_tables(spark, tables):
    count_cols = ("n_both", "n_up_only", "n_down_only", "n_neither")
    rows = [(n, *table) for n, table in enumerate(tables)]
    return make_df(spark, dict.fromkeys(("g", *count_cols), "bigint"), rows)


def test_fisher_exact_matches_exact_arithmetic_reference(spark):
    small_tables = [
        (a, b, c, d)
        for a in (0, 1, 9)
        for b in (0, 3, 21)
        for c in (0, 3)
        for d in (1, 9)
    ]
    tables = [
        *small_tables,
        (0, 0, 0, 0),
        (3000, 3100, 3100, 3000),
        (5, 900, 40, 30000),
        (900, 1, 1, 900),
    ]
    actual = collect_as_map(
        association.fisher_exact_test(make_contingency_tables(spark, tables), "g"),
        "g",
        "p_value",
    )
    expected = [textbook.fisher_exact_test(*table)["p_value"] for table in tables]
    assert list(actual.values()) == pytest.approx(expected, rel=1e-10, abs=0)


def test_fisher_exact_converges_to_chi_square_for_large_counts(spark):
    tables = make_contingency_tables(
        spark, [(10**10 + 400_000, 10**10, 10**10, 10**10)]
    )
    ((fisher_p,),) = collect_tuples(
        association.fisher_exact_test(tables, "g"), "p_value"
    )
    ((chi_square_p,),) = collect_tuples(
        association.chi_square_test(tables, "g"), "p_value"
    )
    assert fisher_p == pytest.approx(chi_square_p, rel=1e-4)
    assert chi_square_p == pytest.approx(2 * NormalDist().cdf(-2), rel=1e-3)
