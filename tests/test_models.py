"""Test that models recover known structure from synthetic data and handle degenerate inputs."""

import random
from unittest import mock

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
from throttlescope.models import binomial, clusters, features, least_squares, tree

POINT_SCHEMA = {
    "test_id": "bigint",
    "isp_name": "string",
    **dict.fromkeys(features.TEST_FEATURES, "double"),
}

ADDRESS_SCHEMA = {
    "ip": "string",
    "isp_name": "string",
    **dict.fromkeys(["n_tests", "n_shaped", "n_unshaped"], "bigint"),
    **dict.fromkeys(features.ADDRESS_MEANS, "double"),
}


def make_points_df(spark, rows):
    return make_df(spark, POINT_SCHEMA, [(n, *row) for n, row in enumerate(rows)])


def test_regression_recovers_coefficients_for_thousands_of_servers(spark):
    tests = [
        {"server": f"s'{n:04}", "upshaper": shaped, "client_version": version}
        | {"upcapacity": 500 + n - 40 * shaped + 7 * version}
        for n in range(5000)
        for shaped, version in ((True, 1), (False, 1), (False, 2 + n % 3))
    ]
    actual = collect_as_map(
        least_squares.capacity_regression(make_tests(spark, tests)), "term", "estimate"
    )
    expected = {"intercept": 500, "upshaper": -40, "client_version": 7}
    assert actual == pytest.approx(
        expected | {f"server=s'{n:04}": n for n in range(1, 5000)}
    )


def test_rank_deficient_regression_returns_terms_with_null_estimates(spark):
    tests = [
        {
            "server": server,
            "upshaper": n % 2 == 0,
            "client_version": 3,
            "upcapacity": 100 + n,
        }
        for n, server in enumerate("aaabbb")
    ]
    terms = collect_tuples(least_squares.capacity_regression(make_tests(spark, tests)))
    names = ("client_version", "intercept", "server=b", "upshaper")
    assert terms == [(name, None, None, 6) for name in names]


@pytest.mark.parametrize("addresses", [1, 3, 12])
def test_rank_deficient_binomial_model_returns_all_terms(spark, addresses):
    client = {
        "client_version": 3,
        "sleeptime": 1,
        "downcapacity": 900,
        "downshaper": False,
    }
    tests = [
        {"ip": str(n), "upcapacity": 100 + n, "upshaper": n > 1, **client}
        for n in range(addresses)
    ]
    model = binomial.fit_shaping_model(
        features.build_address_features(make_tests(spark, tests))
    )
    expected = dict.fromkeys(["intercept", *features.ADDRESS_MEANS], addresses)
    assert collect_as_map(model, "term", "n_ips") == expected


def test_binomial_model_handles_thousands_of_levels_and_empty_level_name(spark):
    """Replicating two ISPs preserves their estimates and reduces the slopes' standard errors."""
    rng = np.random.default_rng(0)
    mean_cols = list(features.ADDRESS_MEANS)
    n_copies = 2500
    base_rows = [
        {
            "ip": "a",
            "isp_name": "ab"[n % 2],
            "n_tests": 9,
            "n_shaped": n_shaped,
            "n_unshaped": 9 - n_shaped,
        }
        | dict(zip(mean_cols, rng.uniform(1, 9, 4), strict=True))
        for n, n_shaped in enumerate(rng.integers(1, 9, 12))
    ]
    n_shaped = np.array([address["n_shaped"] for address in base_rows], float)
    names, x = textbook.design_matrix(base_rows, mean_cols, "isp_name", "isp")
    estimates, std_errors = textbook.fit_logistic(x, n_shaped, np.full(12, 9.0))
    probs = 1 / (1 + np.exp(-x @ estimates))
    level_variances = [
        1 / (9 * probs * (1 - probs))[level::2].sum() for level in (0, 1)
    ]
    variance_floors = {"intercept": level_variances[0], "isp=b": sum(level_variances)}
    expected = {
        name: (
            estimate,
            np.sqrt(
                variance_floors.get(name, 0) * (1 - 1 / n_copies)
                + std_error**2 / n_copies
            ),
        )
        for name, estimate, std_error in zip(names, estimates, std_errors, strict=True)
    }
    expected |= dict.fromkeys(
        (f"isp=b{n}" for n in range(n_copies)), expected.pop("isp=b")
    )
    expected |= {
        f"isp=a{n}": (0, np.sqrt(2 * level_variances[0])) for n in range(1, n_copies)
    }
    rows = [
        address | {"isp_name": f"{address['isp_name']}{n}".replace("a0", "")}
        for n in range(n_copies)
        for address in base_rows
    ]
    isp_factor = binomial.Factor("isp_name", "isp")
    model = binomial.fit_shaping_model(make_df(spark, ADDRESS_SCHEMA, rows), isp_factor)
    actual = collect_tuples(model, "term", "estimate", "std_error")
    assert [term for term, *_ in actual] == sorted(expected)
    assert np.allclose(
        [row[1:] for row in actual], [expected[row[0]] for row in actual], 1e-6, 1e-9
    )


def test_isp_profiles_have_no_z_score_for_zero_variance_features(spark):
    constants = {
        "upshaper": True,
        "downshaper": False,
        "upshapingrate": 50,
        "downshapingrate": 60,
    }
    constants |= {
        f"{bound}{direction}burstsize": 9
        for bound in ("min", "max")
        for direction in ("up", "down")
    }
    rows = [
        ("a", 0.1, 10),
        ("a", 0.2, 10),
        ("a", 0.3, 10),
        ("b", 0.2, 30),
        ("c", None, 99),
    ]
    tests = [
        {"server": s, "upcapacity": up, "downcapacity": down, **constants}
        for s, up, down in rows
    ]
    isp_tests = make_tests(spark, tests).withColumnRenamed("server", "isp_name")
    scored = features.build_isp_profiles(isp_tests).filter("z_score IS NOT NULL")
    assert collect_tuples(scored, "isp_name", "feature") == [
        ("a", "downcapacity"),
        ("b", "downcapacity"),
    ]
    assert collect_as_map(scored, "isp_name", "z_score") == pytest.approx(
        {"a": -(0.5**0.5), "b": 0.5**0.5}
    )


def test_tree_learns_known_splits_and_writes_rules(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (
            f"{'Fast' if downcapacity > 5000 else 'Slow'} {upshaper:.0f}",
            upshaper,
            0.0,
            rng.uniform(99, 999),
            downcapacity,
        )
        for upshaper in (0.0, 1.0)
        for downcapacity in (1000.0, 2000.0, 8000.0, 9000.0)
        for _ in range(20)
    ]
    model = tree.fit_isp_tree(make_points_df(spark, rows))
    assert all(
        row["isp_name"] == row["predicted_isp_name"]
        for row in collect_dicts(model.predictions)
    )
    model.write_rules(str(tmp_path / "rules"))
    (rules_file,) = (tmp_path / "rules").glob("part-*")
    for phrase in (
        "If (downcapacity < 8000.0)",
        "If (not upshaper)",
        "Predict: Slow 1",
    ):
        assert phrase in rules_file.read_text()


def test_tree_accuracy_is_robust_to_small_separable_classes(spark):
    rows = [("A", float(n % 20 < 11), 0.0, 500.0, 5000.0) for n in range(100_000)]
    rows += [("B", float(n % 20 < 9), 0.0, 500.0, 5000.0) for n in range(100_000)]
    minority_profiles = [
        (1, 500, 5000),
        (0, 50, 5000),
        (0, 900, 5000),
        (0, 500, 500),
        (0, 500, 9000),
    ]
    rows += [
        (str(profile), n % 2, *profile)
        for profile in minority_profiles
        for n in range(1040)
    ]
    predictions = tree.fit_isp_tree(
        make_points_df(spark, rows).checkpoint()
    ).predictions
    assert predictions.filter("isp_name = predicted_isp_name").count() >= 110_000


def test_tree_for_single_isp_has_one_leaf(spark):
    model = tree.fit_isp_tree(make_points_df(spark, [("Only", 0.0, 1.0, 5.0, 6.0)] * 3))
    assert (
        collect_tuples(model.predictions, "leaf_id", "predicted_isp_name")
        == [(0, "Only")] * 3
    )


@pytest.mark.parametrize(
    "capacities",
    [
        pytest.param([100.0], id="one point"),
        pytest.param([100.0, 900.0, 5000.0], id="three points"),
        pytest.param(
            [100.0, 100.01, 100.02, 100.03, 250000.0], id="five points in two cells"
        ),
    ],
)
def test_up_to_five_distinct_points_get_separate_clusters(spark, capacities):
    rows = [
        ("a", 1.0, 0.0, capacity, 700.0) for capacity in capacities for _ in range(30)
    ]
    clustered = clusters.cluster_tests(make_points_df(spark, rows))
    assignments = set(
        collect_tuples(clustered, "z_upcapacity", "z_downcapacity", "cluster")
    )
    assert (
        len(assignments)
        == len({cluster for *_, cluster in assignments})
        == len(capacities)
    )
    assert {z_down for _, z_down, _ in assignments} == {0}


def test_clustering_refines_grid_without_fitting_every_point(spark):
    """An extreme outlier puts four distinct groups in a single cell of the initial grid."""
    rng = np.random.default_rng(0)
    capacities = np.repeat([100, 200, 300, 400], 5000) + rng.normal(0, 5, 20_000)
    rows = [("a", 1.0, 0.0, capacity, 700.0) for capacity in (*capacities, 1e7)]
    with mock.patch.object(
        clusters, "_best_fit", wraps=clusters._best_fit
    ) as best_fit_spy:
        assignments = collect_as_map(
            clusters.cluster_tests(make_points_df(spark, rows)), "test_id", "cluster"
        )
    assert len({(n // 5000, cluster) for n, cluster in assignments.items()}) == 5
    assert len(set(assignments.values())) == 5
    assert max(call.args[0].count() for call in best_fit_spy.call_args_list) < 1000
