"""Compare hypothesis tests, sketches, models and reports with in-memory reference results."""

import math
from collections import Counter, defaultdict
from functools import partial
from itertools import combinations

import numpy as np
import pytest

from tests import textbook
from tests.support import assert_same_rows
from throttlescope.models.features import ADDRESS_MEANS, TEST_FEATURES

TWO_SAMPLE_TESTS = {
    "welch_t_test": "t",
    "pooled_t_test": "t",
    "variance_f_test": "f",
    "rank_sum_test": "w",
    "ks_two_sample_test": "d",
}
ASSOCIATION_TESTS = {
    "chi_square_test": "statistic",
    "fisher_exact_test": None,
    "correlation_test": "t",
}
REPORTS = {"build_report": "0001-01-01", "build_recent_report": "2015-01-20"}
MODELS = [
    "capacity_regression",
    "shaping_glm",
    "shaping_glm_country",
    "shaping_glm_isp",
]


@pytest.fixture(scope="module", autouse=True)
def prepare(sample):
    slow_queries = [
        *REPORTS,
        "build_extended_report",
        "isp_tree",
        "cluster_tests",
        "read_published",
    ]
    approx_queries = ["approx_deciles", "approx_capacity_trend", "kernel_density"]
    sample.prepare(
        [*slow_queries, *MODELS, *TWO_SAMPLE_TESTS, *ASSOCIATION_TESTS, *approx_queries]
    )


@pytest.fixture(scope="module")
def report(sample) -> list[dict]:
    return sample.plain("report_tests")


@pytest.fixture(scope="module")
def by_isp(report) -> dict:
    """Group tests by ISP ID, with the full set of tests under the key None."""
    return group_rows(report, lambda test: test["isp_id"]) | {None: report}


@pytest.fixture(scope="module")
def large_isps(report) -> set[str]:
    test_counts = Counter(test["isp_name"] for test in report)
    return {name for name, count in test_counts.items() if count > 1000} - {None}


@pytest.fixture(scope="module")
def large_isp_tests(report, large_isps) -> list[dict]:
    return [
        test
        for test in drop_null_rows(report, *TEST_FEATURES)
        if test["isp_name"] in large_isps
    ]


def group_rows(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def drop_null_rows(rows, *columns) -> list[dict]:
    return [row for row in rows if all(row[name] is not None for name in columns)]


def column(rows, name) -> np.ndarray:
    return np.array([row[name] for row in drop_null_rows(rows, name)], float)


@pytest.mark.parametrize("name", TWO_SAMPLE_TESTS)
def test_two_sample_tests_match_reference(sample, by_isp, name):
    expected = []
    for isp_id, tests in by_isp.items():
        for direction in ("up", "down"):
            valid_rows = drop_null_rows(tests, f"{direction}capacity")
            x, y = (
                [
                    test[f"{direction}capacity"]
                    for test in valid_rows
                    if test[f"{direction}shaper"] is shaped
                ]
                for shaped in (True, False)
            )
            base_row = {
                "isp_id": isp_id,
                "direction": direction,
                "n_shaped": len(x),
                "n_unshaped": len(y),
            }
            expected.append(base_row | getattr(textbook, name)(x, y))
    assert_same_rows(sample[name], expected, rel=1e-7)


@pytest.mark.parametrize("name", ["chi_square_test", "fisher_exact_test"])
def test_independence_tests_match_reference(sample, by_isp, name):
    expected = []
    for isp_id, tests in by_isp.items():
        counts = Counter((test["upshaper"], test["downshaper"]) for test in tests)
        cells = [counts[up, down] for up in (True, False) for down in (True, False)]
        expected.append({"isp_id": isp_id} | getattr(textbook, name)(*cells))
    assert_same_rows(sample[name], expected)


def test_correlation_matches_reference(sample, by_isp):
    expected = []
    for isp_id, tests in by_isp.items():
        pairs = drop_null_rows(tests, "upcapacity", "downcapacity")
        x = column(pairs, "upcapacity")
        y = column(pairs, "downcapacity")
        expected.append({"isp_id": isp_id} | textbook.correlation_test(x, y))
    assert_same_rows(sample["correlation_test"], expected, rel=1e-7)


def test_kernel_density_approximates_exact_kde(sample, report):
    values = np.log1p(column(report, "downcapacity"))
    grid = np.linspace(values.min() - 0.3, values.max() + 0.3, 512)
    exact_density = np.array([np.exp(-50 * (x - values) ** 2).mean() for x in grid])
    exact_density /= 0.1 * math.sqrt(2 * math.pi)
    curve = sorted(sample["kernel_density"], key=lambda row: row["point_no"])
    assert [row["point_no"] for row in curve] == list(range(512))
    assert column(curve, "x") == pytest.approx(grid, rel=1e-12)
    assert column(curve, "density") == pytest.approx(
        exact_density, abs=1e-4 * exact_density.max()
    )


def test_approximate_deciles_are_within_rank_tolerance(sample, by_isp):
    measure_cols = {
        "up_capacity": "upcapacity",
        "down_capacity": "downcapacity",
        "up_burst": "meanupburstsize",
        "down_burst": "meandownburstsize",
    }
    actual = group_rows(
        sample["approx_deciles"], lambda row: (row["isp_id"], row["measure"])
    )
    for isp_id, tests in by_isp.items():
        for measure, source_col in measure_cols.items():
            values = column(tests, source_col)
            if n := len(values):
                rows = sorted(
                    actual.pop((isp_id, measure)), key=lambda row: row["decile"]
                )
                assert [(row["decile"], row["n"]) for row in rows] == [
                    (d, n) for d in range(11)
                ]
                deciles = [row["value"] for row in rows]
                assert deciles == sorted(deciles) and set(deciles) <= set(values)
                assert (deciles[0], deciles[10]) == (values.min(), values.max())
                for decile, value in enumerate(deciles):
                    assert (values < value).sum() <= (decile / 10 + 0.005) * n + 1
                    assert (values <= value).sum() >= (decile / 10 - 0.005) * n - 1
    assert not actual


def test_approximate_trend_is_within_tolerance(sample, report):
    geolocated = drop_null_rows(report, "country_code")
    groups = group_rows(
        geolocated, lambda test: (test["country_code"], test["date_test"].year)
    )
    groups |= group_rows(geolocated, lambda test: (test["country_code"], None))
    for row in sample["approx_capacity_trend"]:
        tests = groups.pop((row["country_code"], row["year"]))
        assert row["n_tests"] == len(tests)
        assert row["approx_ips"] == pytest.approx(
            len({t["ip"] for t in tests}), rel=0.05, abs=3
        )
        for name in ("upcapacity", "downcapacity"):
            values = column(tests, name)
            median = row[f"median_{name}"]
            assert (median is None) == (len(values) == 0)
            if median is not None:
                tail_counts = (values < float(median)).sum(), (
                    values > float(median)
                ).sum()
                assert (
                    float(median) in values
                    and max(tail_counts) <= 0.51 * len(values) + 1
                )
    assert not groups


def make_term_rows(names, estimates, errors, **constants) -> list[dict]:
    return [
        {
            "term": name,
            "estimate": float(estimate),
            "std_error": float(std_error),
            **constants,
        }
        for name, estimate, std_error in zip(names, estimates, errors, strict=True)
    ]


def test_capacity_regression_matches_reference(sample, report):
    valid_rows = drop_null_rows(
        report, "upcapacity", "upshaper", "server", "client_version"
    )
    names, x = textbook.design_matrix(
        valid_rows, ["upshaper", "client_version"], "server", "server"
    )
    fit = textbook.fit_least_squares(x, column(valid_rows, "upcapacity"))
    expected = make_term_rows(names, *fit, n_tests=len(valid_rows))
    assert_same_rows(sample["capacity_regression"], expected, rel=1e-7)


def fit_binomial_terms(addresses, factor=None, label=None, **constants) -> list[dict]:
    valid_rows = [
        a
        for a in drop_null_rows(addresses, *ADDRESS_MEANS)
        if a["n_shaped"] + a["n_unshaped"]
    ]
    if factor:
        shaped_levels, unshaped_levels = (
            {a[factor] for a in valid_rows if a[n]} for n in ("n_shaped", "n_unshaped")
        )
        valid_rows = [
            a
            for a in drop_null_rows(valid_rows, factor)
            if a[factor] in shaped_levels and a[factor] in unshaped_levels
        ]
    names, x = textbook.design_matrix(valid_rows, list(ADDRESS_MEANS), factor, label)
    n_shaped = column(valid_rows, "n_shaped")
    fit = textbook.fit_logistic(
        x, n_shaped, n_shaped + column(valid_rows, "n_unshaped")
    )
    return make_term_rows(names, *fit, n_ips=len(valid_rows), **constants)


def test_binomial_models_match_reference(sample, large_isps):
    addresses = sample.plain("ip_features")
    large_isp_addresses = [
        address for address in addresses if address["isp_name"] in large_isps
    ]
    country_terms = fit_binomial_terms(addresses, "country_code", "country")
    isp_terms = fit_binomial_terms(addresses, "isp_name", "isp", variant="all")
    isp_terms += fit_binomial_terms(
        large_isp_addresses, "isp_name", "isp", variant="large"
    )
    assert_same_rows(sample["shaping_glm"], fit_binomial_terms(addresses), rel=1e-6)
    assert_same_rows(sample["shaping_glm_country"], country_terms, rel=1e-6)
    assert_same_rows(sample["shaping_glm_isp"], isp_terms, rel=1e-6)


def best_stump_accuracy(tests) -> float:
    """Return the accuracy of the best decision stump by exhaustive search over thresholds."""
    _, classes = np.unique([test["isp_name"] for test in tests], return_inverse=True)
    max_correct = 0
    for feature in TEST_FEATURES:
        _, ranks = np.unique(column(tests, feature), return_inverse=True)
        counts = np.zeros((ranks.max() + 1, classes.max() + 1))
        np.add.at(counts, (ranks, classes), 1)
        left_counts = counts.cumsum(0)
        max_correct = max(
            max_correct,
            (left_counts.max(1) + (left_counts[-1] - left_counts).max(1)).max(),
        )
    return max_correct / len(tests)


def test_tree_leaves_are_disjoint_and_predict_majority_class(sample, large_isp_tests):
    predictions = {row["test_id"]: row for row in sample["isp_tree"]}
    assert len(sample["isp_tree"]) == len(large_isp_tests)
    assert all(
        predictions[test["test_id"]]["isp_name"] == test["isp_name"]
        for test in large_isp_tests
    )
    tests = [test | predictions[test["test_id"]] for test in large_isp_tests]
    leaves = group_rows(tests, lambda test: test["leaf_id"]).values()
    assert len(leaves) <= 32
    bounding_boxes = []
    for leaf in leaves:
        class_counts = Counter(test["isp_name"] for test in leaf)
        (predicted,) = {test["predicted_isp_name"] for test in leaf}
        assert class_counts[predicted] == max(class_counts.values())
        points = np.array([column(leaf, feature) for feature in TEST_FEATURES])
        bounding_boxes.append((points.min(1), points.max(1)))
    for (low, high), (other_low, other_high) in combinations(bounding_boxes, 2):
        assert ((high < other_low) | (other_high < low)).any()
    accuracy = np.mean(
        [test["isp_name"] == test["predicted_isp_name"] for test in tests]
    )
    assert accuracy >= best_stump_accuracy(large_isp_tests) - 0.01


def test_cluster_inertia_is_close_to_reference_kmeans(sample, large_isp_tests):
    assignments = {row["test_id"]: row for row in sample["cluster_tests"]}
    assert len(sample["cluster_tests"]) == len(large_isp_tests)
    tests = [test | assignments[test["test_id"]] for test in large_isp_tests]
    for name in ("upcapacity", "downcapacity"):
        values = column(tests, name)
        z_scores = (values - values.mean()) / values.std(ddof=1)
        assert np.allclose(column(tests, f"z_{name}"), z_scores, rtol=0, atol=1e-9)
    feature_cols = ("upshaper", "downshaper", "z_upcapacity", "z_downcapacity")
    points = np.array([column(tests, feature) for feature in feature_cols]).T
    labels = column(tests, "cluster")
    assert set(labels) == {0, 1, 2, 3, 4}
    assert textbook.scatter(points, labels) <= 1.2 * textbook.best_kmeans_inertia(
        points, 5
    )


@pytest.mark.parametrize("report_name", REPORTS)
def test_report_returns_metrics_for_its_period(sample, report_name):
    tests = sample.sql(f"FROM probe_tests WHERE date_test >= '{REPORTS[report_name]}'")
    run_reference = partial(sample.plain, probe_tests=tests)
    (summary,) = run_reference("dataset_summary")
    (errors,) = (
        row for row in run_reference("error_rate_summary") if row["flag"] == "either"
    )
    (confusion,) = (
        row for row in run_reference("confusion_matrix") if row["flag"] == "either"
    )
    pairs = drop_null_rows(run_reference("report_tests"), "upcapacity", "downcapacity")
    capacities = column(pairs, "upcapacity"), column(pairs, "downcapacity")
    expected = {
        **{name: value for name, value in summary.items() if name.startswith("n_")},
        **{
            f"median_{row['measure']}": row["median"]
            for row in run_reference("measure_summary")
        },
        **{
            n: errors[n]
            for n in ("n_frequent_ips", "mean_error_rate", "ci_low", "ci_high")
        },
        "capacity_correlation": np.corrcoef(*capacities)[0, 1],
        "correction": confusion["correction"],
    }
    rows = [
        {"figure": metric, "value": float(value)} for metric, value in expected.items()
    ]
    assert_same_rows(sample[report_name], rows)


def test_extended_report_returns_overall_hypothesis_test_results(sample):
    expected = [
        {
            "test_name": name,
            "direction": row.get("direction", "both"),
            "statistic": row.get(statistic),
            "p_value": row["p_value"],
        }
        for name, statistic in (TWO_SAMPLE_TESTS | ASSOCIATION_TESTS).items()
        for row in sample[name]
        if row["isp_id"] is None
    ]
    assert_same_rows(sample["build_extended_report"], expected, rel=1e-7)
