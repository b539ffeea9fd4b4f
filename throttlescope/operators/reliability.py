"""Estimate the reliability of the shaping detector.

There is no ground truth for which connections are shaped. For each frequently tested address, the
majority verdict is used as the label, and tests that disagree with it count as detector errors.
"""

from pyspark.sql import DataFrame

from throttlescope.functions.distributions import Z_95
from throttlescope.functions.measures import SHAPED_EITHER
from throttlescope.functions.syntax import explode_records, text
from throttlescope.operators.densities import count_bins, right_closed_bin_expr
from throttlescope.operators.frames import (
    aggregate,
    with_columns,
    project,
    add_placeholder_rows,
)

MIN_TESTS = 50

FLAGS = {"up": "upshaper", "down": "downshaper", "either": SHAPED_EITHER}
_FLAG_ROWS = [{"flag": text(flag)} for flag in FLAGS]

# Aggregate expressions that summarise tests per address.
VERDICT_COUNTS = {
    "n_tests": "count(*)",
    "last_test": "max(date_test)",
    **{f"{flag}_true": f"count_if({verdict})" for flag, verdict in FLAGS.items()},
    **{f"{flag}_false": f"count_if(NOT {verdict})" for flag, verdict in FLAGS.items()},
}

_VERDICT_COUNT_EXPR = "nullif(n_true + n_false, 0)"
_MINORITY_COUNT_EXPR = "least(n_true, n_false)"

# Majority-vote error rate and label, derived from `n_true` and `n_false`.
MAJORITY_VOTE_EXPRS = {
    "error_rate": f"{_MINORITY_COUNT_EXPR} / {_VERDICT_COUNT_EXPR}",
    "label": f"2 * n_true >= {_VERDICT_COUNT_EXPR}",
}

# Ties are labelled as shaped: move one test from the false count to the true count to break them.
_TIE_ADJUSTMENT_EXPR = "int(n_true = n_false AND n_true > 0)"
_TRUE = f"(n_true + {_TIE_ADJUSTMENT_EXPR})"
_FALSE = f"(n_false - {_TIE_ADJUSTMENT_EXPR})"


def find_frequent_testers(tests: DataFrame, min_tests: int = MIN_TESTS) -> DataFrame:
    """Count verdicts for each address with at least `min_tests` tests. Supports streaming input."""
    return filter_frequent_testers(
        aggregate(tests, ["ip"], **VERDICT_COUNTS), min_tests
    )


def filter_frequent_testers(
    verdict_counts: DataFrame, min_tests: int = MIN_TESTS
) -> DataFrame:
    """Keep addresses with at least `min_tests` tests, given precomputed `VERDICT_COUNTS`."""
    return verdict_counts.filter(f"n_tests >= {min_tests}")


def compute_error_rates(frequent_testers: DataFrame) -> DataFrame:
    """Compute the majority label and error rate for each frequent tester and flag."""
    flags_expr = explode_records(
        {"flag": text(flag), "n_true": f"{flag}_true", "n_false": f"{flag}_false"}
        for flag in FLAGS
    )
    return project(
        project(frequent_testers, "ip", "n_tests", flags_expr),
        "ip",
        "flag",
        "n_tests",
        "n_true",
        "n_false",
        **MAJORITY_VOTE_EXPRS,
        true_share=f"{_TRUE} / n_tests",
        false_share=f"{_FALSE} / n_tests",
    )


def error_rate_summary(error_rates: DataFrame) -> DataFrame:
    """Compute the mean error rate per flag with a 95% confidence interval (normal approximation)."""
    margin = f"{Z_95} * stddev_samp(error_rate) / sqrt(nullif(count(error_rate), 0))"
    return aggregate(
        add_placeholder_rows(error_rates, _FLAG_ROWS),
        ["flag"],
        n_frequent_ips="count(ip)",
        n_rated="count(error_rate)",
        mean_error_rate="avg(error_rate)",
        ci_low=f"avg(error_rate) - {margin}",
        ci_high=f"avg(error_rate) + {margin}",
    )


def error_rate_histogram(error_rates: DataFrame, num_bins: int = 10) -> DataFrame:
    """Count addresses per flag in equal-width error rate bins from 0 to 0.5."""
    binned_rates = with_columns(
        error_rates,
        bin=right_closed_bin_expr(
            f"2 * {_MINORITY_COUNT_EXPR}", _VERDICT_COUNT_EXPR, num_bins
        ),
    )
    return project(
        count_bins(binned_rates, _FLAG_ROWS, num_bins),
        "flag",
        "bin",
        bin_low=f"(bin - 1) / {2 * num_bins}",
        bin_high=f"bin / {2 * num_bins}",
        n_ips="n",
    )


def confusion_matrix(error_rates: DataFrame) -> DataFrame:
    """Compute the confusion matrix for each flag, as counts and as fractions of all verdicts.

    `correction` is the term to add to a measured rate: the fraction of false negatives minus the
    fraction of false positives.
    """
    cell_aggs = {
        "tp": f"sum(if(label, {_TRUE}, 0))",
        "fn": f"sum(if(label, {_FALSE}, 0))",
        "fp": f"sum(if(NOT label, {_TRUE}, 0))",
        "tn": f"sum(if(NOT label, {_FALSE}, 0))",
    }
    counts = aggregate(
        add_placeholder_rows(error_rates, _FLAG_ROWS),
        ["flag"],
        true_ips="count_if(label)",
        false_ips="count_if(NOT label)",
        **cell_aggs,
    )
    rate_exprs = {
        f"{cell}_rate": f"try_divide({cell}, tp + fn + fp + tn)" for cell in cell_aggs
    }
    return with_columns(counts, **rate_exprs, correction="fn_rate - fp_rate")
