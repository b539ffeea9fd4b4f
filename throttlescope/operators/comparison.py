"""Two-sample tests of whether shaped and unshaped connections differ in capacity.

The input is first aggregated by `compute_sample_moments` or `sample_ranks`, so several hypothesis
tests can share one aggregation. There is one result per direction. With a grouping column `by`,
there are results for each group, plus overall results with a null group key.
"""

from pyspark.sql import DataFrame

from throttlescope.functions.distributions import (
    f_two_sided,
    kolmogorov_tail,
    normal_two_sided,
    clamp_p_value,
    student_critical_95,
    student_two_sided,
)
from throttlescope.functions.measures import to_hundredths
from throttlescope.functions.syntax import explode_records, text
from throttlescope.operators.association import get_group_keys, with_overall_group
from throttlescope.operators.frames import (
    aggregate,
    with_columns,
    repartition_by_size,
    project,
)
from throttlescope.operators.ranks import add_running_totals
from throttlescope.schemas import DIRECTIONS

_SAMPLE_CONDITIONS = {"shaped": "shaped", "unshaped": "NOT shaped"}
_SAMPLE_SIZE_COLUMNS = ("n_shaped", "n_unshaped")


def _keys(by: str | None) -> list[str]:
    return [*get_group_keys(by), "direction"]


def _build_samples(tests: DataFrame, by: str | None) -> DataFrame:
    """Unpivot to one row per group, test and `direction`, with capacity in hundredths as `value`.

    `shaped` is the verdict, or null if the test is in neither sample.
    """
    unpivot_expr = explode_records(
        {
            "direction": text(direction),
            "shaped": f"if({direction}capacity IS NULL, NULL, {direction}shaper)",
            "value": to_hundredths(f"{direction}capacity"),
        }
        for direction in DIRECTIONS
    )
    return project(with_overall_group(tests, by), *get_group_keys(by), unpivot_expr)


def compute_sample_moments(tests: DataFrame, by: str | None = None) -> DataFrame:
    """Compute each sample's size, mean and variance. Variance is null for fewer than two values."""
    moments = {}
    for sample, condition in _SAMPLE_CONDITIONS.items():
        value = f"if({condition}, value, NULL)"
        # Floating-point error could give a constant sample a tiny nonzero variance.
        has_variance = f"int(min({value}) < max({value}))"
        moments[f"n_{sample}"] = f"count_if({condition})"
        moments[f"mean_{sample}"] = f"avg({value}) / 100"
        moments[f"var_{sample}"] = f"var_samp({value}) / 10000 * {has_variance}"
    return aggregate(_build_samples(tests, by), _keys(by), **moments)


def welch_t_test(moments_df: DataFrame, by: str | None = None) -> DataFrame:
    """Run Welch's t-test for equal means, allowing unequal variances."""
    stats_df = with_columns(
        moments_df,
        a="try_divide(var_shaped, n_shaped)",
        b="try_divide(var_unshaped, n_unshaped)",
        std_error="nullif(sqrt(a + b), 0)",
        dof="""try_divide(
            pow(std_error, 4),
            try_divide(a * a, n_shaped - 1) + try_divide(b * b, n_unshaped - 1))""",
    )
    return _finalize_t_test(stats_df, by)


def pooled_t_test(moments_df: DataFrame, by: str | None = None) -> DataFrame:
    """Run Student's t-test for equal means, assuming equal variances."""
    stats_df = with_columns(
        moments_df,
        squares="nullif((n_shaped - 1) * var_shaped + (n_unshaped - 1) * var_unshaped, 0)",
        dof="if(squares IS NULL, NULL, double(n_shaped + n_unshaped - 2))",
        std_error="sqrt(squares / dof * (try_divide(1, n_shaped) + try_divide(1, n_unshaped)))",
    )
    return _finalize_t_test(stats_df, by)


def _finalize_t_test(stats_df: DataFrame, by: str | None) -> DataFrame:
    """Compute t-test results from `std_error` and `dof`, which are null if the test is undefined."""
    result_df = with_columns(
        stats_df,
        mean_diff="if(std_error IS NULL, NULL, mean_shaped - mean_unshaped)",
        t="mean_diff / std_error",
        tail=student_two_sided("t", "dof"),
        margin=f"std_error * {student_critical_95('dof')}",
    )
    return project(
        result_df,
        *_keys(by),
        *_SAMPLE_SIZE_COLUMNS,
        "mean_diff",
        "t",
        "dof",
        p_value=clamp_p_value("tail"),
        ci_low="mean_diff - margin",
        ci_high="mean_diff + margin",
    )


def variance_f_test(moments_df: DataFrame, by: str | None = None) -> DataFrame:
    """Run an F-test for equal variances."""
    result_df = with_columns(
        moments_df,
        f="nullif(var_shaped, 0) / nullif(var_unshaped, 0)",
        tail=f_two_sided("f", "(n_shaped - 1)", "(n_unshaped - 1)"),
    )
    return project(
        result_df, *_keys(by), *_SAMPLE_SIZE_COLUMNS, "f", p_value=clamp_p_value("tail")
    )


def sample_ranks(tests: DataFrame, by: str | None = None) -> DataFrame:
    """Count each distinct capacity in both samples and add running totals."""
    samples_df = _build_samples(tests, by)
    # Keep tests in neither sample so that their group still gets a row. They are not counted.
    filled_df = project(samples_df, *_keys(by), "shaped", value="nvl(value, 0)")
    # Capacities rarely repeat within an input split, so map-side aggregation would buffer all of it.
    repartitioned_df = repartition_by_size(filled_df, *_keys(by), "value")
    counts = {
        f"n_{sample}": f"count_if({condition})"
        for sample, condition in _SAMPLE_CONDITIONS.items()
    }
    return add_running_totals(
        aggregate(repartitioned_df, [*_keys(by), "value"], **counts),
        _keys(by),
        _SAMPLE_SIZE_COLUMNS,
    )


def rank_sum_test(ranks_df: DataFrame, by: str | None = None) -> DataFrame:
    """Run the Wilcoxon rank-sum test (normal approximation with tie and continuity corrections)."""
    sums_df = aggregate(
        with_columns(ranks_df, tied="double(n_shaped + n_unshaped)"),
        _keys(by),
        **{size_col: f"sum({size_col})" for size_col in _SAMPLE_SIZE_COLUMNS},
        # W counts the pairs where the shaped test has the higher capacity, plus half of the ties.
        wins="sum(n_shaped * (n_unshaped_upto - n_unshaped / 2))",
        ties="sum(pow(tied, 3) - tied)",
        varied="count_if(tied > 0) > 1",
    )
    result_df = with_columns(
        sums_df,
        n="double(n_shaped + n_unshaped)",
        pairs="double(n_shaped) * n_unshaped",
        w="if(pairs > 0, wins, NULL)",
        shift="w - pairs / 2",
        spread="if(varied, sqrt(pairs / 12 * (n + 1 - try_divide(ties, n * (n - 1)))), NULL)",
        z="try_divide(shift - sign(shift) / 2, spread)",
        tail=normal_two_sided("z"),
    )
    return project(
        result_df,
        *_keys(by),
        *_SAMPLE_SIZE_COLUMNS,
        "w",
        "z",
        p_value=clamp_p_value("tail"),
    )


def ks_two_sample_test(ranks_df: DataFrame, by: str | None = None) -> DataFrame:
    """Run the Kolmogorov-Smirnov test for equal distributions, with an asymptotic p-value."""
    shaped_cdf, unshaped_cdf = (
        f"try_divide({size_col}_upto, {size_col}_total)"
        for size_col in _SAMPLE_SIZE_COLUMNS
    )
    stats_df = aggregate(
        ranks_df,
        _keys(by),
        **{size_col: f"sum({size_col})" for size_col in _SAMPLE_SIZE_COLUMNS},
        d=f"max(abs({shaped_cdf} - {unshaped_cdf}))",
    )
    result_df = with_columns(
        stats_df,
        x="d * sqrt(try_divide(double(n_shaped) * n_unshaped, n_shaped + n_unshaped))",
        tail=kolmogorov_tail("x"),
    )
    return project(
        result_df, *_keys(by), *_SAMPLE_SIZE_COLUMNS, "d", p_value=clamp_p_value("tail")
    )
