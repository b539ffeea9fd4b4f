"""Tests of association between upstream and downstream verdicts, and between their capacities.

The hypothesis tests take an optional grouping column `by`. If it is set, they return one row per
group, plus an overall row with a null group key.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from throttlescope.functions.distributions import (
    Z_95,
    log_poisson,
    normal_two_sided,
    clamp_p_value,
    student_two_sided,
)
from throttlescope.functions.measures import capacity
from throttlescope.functions.syntax import explode_records, sum_of
from throttlescope.operators.frames import (
    aggregate,
    with_columns,
    project,
    add_placeholder_rows,
)

# Maps each cell of the 2x2 contingency table to its (upstream, downstream) verdicts.
_CONTINGENCY_CELLS = {
    "n_both": (True, True),
    "n_up_only": (True, False),
    "n_down_only": (False, True),
    "n_neither": (False, False),
}

# Tables whose probability is within this factor of the observed one count as equally likely.
_FISHER_TOLERANCE = "1.0000001D"
_FISHER_TABLES_PER_CHUNK = 10_000

# Above this |r|, floating-point error dominates the t statistic and confidence interval.
_MAX_TESTABLE_CORRELATION = "0.999999D"


def get_group_keys(by: str | None) -> list[str]:
    return [by] if by else []


def with_overall_group(tests: DataFrame, by: str | None) -> DataFrame:
    """Duplicate each test under a null group key; a placeholder keeps that group on empty input."""
    if by:
        tests = tests.withColumn(by, expr(f"explode(array({by}, NULL))"))
    return add_placeholder_rows(tests, [{"upshaper": "NULL"}])


def build_contingency_tables(tests: DataFrame, by: str | None = None) -> DataFrame:
    """Build a 2x2 contingency table per group from the tests where both verdicts are non-null."""
    counts = {
        cell: f"count_if(upshaper = {up} AND downshaper = {down})"
        for cell, (up, down) in _CONTINGENCY_CELLS.items()
    }
    return aggregate(with_overall_group(tests, by), get_group_keys(by), **counts)


def _with_margins(contingency_df: DataFrame) -> DataFrame:
    """Add the marginal totals and the expected counts under independence (`<cell>_expected`)."""
    expected = {}
    for cell, (up, down) in _CONTINGENCY_CELLS.items():
        row_total = "n_up" if up else "n - n_up"
        column_total = "n_down" if down else "n - n_down"
        expected[f"{cell}_expected"] = (
            f"try_divide(double({row_total}) * ({column_total}), n)"
        )
    return with_columns(
        contingency_df,
        n=sum_of(_CONTINGENCY_CELLS),
        n_up="n_both + n_up_only",
        n_down="n_both + n_down_only",
        **expected,
    )


def shaping_crosstab(tests: DataFrame) -> DataFrame:
    """Compute each verdict pair's percentage of all tests, including those with null verdicts."""
    cells_expr = explode_records(
        {
            "downshaper": down,
            "upshaper": up,
            "n_tests": f"count_if(upshaper = {up} AND downshaper = {down})",
            "n_all": "count(*)",
        }
        for up, down in _CONTINGENCY_CELLS.values()
    )
    return with_columns(
        project(tests, cells_expr), pct="try_divide(100 * n_tests, n_all)"
    ).drop("n_all")


def pearson_residuals(tests: DataFrame) -> DataFrame:
    """Compute the Pearson residual of each verdict pair under independence."""
    cells_expr = explode_records(
        {
            "upshaper": up,
            "downshaper": down,
            "observed": cell,
            "expected": f"{cell}_expected",
        }
        for cell, (up, down) in _CONTINGENCY_CELLS.items()
    )
    residual = "try_divide(observed - expected, sqrt(expected))"
    return with_columns(
        project(_with_margins(build_contingency_tables(tests)), cells_expr),
        residual=residual,
    )


def chi_square_test(contingency_df: DataFrame, by: str | None = None) -> DataFrame:
    """Run Pearson's chi-square test with Yates' correction on `build_contingency_tables` output."""
    statistic = sum_of(
        f"try_divide(pow(greatest(abs({cell} - {cell}_expected) - 0.5D, 0), 2), {cell}_expected)"
        for cell in _CONTINGENCY_CELLS
    )
    tail_prob = normal_two_sided("sqrt(statistic)")
    result_df = with_columns(
        _with_margins(contingency_df), statistic=statistic, tail=tail_prob
    )
    return project(
        result_df, *get_group_keys(by), "n", "statistic", p_value=clamp_p_value("tail")
    )


def fisher_exact_test(contingency_df: DataFrame, by: str | None = None) -> DataFrame:
    """Run Fisher's two-sided exact test on `build_contingency_tables` output, for any group size.

    Given the margins, a table is determined by `k`, the number of tests shaped in both directions.
    By Hoeffding's inequality, tables with `k` more than `reach` from its mean have a total
    probability below 1e-30, too small to affect a reported p-value. They are skipped, so the cost
    grows with the square root of the group size.
    """
    keys = [*get_group_keys(by), *_CONTINGENCY_CELLS]
    bounds_df = with_columns(
        _with_margins(contingency_df),
        k_min="greatest(0, n_up + n_down - n)",
        k_max="least(n_up, n_down)",
        reach="6 * sqrt(k_max - k_min)",
        k_first="greatest(k_min, floor(n_both_expected - reach))",
        k_last="least(k_max, ceil(n_both_expected + reach))",
        observed=_table_weight_expr("n_both"),
    )
    chunk_size = _FISHER_TABLES_PER_CHUNK
    chunks_df = with_columns(
        bounds_df, k_start=f"explode(sequence(k_first, k_last, {chunk_size}))"
    )
    candidates_df = with_columns(
        chunks_df.repartition(
            contingency_df.sparkSession.sparkContext.defaultParallelism
        ),
        k=f"explode(sequence(k_start, least(k_start + {chunk_size - 1}, k_last)))",
    )
    tail_weight = f"sum(if(weight <= observed * {_FISHER_TOLERANCE}, weight, 0))"
    result_df = aggregate(
        with_columns(candidates_df, weight=_table_weight_expr("k")),
        keys,
        tail=f"if(count(*) = 1, 1D, try_divide({tail_weight}, sum(weight)))",
    )
    return project(result_df, *keys, p_value=clamp_p_value("tail"))


def _table_weight_expr(k: str) -> str:
    """Return SQL for the unnormalized probability of the table whose `n_both` count is `k`.

    Given the margins, it is proportional to the probability of four independent Poisson counts.
    """
    counts = (k, f"(n_up - {k})", f"(n_down - {k})", f"(n - n_up - n_down + {k})")
    cells = zip(counts, _CONTINGENCY_CELLS, strict=True)
    return (
        f"exp{sum_of(log_poisson(count, f'{cell}_expected') for count, cell in cells)}"
    )


def correlation_test(tests: DataFrame, by: str | None = None) -> DataFrame:
    """Compute the capacities' Pearson correlation, t-test and Fisher 95% confidence interval."""
    both_not_null = "upcapacity IS NOT NULL AND downcapacity IS NOT NULL"
    pairs_df = with_columns(
        with_overall_group(tests, by),
        x=f"if({both_not_null}, {capacity('up')}, NULL)",
        y=f"if({both_not_null}, {capacity('down')}, NULL)",
    )
    # The built-in `corr` fails on a constant column in ANSI mode.
    r = "greatest(-1, least(1, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))))"
    has_variance = "min(x) < max(x) AND min(y) < max(y)"
    result_df = with_columns(
        aggregate(
            pairs_df,
            get_group_keys(by),
            n="count(x)",
            r=f"if({has_variance}, {r}, NULL)",
        ),
        dof=f"if(n >= 4 AND abs(r) <= {_MAX_TESTABLE_CORRELATION}, double(n - 2), NULL)",
        t="r * sqrt(try_divide(dof, 1 - r * r))",
        tail=student_two_sided("t", "dof"),
        margin=f"{Z_95} / sqrt(dof - 1)",
    )
    return project(
        result_df,
        *get_group_keys(by),
        "n",
        "r",
        "t",
        p_value=clamp_p_value("tail"),
        ci_low="tanh(atanh(r) - margin)",
        ci_high="tanh(atanh(r) + margin)",
    )
