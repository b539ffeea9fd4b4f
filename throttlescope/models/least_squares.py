"""Single-pass linear regression on a few numeric regressors and one categorical factor.

One-hot encoding would make the cost quadratic in the number of factor levels. Instead the slopes
are fitted to the deviations from each level's means, which gives the same result (the
Frisch-Waugh-Lovell theorem), and each level's effect is derived from its means.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, Row

from throttlescope.functions.syntax import number, text, sum_of
from throttlescope.operators.frames import (
    aggregate,
    conform_to_schema,
    with_columns,
    create_empty_df,
    create_literal_df,
    project,
)
from throttlescope.runtime import checkpoint

COEFFICIENT_SCHEMA = {
    "term": "string",
    "estimate": "double",
    "std_error": "double",
    "n_tests": "bigint",
}

# Variation below this fraction of a regressor's sum of squares is treated as floating-point error.
_EPSILON = 1e-20


@dataclass(frozen=True)
class _FitResult:
    """Slopes, their covariance matrix and the residual variance; NaN where they are undefined."""

    slopes: np.ndarray
    covariance: np.ndarray
    variance: float


def capacity_regression(tests: DataFrame) -> DataFrame:
    """Regress upstream capacity on the upstream verdict, client version and server."""
    return fit_least_squares(
        tests, "upcapacity", ["upshaper", "client_version"], "server"
    )


def fit_least_squares(
    df: DataFrame, response: str, regressors: Sequence[str], factor: str
) -> DataFrame:
    """Return least-squares coefficients and standard errors, ignoring rows with null inputs.

    The first factor level in sort order is the baseline. Values are null if the fit is not unique.
    """
    variables = [*regressors, response]
    pairs = {f"{a}_by_{b}": (a, b) for a, b in product(variables, repeat=2)}
    numeric_df = project(df, factor, **{name: f"double({name})" for name in variables})
    levels_df = checkpoint(
        aggregate(
            numeric_df.dropna(),
            [factor],
            n="count(*)",
            **{name: f"avg({name})" for name in variables},
            **{
                pair: f"covar_pop({a}, {b}) * count(*)"
                for pair, (a, b) in pairs.items()
            },
        )
    )
    totals = aggregate(
        levels_df,
        [],
        n_rows="sum(n)",
        n_levels="count(*)",
        baseline=f"min(struct({factor}, n, {', '.join(variables)}))",
        scatter=f"array({', '.join(f'sum({pair})' for pair in pairs)})",
        squares=f"array({', '.join(f'sum(n * {name} * {name})' for name in regressors)})",
    ).first()
    if not totals.n_levels:
        return create_empty_df(df.sparkSession, COEFFICIENT_SCHEMA)

    fit = _solve(totals, len(regressors))
    slope_rows = (
        {
            "term": text(name),
            "estimate": number(slope),
            "std_error": f"sqrt({number(variance)})",
        }
        for name, slope, variance in zip(
            regressors, fit.slopes, np.diag(fit.covariance)
        )
    )
    effects_df = _compute_level_effects(
        levels_df, response, regressors, factor, totals.baseline, fit
    )
    terms_df = effects_df.union(create_literal_df(df.sparkSession, slope_rows))
    return conform_to_schema(
        with_columns(terms_df, n_tests=totals.n_rows), COEFFICIENT_SCHEMA
    )


def _solve(totals: Row, n_slopes: int) -> _FitResult:
    """Solve for the slopes from the within-level scatter matrix, which has the response last."""
    scatter = np.array(totals.scatter).reshape(n_slopes + 1, n_slopes + 1)
    xtx = scatter[:n_slopes, :n_slopes]
    xty = scatter[:n_slopes, n_slopes]
    scale = np.sqrt(np.diag(xtx))
    has_variance = np.all(scale**2 > _EPSILON * np.array(totals.squares))
    if (
        not has_variance
        or np.linalg.matrix_rank(xtx / np.outer(scale, scale), tol=1e-12) < n_slopes
    ):
        return _FitResult(
            np.full(n_slopes, np.nan), np.full((n_slopes, n_slopes), np.nan), np.nan
        )
    xtx_inv = np.linalg.inv(xtx)
    slopes = xtx_inv @ xty
    dof = totals.n_rows - totals.n_levels - n_slopes
    variance = (
        max(scatter[n_slopes, n_slopes] - slopes @ xty, 0.0) / dof
        if dof > 0
        else np.nan
    )
    return _FitResult(slopes, variance * xtx_inv, variance)


def _compute_level_effects(
    levels_df: DataFrame,
    response: str,
    regressors: Sequence[str],
    factor: str,
    baseline: Row,
    fit: _FitResult,
) -> DataFrame:
    """Compute the baseline intercept and every other level's effect relative to it."""
    mean_diffs = {
        f"{name}_gap": f"{name} - if(is_baseline, 0, {number(baseline[name])})"
        for name in (*regressors, response)
    }
    explained_diff = sum_of(
        f"{number(b)} * {name}_gap" for name, b in zip(regressors, fit.slopes)
    )
    var_from_slopes = sum_of(
        f"{number(fit.covariance[i, j])} * {a}_gap * {b}_gap"
        for (i, a), (j, b) in product(enumerate(regressors), repeat=2)
    )
    var_from_means = (
        f"{number(fit.variance)} * (1 / n + if(is_baseline, 0, 1 / {baseline.n}))"
    )
    return project(
        with_columns(
            levels_df.withColumn("is_baseline", levels_df[factor] == baseline[factor]),
            **mean_diffs,
        ),
        term=f"if(is_baseline, 'intercept', '{factor}=' || {factor})",
        estimate=f"{response}_gap - {explained_diff}",
        std_error=f"sqrt({var_from_means} + {var_from_slopes})",
    )
