"""Binomial regression models of the probability that an IP address is shaped.

The models are fitted on one row per address, so the iterations never scan the tests. Each Newton
step is one aggregation grouped by factor level. The per-level intercepts are then eliminated from
the equations, so the cost is linear rather than quadratic in the number of levels.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from throttlescope.functions.syntax import number, text, sum_of
from throttlescope.models.features import ADDRESS_MEANS, LARGE_ISP_TEST_THRESHOLD
from throttlescope.operators.frames import (
    aggregate,
    with_columns,
    create_empty_df,
    project,
)
from throttlescope.operators.joins import dimension_join
from throttlescope.runtime import run_concurrently, staged
from throttlescope.schemas import to_ddl

COEFFICIENT_SCHEMA = {
    "term": "string",
    "estimate": "double",
    "std_error": "double",
    "n_ips": "bigint",
}

_VALID_ROW_CONDITION = " AND ".join(
    ["n_shaped + n_unshaped > 0", *(f"{m} IS NOT NULL" for m in ADDRESS_MEANS)]
)

_MAX_ITERATIONS = 60
# Convergence threshold for the length of a Newton step, in standard errors.
_TOLERANCE = 1e-7
# Relative differences below this are treated as floating-point error.
_EPSILON = 1e-11


@dataclass(frozen=True)
class Factor:
    """A categorical column with a `<label>=<level>` term for every level but the first in sort order.

    Only levels with more than `more_tests_than` tests are included.
    """

    column: str
    label: str
    more_tests_than: int = 0


_CONSTANT_FACTOR = Factor("''", "")


@dataclass(frozen=True)
class _QuadraticApproximation:
    """A local approximation of the log-likelihood, with the per-level intercepts eliminated.

    `weights`, `means` and `residuals` hold each level's total weight, weighted feature means and
    residual sum. `gradient` and `information` are with respect to the slopes.
    """

    loss: float
    weights: np.ndarray
    means: np.ndarray
    residuals: np.ndarray
    gradient: np.ndarray
    information: np.ndarray

    def step(self) -> tuple[np.ndarray, float]:
        """Return the Newton step for the slopes and intercepts, and its length in standard errors."""
        slope_step = (
            np.linalg.pinv(self.information, _EPSILON, hermitian=True) @ self.gradient
        )
        level_step = self.residuals / self.weights
        step_norm = np.sqrt(
            abs(slope_step @ self.gradient + level_step @ self.residuals)
        )
        return (
            np.concatenate([slope_step, level_step - self.means @ slope_step]),
            step_norm,
        )


def fit_shaping_model(
    features_df: DataFrame, factor: Factor = _CONSTANT_FACTOR
) -> DataFrame:
    """Regress the log-odds of shaping on the `build_address_features` means and an optional factor.

    Estimates and standard errors are null if the solution is not unique.
    """
    with staged(features_df) as addresses_df:
        return _fit(addresses_df, factor)


def fit_isp_shaping_models(
    features_df: DataFrame, large_isp_threshold: int = LARGE_ISP_TEST_THRESHOLD
) -> DataFrame:
    """Fit the model with ISP as a factor, with one `variant` for all ISPs and one for large ISPs."""

    def fit_variant(
        addresses_df: DataFrame, name: str, test_threshold: int
    ) -> DataFrame:
        terms_df = _fit(addresses_df, Factor("isp_name", "isp", test_threshold))
        return project(terms_df, f"{text(name)} AS variant", "*")

    with staged(features_df) as addresses_df:
        all_isps_df, large_isps_df = run_concurrently(
            features_df.sparkSession,
            lambda: fit_variant(addresses_df, "all", 0),
            lambda: fit_variant(addresses_df, "large", large_isp_threshold),
        )
    return all_isps_df.union(large_isps_df)


def _fit(addresses_df: DataFrame, factor: Factor) -> DataFrame:
    spark = addresses_df.sparkSession
    addresses_df = with_columns(addresses_df, level=factor.column)
    levels = _get_estimable_levels(addresses_df, factor)
    if not levels.num_rows:
        return create_empty_df(spark, COEFFICIENT_SCHEMA)
    scaled_df, center, scale = _standardize(addresses_df.where(_VALID_ROW_CONDITION))
    coefficients, approx = _maximize_likelihood(scaled_df, levels)
    estimates, std_errors = _unscale_coefficients(coefficients, approx, center, scale)
    level_terms = [
        f"{factor.label}={level}" for level in levels["level"].to_pylist()[1:]
    ]
    columns = {
        "term": [*ADDRESS_MEANS, "intercept", *level_terms],
        "estimate": pa.array(estimates, from_pandas=True),
        "std_error": pa.array(std_errors, from_pandas=True),
        "n_ips": np.full(len(estimates), levels["n_ips"].to_numpy().sum()),
    }
    return spark.createDataFrame(pa.table(columns), to_ddl(COEFFICIENT_SCHEMA))


def _get_estimable_levels(addresses_df: DataFrame, factor: Factor) -> pa.Table:
    """Return the sorted levels with both shaped and unshaped tests; others have infinite effects."""
    levels_df = aggregate(
        addresses_df.where("level IS NOT NULL"),
        ["level"],
        n_tests="sum(n_tests)",
        n_ips=f"count_if({_VALID_ROW_CONDITION})",
        shaped=f"sum(n_shaped) FILTER (WHERE {_VALID_ROW_CONDITION})",
        unshaped=f"sum(n_unshaped) FILTER (WHERE {_VALID_ROW_CONDITION})",
    )
    is_estimable = f"n_tests > {factor.more_tests_than} AND shaped > 0 AND unshaped > 0"
    estimable_df = levels_df.where(
        "n_ips > 0" if factor is _CONSTANT_FACTOR else is_estimable
    )
    return estimable_df.toArrow().sort_by("level")


def _standardize(valid_df: DataFrame) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Return the rows with features converted to z-scores, plus each feature's center and scale."""
    moments = {
        name: f"array(avg({name}), stddev_pop({name}))" for name in ADDRESS_MEANS
    }
    center, stddev = np.array(aggregate(valid_df, [], **moments).first()).T
    scale = np.where(stddev > _EPSILON * np.abs(center), stddev, 1)
    z_scores = {
        name: f"({name} - {number(mean)}) / {number(divisor)}"
        for name, mean, divisor in zip(ADDRESS_MEANS, center, scale, strict=True)
    }
    return (
        project(valid_df, "ip", "level", "n_shaped", "n_unshaped", **z_scores),
        center,
        scale,
    )


def _maximize_likelihood(
    df: DataFrame, levels: pa.Table
) -> tuple[np.ndarray, _QuadraticApproximation]:
    """Run Newton's method from each level's empirical log-odds, halving steps that increase loss."""
    log_odds = np.log(
        (levels["shaped"].to_numpy() + 0.5) / (levels["unshaped"].to_numpy() + 0.5)
    )
    coefficients = np.concatenate([np.zeros(len(ADDRESS_MEANS)), log_odds])
    approx = _approximate_likelihood(df, levels["level"], coefficients)
    step_size = 1.0
    for _ in range(_MAX_ITERATIONS):
        step, step_norm = approx.step()
        if step_norm < _TOLERANCE:
            return coefficients + step, approx
        candidate = _approximate_likelihood(
            df, levels["level"], coefficients + step_size * step
        )
        if candidate.loss <= approx.loss * (1 + _EPSILON):
            coefficients = coefficients + step_size * step
            approx = candidate
            step_size = 1.0
        else:
            step_size /= 2
    return coefficients, approx


def _approximate_likelihood(
    df: DataFrame, levels: Sequence[str], coefficients: np.ndarray
) -> _QuadraticApproximation:
    slopes, intercepts = np.split(coefficients, [len(ADDRESS_MEANS)])
    # Pass the coefficients as data rather than literals so Spark can reuse its generated code.
    model = {
        f"{m}_slope": np.full(len(levels), slope)
        for m, slope in zip(ADDRESS_MEANS, slopes)
    }
    model = df.sparkSession.createDataFrame(
        pa.table(dict(model, level=levels, base=intercepts))
    )
    fitted_df = with_columns(
        dimension_join(df, model, "level"),
        log_odds=sum_of(
            ["base", *(f"{name}_slope * {name}" for name in ADDRESS_MEANS)]
        ),
        lesser_odds="exp(-least(abs(log_odds), 500))",
        trials="n_shaped + n_unshaped",
        weight="trials * lesser_odds / pow(1 + lesser_odds, 2)",
        residual="n_shaped - trials * if(log_odds > 0, 1, lesser_odds) / (1 + lesser_odds)",
        loss="trials * (greatest(log_odds, 0) + log1p(lesser_odds)) - n_shaped * log_odds",
    )
    inputs = ["1", *ADDRESS_MEANS]
    terms = ["loss", *(f"residual * {x}" for x in inputs)]
    terms += [f"weight * {x} * {y}" for x, y in product(inputs, repeat=2)]
    level_sums_df = aggregate(
        fitted_df, ["level"], sums=f"array({', '.join(f'sum({t})' for t in terms)})"
    )
    sums = np.array(level_sums_df.toArrow().sort_by("level")["sums"].to_pylist())
    residuals = sums[:, 1 : 1 + len(inputs)]
    moments = sums[:, 1 + len(inputs) :].reshape(-1, len(inputs), len(inputs))
    means = moments[:, 0, 1:] / moments[:, 0, :1]
    return _QuadraticApproximation(
        loss=sums[:, 0].sum(),
        weights=moments[:, 0, 0],
        means=means,
        residuals=residuals[:, 0],
        gradient=residuals[:, 1:].sum(axis=0) - residuals[:, 0] @ means,
        information=moments[:, 1:, 1:].sum(axis=0) - means.T @ moments[:, 0, 1:],
    )


def _unscale_coefficients(
    coefficients: np.ndarray,
    approx: _QuadraticApproximation,
    center: np.ndarray,
    scale: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unscaled slopes, baseline intercept and level effects, with standard errors."""
    if np.linalg.eigvalsh(approx.information)[0] <= _EPSILON * approx.weights.sum():
        return np.full((2, len(coefficients)), np.nan)
    slopes, intercepts = np.split(coefficients, [len(ADDRESS_MEANS)])
    covariance = np.linalg.inv(approx.information)
    effects = intercepts - intercepts[0]
    mean_diffs = approx.means - approx.means[0]
    effects[0] = intercepts[0] - slopes @ (center / scale)
    mean_diffs[0] = approx.means[0] + center / scale
    var_from_levels = 1 / approx.weights
    var_from_levels[1:] += var_from_levels[0]
    var_from_slopes = (mean_diffs @ covariance * mean_diffs).sum(axis=1)
    variances = [np.diag(covariance) / scale**2, var_from_levels + var_from_slopes]
    return np.concatenate([slopes / scale, effects]), np.sqrt(np.concatenate(variances))
