"""In-memory reference implementations of statistical methods, following textbook definitions."""

import math
from collections import Counter
from fractions import Fraction
from statistics import NormalDist, mean, variance

import numpy as np

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(20)


def integrate(function, start: float, stop: float, pieces: int = 400) -> float:
    """Integrate using Gauss-Legendre quadrature over equal subintervals."""
    half_width = (stop - start) / pieces / 2
    midpoints = np.linspace(start + half_width, stop - half_width, pieces)
    return float(
        half_width
        * (function(midpoints[:, None] + half_width * _NODES) * _WEIGHTS).sum()
    )


def beta_tail(odds: float, a: float, b: float) -> float:
    """Return P(X / (1 - X) > odds) for X ~ Beta(a, b) by integrating over the log-odds."""
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    def density(u):
        return np.exp(-a * np.logaddexp(0, -u) - b * np.logaddexp(0, u) - log_beta)

    start, mode = math.log(odds), math.log(a / b)
    half_width = 40 * math.sqrt(1 / a + 1 / b)
    return integrate(
        density, max(start, mode - half_width), max(start, mode) + half_width
    )


def student_p(t: float, dof: float) -> float:
    return beta_tail(t * t / dof, 0.5, dof / 2) if t else 1.0


def student_critical(dof: float) -> float:
    low, high = 1.9, 13.0
    for _ in range(40):
        middle = (low + high) / 2
        low, high = (middle, high) if student_p(middle, dof) > 0.05 else (low, middle)
    return low


def reported(p: float) -> float:
    return 0.0 if p < 1e-12 else min(p, 1.0)


def _t_test(x, y, pooled: bool) -> dict:
    if min(len(x), len(y)) < 2 or variance(x) == variance(y) == 0:
        return dict.fromkeys(["mean_diff", "t", "dof", "p_value", "ci_low", "ci_high"])
    m = len(x)
    n = len(y)
    vx = float(variance(x))
    vy = float(variance(y))
    if pooled:
        dof = m + n - 2.0
        std_error = math.sqrt(((m - 1) * vx + (n - 1) * vy) / dof * (1 / m + 1 / n))
    else:
        std_error = math.sqrt(vx / m + vy / n)
        dof = std_error**4 / ((vx / m) ** 2 / (m - 1) + (vy / n) ** 2 / (n - 1))
    mean_diff = float(mean(x) - mean(y))
    margin = student_critical(dof) * std_error
    return {
        "mean_diff": mean_diff,
        "t": mean_diff / std_error,
        "dof": dof,
        "p_value": reported(student_p(mean_diff / std_error, dof)),
        "ci_low": mean_diff - margin,
        "ci_high": mean_diff + margin,
    }


def welch_t_test(x, y) -> dict:
    return _t_test(x, y, pooled=False)


def pooled_t_test(x, y) -> dict:
    return _t_test(x, y, pooled=True)


def variance_f_test(x, y) -> dict:
    if min(len(set(x)), len(set(y))) < 2:
        return {"f": None, "p_value": None}
    f = float(variance(x) / variance(y))
    a = (len(x) - 1) / 2
    b = (len(y) - 1) / 2
    smaller_tail = min(beta_tail(f * a / b, a, b), beta_tail(b / a / f, b, a))
    return {"f": f, "p_value": reported(2 * smaller_tail)}


def rank_sum_test(x, y) -> dict:
    if not x or not y:
        return {"w": None, "z": None, "p_value": None}
    counts = Counter(x + y)
    ranks = {}
    cumulative_count = 0
    for value in sorted(counts):
        ranks[value] = cumulative_count + (counts[value] + 1) / 2
        cumulative_count += counts[value]
    w = sum(ranks[value] for value in x) - len(x) * (len(x) + 1) / 2
    if len(counts) == 1:
        return {"w": w, "z": None, "p_value": None}
    n = cumulative_count
    pairs = len(x) * len(y)
    ties = sum(c**3 - c for c in counts.values())
    shift = w - pairs / 2
    z = float(shift - np.sign(shift) / 2) / math.sqrt(
        pairs / 12 * (n + 1 - ties / (n * (n - 1)))
    )
    return {"w": w, "z": z, "p_value": reported(math.erfc(abs(z) / math.sqrt(2)))}


def ks_two_sample_test(x, y) -> dict:
    if not x or not y:
        return {"d": None, "p_value": None}
    a = np.sort(np.array(x, float))
    b = np.sort(np.array(y, float))
    pooled = np.concatenate([a, b])
    cdf_diffs = np.searchsorted(a, pooled, "right") / len(a) - np.searchsorted(
        b, pooled, "right"
    ) / len(b)
    d = float(np.abs(cdf_diffs).max())
    scaled = d * math.sqrt(len(a) * len(b) / len(pooled))
    k = np.arange(1, 5000)
    tail = (
        float(2 * ((-1.0) ** (k - 1) * np.exp(-2 * (k * scaled) ** 2)).sum())
        if d
        else 1.0
    )
    return {"d": d, "p_value": reported(tail)}


def chi_square_test(a: int, b: int, c: int, d: int) -> dict:
    n = a + b + c + d
    margins = (a + b) * (c + d) * (a + c) * (b + d)
    if not margins:
        return {"n": n, "statistic": None, "p_value": None}
    statistic = n * max(abs(a * d - b * c) - n / 2, 0) ** 2 / margins
    p_value = reported(math.erfc(math.sqrt(statistic / 2)))
    return {"n": n, "statistic": statistic, "p_value": p_value}


def fisher_exact_test(a: int, b: int, c: int, d: int) -> dict:
    """Run Fisher's exact test using integer arithmetic to avoid rounding errors."""
    n_row1, n_row2, n_col1 = a + b, c + d, a + c
    k_min = max(0, n_col1 - n_row2)
    weights = [math.comb(n_row1, k_min) * math.comb(n_row2, n_col1 - k_min)]
    for k in range(k_min, min(n_row1, n_col1)):
        weights.append(
            weights[-1]
            * (n_row1 - k)
            * (n_col1 - k)
            // ((k + 1) * (n_row2 - n_col1 + k + 1))
        )
    threshold = weights[a - k_min] * (10**7 + 1) // 10**7
    p_value = reported(
        float(Fraction(sum(w for w in weights if w <= threshold), sum(weights)))
    )
    return {
        "n_both": a,
        "n_up_only": b,
        "n_down_only": c,
        "n_neither": d,
        "p_value": p_value,
    }


def correlation_test(x, y) -> dict:
    n = len(x)
    r = (
        float(np.corrcoef(np.array([x, y], float))[0, 1])
        if len(set(x)) > 1 < len(set(y))
        else None
    )
    if n < 4 or r is None or abs(r) > 0.999999:
        return {"n": n, "r": r, **dict.fromkeys(["t", "p_value", "ci_low", "ci_high"])}
    t = r * math.sqrt((n - 2) / (1 - r * r))
    margin = NormalDist().inv_cdf(0.975) / math.sqrt(n - 3)
    return {
        "n": n,
        "r": r,
        "t": t,
        "p_value": reported(student_p(t, n - 2)),
        "ci_low": math.tanh(math.atanh(r) - margin),
        "ci_high": math.tanh(math.atanh(r) + margin),
    }


def design_matrix(
    rows, numeric_cols, factor=None, label=None
) -> tuple[list[str], np.ndarray]:
    """Return term names and a dense design matrix, dummy-encoding all but the first factor level."""
    levels = sorted({row[factor] for row in rows})[1:] if factor else []
    matrix = [
        [
            1,
            *(row[name] for name in numeric_cols),
            *(row[factor] == level for level in levels),
        ]
        for row in rows
    ]
    terms = ["intercept", *numeric_cols, *(f"{label}={level}" for level in levels)]
    return terms, np.array(matrix, float)


def fit_least_squares(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    estimates, rss, *_ = np.linalg.lstsq(x, y)
    residual_variance = rss[0] / (x.shape[0] - x.shape[1])
    return estimates, np.sqrt(residual_variance * np.diag(np.linalg.inv(x.T @ x)))


def fit_logistic(
    x: np.ndarray, successes: np.ndarray, trials: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a logistic regression by Newton's method, damping the early steps for stability."""
    estimates = np.zeros(x.shape[1])
    for step_size in [0.5] * 15 + [1] * 10:
        p = 1 / (1 + np.exp(-x @ estimates))
        information = x.T @ (x * (trials * p * (1 - p))[:, None])
        estimates += step_size * np.linalg.solve(
            information, x.T @ (successes - trials * p)
        )
    return estimates, np.sqrt(np.diag(np.linalg.inv(information)))


def scatter(points: np.ndarray, labels: np.ndarray) -> float:
    """Return the within-cluster sum of squares (inertia)."""
    clusters = (points[labels == label] for label in np.unique(labels))
    return float(sum(((members - members.mean(0)) ** 2).sum() for members in clusters))


def best_kmeans_inertia(points: np.ndarray, n_clusters: int, n_init: int = 10) -> float:
    """Return the lowest inertia across `n_init` runs of k-means++."""
    rng, inertias = np.random.default_rng(0), []

    def squared_distances(centroids):
        return ((points[:, None] - np.array(centroids)) ** 2).sum(2)

    for _ in range(n_init):
        centroids = [rng.choice(points)]
        while len(centroids) < n_clusters:
            min_distances = squared_distances(centroids).min(1)
            centroids.append(rng.choice(points, p=min_distances / min_distances.sum()))
        for _ in range(15):
            labels = squared_distances(centroids).argmin(1)
            centroids = [points[labels == label].mean(0) for label in np.unique(labels)]
        inertias.append(scatter(points, labels))
    return min(inertias)
