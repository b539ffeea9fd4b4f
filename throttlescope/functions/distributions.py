"""Tail probability expressions for hypothesis tests.

They are evaluated once per tested group. The special functions come from Commons Math, which
ships with Spark, so no Python worker is involved.
"""

from throttlescope.functions.syntax import number, sum_of

# The 97.5% quantile of the standard normal distribution.
Z_95 = number(1.959963984540054)

# Smaller p-values are reported as 0.
MIN_P_VALUE = number(1e-12)

# Above this threshold, dof / (dof + t^2) loses more precision than the normal approximation does.
_NORMAL_APPROX_DOF = 10**7

_NEWTON_STEPS = 10


def _special(class_name: str, method: str, *args: str) -> str:
    """Call a Commons Math special function on doubles, returning null if any argument is null."""
    doubles = [f"double({arg})" for arg in args]
    call = f"reflect('org.apache.commons.math3.special.{class_name}', '{method}', {', '.join(doubles)})"
    return f"if({sum_of(doubles)} IS NULL, NULL, double({call}))"


def clamp_p_value(p_value: str) -> str:
    """Clamp a p-value for reporting: cap it at 1 and set values below `MIN_P_VALUE` to 0."""
    return f"if({p_value} < {MIN_P_VALUE}, 0D, if({p_value} > 1, 1D, {p_value}))"


def normal_two_sided(z: str) -> str:
    """Compute P(|Z| >= |z|) for a standard normal Z."""
    return _special("Erf", "erfc", f"abs({z}) / sqrt(2)")


def student_two_sided(t: str, dof: str) -> str:
    """Compute P(|T| >= |t|) under Student's t-distribution; `dof` may be fractional."""
    exact = _special(
        "Beta", "regularizedBeta", f"{dof} / ({dof} + {t} * {t})", f"{dof} / 2", "0.5"
    )
    z = f"{t} * (1 - 1 / (4 * {dof})) / sqrt(1 + {t} * {t} / (2 * {dof}))"
    return f"if({dof} > {_NORMAL_APPROX_DOF}, {normal_two_sided(z)}, {exact})"


def student_critical_95(dof: str) -> str:
    """Compute the two-sided critical t-value at the 5% significance level, for `dof` >= 1.

    The tail is convex, so Newton's method converges monotonically from the normal quantile.
    """
    log_beta = _special("Beta", "logBeta", f"{dof} / 2", "0.5")
    density = f"exp(-({dof} + 1) / 2 * log1p(guess * guess / {dof}) - {log_beta}) / sqrt({dof})"
    next_guess = (
        f"guess + ({student_two_sided('guess', dof)} - 0.05D) / (2 * {density})"
    )
    return f"aggregate(sequence(1, {_NEWTON_STEPS}), {Z_95}, (guess, step) -> {next_guess})"


def f_two_sided(f: str, dof_num: str, dof_denom: str) -> str:
    """Compute twice the smaller tail probability of the F-distribution at `f`."""
    denominator = f"({dof_num} * {f} + {dof_denom})"
    a, b = f"{dof_num} / 2", f"{dof_denom} / 2"
    lower_tail = _special(
        "Beta", "regularizedBeta", f"{dof_num} * {f} / {denominator}", a, b
    )
    upper_tail = _special(
        "Beta", "regularizedBeta", f"{dof_denom} / {denominator}", b, a
    )
    return f"(2 * least({lower_tail}, {upper_tail}))"


def kolmogorov_tail(x: str) -> str:
    """Compute the upper tail probability of the limiting Kolmogorov distribution.

    One series converges quickly for x < 1 and another for x >= 1; five terms of either reach
    double precision.
    """
    small_x_sum = sum_of(
        f"exp(-pow({2 * k - 1} * pi() / {x}, 2) / 8)" for k in range(1, 6)
    )
    large_x_sum = sum_of(
        f"{2 * (-1) ** (k - 1)} * exp(-2 * pow({k} * {x}, 2))" for k in range(1, 6)
    )
    return f"if({x} <= 0, 1D, if({x} < 1, 1 - sqrt(2 * pi()) / {x} * {small_x_sum}, {large_x_sum}))"


def log_poisson(count: str, mean: str) -> str:
    """Compute the log probability of a count under a Poisson distribution with a positive mean.

    Large counts use the saddle-point form (Loader, 2000). A difference of log-factorials would
    suffer catastrophic cancellation for counts in the billions.
    """
    direct = f"{count} * ln({mean}) - {mean} - ln(factorial(int({count})))"
    deviance = f"{count} * log1p(({count} - {mean}) / {mean}) - ({count} - {mean})"
    stirling = f"1 / (12D * {count}) - pow({count}, -3) / 360 + pow({count}, -5) / 1260"
    return f"if({count} <= 20, {direct}, -({deviance} + {stirling} + ln(2 * pi() * {count}) / 2))"
