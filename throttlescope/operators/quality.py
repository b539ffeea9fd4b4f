"""Assign data quality grades to tests, and filter them by grade and time period."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from throttlescope.functions.measures import capacity
from throttlescope.functions.syntax import any_of, timestamp_literal, number
from throttlescope.operators.frames import aggregate, with_columns
from throttlescope.operators.joins import lookup_join
from throttlescope.schemas import DIRECTIONS

GOOD, DOUBTFUL, ABSURD = 0, 1, 2

# Tiers are cumulative: each includes the tests with a doubt score at or below its threshold.
# Ungraded tests score between good and doubtful tests.
DOUBT_SCORE_EXPR = "coalesce(2 * data_quality, 1)"
TIERS = {"0": 0, "NULL": 1, "1": 2, "2": 4}
REPORT_TIER = "NULL"

# Minimum test count for an address to be a repeat tester, whose plausible tests can be graded good.
MIN_REPEATS = 3

# Lookback window of each period in calendar months from the run time, longest first.
PERIODS = {"all_data": None, "last_6_months": 6, "last_3_months": 3}


@dataclass(frozen=True)
class GradeLimits:
    """Thresholds for a single quality grade.

    The grade applies if a rate is at or below its floor (Kbps), or if the median rate differs from
    the capacity by more than a factor of `mismatch`.
    """

    up_floor: int
    down_floor: int
    mismatch: float


@dataclass(frozen=True)
class QualityThresholds:
    """Limits for both grades, the implausible capacity threshold and the probe's launch date."""

    doubtful: GradeLimits = GradeLimits(up_floor=20, down_floor=35, mismatch=1.5)
    absurd: GradeLimits = GradeLimits(up_floor=5, down_floor=10, mismatch=2.0)
    doubtful_capacity: int = 300_000
    earliest_test: datetime = datetime(2009, 1, 1)


DEFAULT_THRESHOLDS = QualityThresholds()


def grade_quality(
    tests: DataFrame, thresholds: QualityThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add `data_quality`: 2 for absurd tests, 1 for doubtful tests and null otherwise.

    Missing measurements do not affect the grade.
    """
    rules = build_grading_rules(thresholds)
    when_clauses = (
        f"WHEN {any_of(rules[grade].values())} THEN {grade}"
        for grade in (ABSURD, DOUBTFUL)
    )
    return with_columns(tests, data_quality=f"CASE {' '.join(when_clauses)} END")


def build_grading_rules(
    thresholds: QualityThresholds = DEFAULT_THRESHOLDS,
) -> dict[int, dict[str, str]]:
    """Build the named SQL predicates for each grade. A grade applies if any of them is true."""
    absurd_rules = _build_limit_rules(thresholds.absurd)
    doubtful_rules = _build_limit_rules(thresholds.doubtful)
    absurd_rules["wrong_clock"] = (
        f"date_test < {timestamp_literal(thresholds.earliest_test)}"
    )
    for side in DIRECTIONS:
        absurd_rules[f"{side}_shaping_above_capacity"] = (
            f"{side}shapingrate >= {capacity(side)}"
        )
        doubtful_rules[f"{side}_high_capacity"] = (
            f"{side}capacity >= {thresholds.doubtful_capacity}"
        )
    return {ABSURD: absurd_rules, DOUBTFUL: doubtful_rules}


def _build_limit_rules(limits: GradeLimits) -> dict[str, str]:
    rules, max_ratio = {}, number(limits.mismatch)
    for side, floor in (("up", limits.up_floor), ("down", limits.down_floor)):
        # Scaling the integer median rounds at most once, so a ratio at the threshold won't cross it.
        rules |= {
            f"{side}_low_capacity": f"{side}capacity <= {floor}",
            f"{side}_low_rate": f"least({side}medianrate, {side}shapingrate) <= {floor}",
            f"{side}_median_below_capacity": f"{side}medianrate * {max_ratio} < {capacity(side)}",
            f"{side}_median_above_capacity": f"{side}medianrate / {max_ratio} > {capacity(side)}",
        }
    return rules


def mark_repeat_testers(
    graded_tests: DataFrame, min_tests: int = MIN_REPEATS
) -> DataFrame:
    """Add the per-address count `ip_tests`, and mark ungraded tests good if it reaches `min_tests`."""
    tests_with_counts = lookup_join(
        graded_tests, aggregate(graded_tests, ["ip"], ip_tests="count(*)"), "ip"
    )
    quality_expr = f"coalesce(data_quality, if(ip_tests >= {min_tests}, {GOOD}, NULL))"
    return tests_with_counts.withColumn("data_quality", expr(quality_expr))


def filter_quality(graded_tests: DataFrame, tier: str = REPORT_TIER) -> DataFrame:
    """Filter tests to a cumulative quality tier."""
    return graded_tests.filter(f"{DOUBT_SCORE_EXPR} <= {TIERS[tier]}")


def filter_plausible(tests: DataFrame) -> DataFrame:
    """Grade tests and keep those that are neither doubtful nor absurd."""
    return filter_quality(grade_quality(tests))


def period_start_expr(months: int, as_of: datetime) -> str:
    """Build an expression for `as_of` minus `months` calendar months, keeping the time of day."""
    return f"({timestamp_literal(as_of)} - INTERVAL {months} MONTH)"


def in_period_expr(period: str, as_of: datetime) -> str:
    """Build a predicate for tests in `period`, with an inclusive start and no upper bound."""
    months = PERIODS[period]
    return (
        "true" if months is None else f"date_test >= {period_start_expr(months, as_of)}"
    )


def filter_period(tests: DataFrame, period: str, as_of: datetime) -> DataFrame:
    """Filter tests to a lookback period relative to the run time `as_of`.

    The stored history is partitioned by `month`, so partition pruning skips earlier months.
    """
    months = PERIODS[period]
    if months is None:
        return tests
    if "month" in tests.columns:
        tests = tests.filter(
            f"month >= {year_month_expr(period_start_expr(months, as_of))}"
        )
    return tests.filter(in_period_expr(period, as_of))


def year_month_expr(timestamp_expr: str) -> str:
    """Build an expression that converts a timestamp to a YYYYMM integer, such as 201507."""
    return f"(100 * year({timestamp_expr}) + month({timestamp_expr}))"
