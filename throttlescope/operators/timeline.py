"""Test counts and shaping rates over time, weighted per test rather than per IP address."""

from pyspark.sql import DataFrame

from throttlescope.functions.measures import SHAPED_EITHER, share_true
from throttlescope.operators.frames import aggregate, with_columns, project
from throttlescope.runtime import checkpoint

_RATE_AGGS = {
    "up_shape_rate": share_true("upshaper"),
    "down_shape_rate": share_true("downshaper"),
}


def compute_daily_shaping_rate(tests: DataFrame) -> DataFrame:
    """Compute the test count and shaping rates for each UTC day that has tests."""
    with_date = with_columns(tests, test_date="date(date_test)")
    return aggregate(with_date, ["test_date"], n_tests="count(*)", **_RATE_AGGS)


def hourly_shaping_rate(tests: DataFrame) -> DataFrame:
    """Compute the test count and shaping rates by hour of day in the client's local time."""
    hourly_rates = aggregate(
        with_columns(tests, local_hour="hour(local_date_test)"),
        ["local_hour"],
        n_tests="count(*)",
        up_or_down_shape_rate=share_true(SHAPED_EITHER),
        **_RATE_AGGS,
    )
    return hourly_rates.filter("local_hour IS NOT NULL")


def count_weekly_tests(tests: DataFrame) -> DataFrame:
    """Count tests per week (starting on Monday), filling gaps in the series with 0."""
    with_week = with_columns(tests, week_start="trunc(date(date_test), 'week')")
    weekly_counts = aggregate(with_week, ["week_start"], n_tests="count(*)")
    date_range_expr = "sequence(min(week_start), max(week_start), INTERVAL 7 DAY)"
    filled = _fill_gaps(weekly_counts, "week_start", date_range_expr)
    return project(filled, "week_start", n_tests="coalesce(n_tests, 0)")


def calendar_grid(tests: DataFrame) -> DataFrame:
    """Return daily metrics over full years, with coordinates for a calendar heat map.

    Weeks start on Sunday. Days without tests have null metrics.
    """
    date_range_expr = "sequence(trunc(min(test_date), 'year'), make_date(year(max(test_date)), 12, 31))"
    return project(
        _fill_gaps(compute_daily_shaping_rate(tests), "test_date", date_range_expr),
        "test_date",
        year="year(test_date)",
        month="month(test_date)",
        day_of_year="dayofyear(test_date)",
        weekday="dayofweek(test_date) - 1",
        week="int((day_of_year + 6 - weekday) div 7 + 1)",
        **{name: name for name in ("n_tests", *_RATE_AGGS)},
    )


def _fill_gaps(df: DataFrame, key: str, date_range_expr: str) -> DataFrame:
    """Add a row of nulls for each date in the aggregate `date_range_expr` missing from `df`."""
    df = checkpoint(df)
    date_spine = project(
        aggregate(df, [], dates=date_range_expr), **{key: "explode(dates)"}
    )
    return date_spine.join(df, key, "left")
