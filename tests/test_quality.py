"""Test quality grades, tiers and periods at their boundary values."""

from datetime import datetime, timedelta, timezone

from tests.support import (
    fill_test_defaults,
    make_df,
    collect_as_map,
    make_tests,
    collect_tuples,
)
from throttlescope.operators import audits, quality
from throttlescope.schemas import TESTS


def make_threshold_cases(
    column: str, grades: dict, **fixed_values
) -> list[tuple[dict, int | None]]:
    return [({column: value, **fixed_values}, grade) for value, grade in grades.items()]


MEDIAN_GRADES = {
    1499: 2,
    1500: 1,
    1999: 1,
    2000: None,
    4500: None,
    4501: 1,
    6000: 1,
    6001: 2,
}
CASES = [
    ({}, None),
    *make_threshold_cases(
        "upcapacity",
        {-1: 2, 5: 2, 5.01: 1, 20: 1, 20.01: None, 299999.99: None, 300000: 1},
    ),
    *make_threshold_cases(
        "downcapacity",
        {10: 2, 10.01: 1, 35: 1, 35.01: None, 299999.99: None, 300000: 1},
    ),
    *make_threshold_cases("upshapingrate", {5: 2, 6: 1, 20: 1, 21: None}),
    *make_threshold_cases(
        "downmedianrate", {10: 2, 11: 1, 35: 1, 36: None, 2**31 - 1: None}
    ),
    *make_threshold_cases("upmedianrate", MEDIAN_GRADES, upcapacity=3000),
    *make_threshold_cases("downmedianrate", MEDIAN_GRADES, downcapacity=3000),
    *make_threshold_cases(
        "upcapacity",
        {1501.5: None, 1501.51: 1, 667.34: None, 667.33: 1},
        upmedianrate=1001,
    ),
    *make_threshold_cases("downshapingrate", {999: None, 1000: 2}, downcapacity=1000),
    ({"upcapacity": 0, "upmedianrate": 100}, 2),
    ({"upcapacity": 300000, "downcapacity": 10}, 2),
    *make_threshold_cases(
        "date_test", {datetime(2008, 12, 31, 23, 59, 59): 2, datetime(2009, 1, 1): None}
    ),
]


def test_quality_grades_at_thresholds(spark):
    graded = quality.grade_quality(make_tests(spark, [test for test, _ in CASES]))
    grades = collect_as_map(graded, "test_id", "data_quality")
    assert [(test, grades[n]) for n, (test, _) in enumerate(CASES, start=1)] == CASES


def test_thresholds_are_configurable(spark):
    tests = make_tests(spark, [{"upcapacity": 500000}, {"upcapacity": 2000000}])
    graded = quality.grade_quality(
        tests, quality.QualityThresholds(doubtful_capacity=10**6)
    )
    assert collect_as_map(graded, "test_id", "data_quality") == {1: None, 2: 1}


def test_rule_counts_include_every_matching_rule(spark):
    tests = [
        {"upcapacity": 5},
        {"upcapacity": 6, "date_test": datetime(2000, 1, 1)},
        {},
        {},
    ]
    counts = collect_tuples(audits.count_grading_rule_matches(make_tests(spark, tests)))
    assert len(counts) == 21
    assert [row for row in counts if row[2]] == [
        (1, "up_low_capacity", 2, 0.5),
        (2, "up_low_capacity", 1, 0.25),
        (2, "wrong_clock", 1, 0.25),
    ]


def test_low_quality_test_counts_toward_repeat_threshold_but_keeps_its_grade(spark):
    tests = make_tests(
        spark, [{}, {}, {"upcapacity": 1}, {"ip": "other"}, {"ip": "other"}]
    )
    marked = quality.mark_repeat_testers(quality.grade_quality(tests))
    assert collect_as_map(marked, "test_id", "data_quality") == {
        1: 0,
        2: 0,
        3: 2,
        4: None,
        5: None,
    }


def test_tiers_are_cumulative_with_null_grade_ranked_second(spark):
    rows = fill_test_defaults({"data_quality": grade} for grade in (0, None, 1, 2))
    graded = make_df(spark, {**TESTS, "data_quality": "int"}, rows)
    for expected_count, tier in enumerate(["0", "NULL", "1", "2"], start=1):
        test_ids = collect_tuples(quality.filter_quality(graded, tier), "test_id")
        assert test_ids == [(n + 1,) for n in range(expected_count)]


def test_period_filter_uses_calendar_months_with_inclusive_start_and_no_upper_bound(
    spark,
):
    start = datetime(2014, 2, 28, 10)
    timestamps = [start - timedelta(seconds=1), start, datetime(2030, 1, 1)]
    tests = make_tests(spark, ({"date_test": ts} for ts in timestamps))
    as_of = datetime(2014, 5, 31, 12, tzinfo=timezone(timedelta(hours=2)))
    assert collect_tuples(
        quality.filter_period(tests, "last_3_months", as_of), "test_id"
    ) == [(2,), (3,)]
