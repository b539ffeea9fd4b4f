"""Descriptive statistics for the report tests (plausible tests with a known ISP)."""

from pyspark.sql import DataFrame, SparkSession

from throttlescope.operators import (
    association,
    densities,
    enrich,
    sketches,
    summaries,
    timeline,
)
from throttlescope.operators.frames import project
from throttlescope.operators.quality import filter_plausible
from throttlescope.queries.inputs import Inputs
from throttlescope.runtime import materialize
from throttlescope.schemas import BURST_FIELDS, CAPACITY_FIELDS, VERDICT_FIELDS


def report_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return report tests with their location, ISP, either-direction verdict and burst midpoints."""
    inputs = Inputs(spark, data_dir)
    tests = enrich.derive_measures(
        filter_plausible(inputs.enriched(inputs["probe_tests"]))
    )
    lookup_columns = ("local_date_test", "country_code", "isp_id", "isp_name")
    derived_columns = ("upordownshaper", "meanupburstsize", "meandownburstsize")
    return project(
        tests, "test_id", "ip", "date_test", *lookup_columns, *derived_columns
    )


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range and the number of tests, addresses, countries, ISPs and servers."""
    return summaries.dataset_summary(Inputs(spark, data_dir).located_report_tests())


def shaping_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate downstream and upstream verdicts as percentages of all tests."""
    return association.shaping_crosstab(Inputs(spark, data_dir).report_tests())


def tests_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tests per calendar week, including weeks with no tests."""
    return timeline.count_weekly_tests(Inputs(spark, data_dir).report_tests())


def daily_shaping_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily test counts and shaping rates."""
    return timeline.compute_daily_shaping_rate(Inputs(spark, data_dir).report_tests())


def hourly_shaping_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shaping rates by hour of day in the client's local time."""
    inputs = Inputs(spark, data_dir)
    return timeline.hourly_shaping_rate(
        filter_plausible(inputs.enriched(inputs["probe_tests"]))
    )


def calendar_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts and rates padded to full years for a calendar heat map."""
    return timeline.calendar_grid(Inputs(spark, data_dir).report_tests())


def measure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and 20% trimmed mean of capacity and burst size per direction."""
    tests = Inputs(spark, data_dir).report_tests()
    return summaries.measure_summary(
        _materialize_columns(tests, *CAPACITY_FIELDS, *BURST_FIELDS)
    )


def capacity_by_shaping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median capacity of shaped and unshaped tests."""
    tests = Inputs(spark, data_dir).report_tests()
    return summaries.capacity_by_shaping(
        _materialize_columns(tests, *VERDICT_FIELDS, *CAPACITY_FIELDS)
    )


def capacity_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median capacities for each country that meets the minimum address and test counts."""
    tests = Inputs(spark, data_dir).located_report_tests()
    return summaries.capacity_by_country(
        _materialize_columns(tests, "ip", "country_code", *CAPACITY_FIELDS)
    )


def deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact deciles of capacity and burst size per direction."""
    tests = Inputs(spark, data_dir).report_tests()
    return summaries.compute_deciles(
        _materialize_columns(tests, *CAPACITY_FIELDS, *BURST_FIELDS)
    )


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hinges, whiskers and outliers for capacity by verdict and log downstream capacity."""
    tests = Inputs(spark, data_dir).report_tests()
    return summaries.boxplot_stats(
        _materialize_columns(tests, *VERDICT_FIELDS, *CAPACITY_FIELDS)
    )


def capacity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tests in 29 equal-width capacity bins, for both the zoomed and full ranges."""
    tests = Inputs(spark, data_dir).report_tests()
    return densities.capacity_histogram(_materialize_columns(tests, *CAPACITY_FIELDS))


def capacity_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the empirical CDF of capacity at each observed value."""
    return densities.capacity_ecdf(Inputs(spark, data_dir).report_tests())


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of log downstream capacity at 512 points."""
    tests = Inputs(spark, data_dir).report_tests()
    return densities.kernel_density(tests, {"down_log": "log1p(downcapacity)"}).drop(
        "series"
    )


def approx_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate deciles of capacity and burst size, per ISP and overall."""
    return sketches.approx_deciles(Inputs(spark, data_dir).report_tests(), by="isp_id")


def approx_capacity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate address counts and median capacities per country, by year and overall."""
    return sketches.approx_capacity_trend(
        Inputs(spark, data_dir).located_report_tests()
    )


def _materialize_columns(tests: DataFrame, *columns: str) -> DataFrame:
    """Materialize the given columns so that multi-pass summaries join the history only once."""
    return materialize(project(tests, *columns))
