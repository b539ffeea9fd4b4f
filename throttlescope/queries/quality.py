"""Data quality checks and audits for tests and lookups."""

from pyspark.sql import DataFrame, SparkSession

from throttlescope.operators import audits, quality
from throttlescope.operators.frames import project
from throttlescope.queries.inputs import Inputs, create_temp_store
from throttlescope.sources import feeds
from throttlescope.sources.store import Table


def grade_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each test as absurd (2), doubtful (1) or neither (null)."""
    return project(Inputs(spark, data_dir).graded_tests(), "test_id", "data_quality")


def mark_repeat_testers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade tests, marking plausible ones as good (0) if their IP has at least three tests."""
    marked = quality.mark_repeat_testers(Inputs(spark, data_dir).graded_tests())
    return project(marked, "test_id", "ip", "ip_tests", "data_quality")


def drop_duplicate_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the test history and store the result."""
    deduplicated = audits.drop_duplicate_tests(Inputs(spark, data_dir)["probe_tests"])
    with create_temp_store(spark).run() as run:
        return run.write(Table.like("distinct_tests", deduplicated), deduplicated)


def country_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count IP addresses and tests by geolocated country and registry country."""
    inputs = Inputs(spark, data_dir)
    tests = inputs["probe_tests"]
    return audits.count_country_mismatches(
        tests, inputs["country_ranges"], inputs["ip_as"]
    )


def city_country_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count IP addresses and tests by geolocated country and the geolocated city's country."""
    inputs = Inputs(spark, data_dir)
    cities = inputs.edition(feeds.CITY_BLOCKS), inputs.edition(feeds.CITY_LOCATIONS)
    return audits.count_city_country_mismatches(
        inputs["probe_tests"], inputs["country_ranges"], *cities
    )


def grading_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tests matching each rule for the doubtful and absurd grades."""
    return audits.count_grading_rule_matches(Inputs(spark, data_dir)["probe_tests"])


def unmapped_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the tests excluded from the ISP results, by network and reason."""
    inputs = Inputs(spark, data_dir)
    return audits.find_unmapped_networks(
        inputs["probe_tests"], inputs["ip_as"], *inputs.isp_tables()
    )
