"""Detector error rates, estimated from IP addresses with at least 50 report tests."""

from pyspark.sql import DataFrame, SparkSession

from throttlescope.operators import reliability
from throttlescope.operators.frames import project
from throttlescope.operators.joins import filter_frequent_keys
from throttlescope.queries.inputs import Inputs


def frequent_tester_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdicts used for the estimates, one row per report test of a frequent tester."""
    inputs = Inputs(spark, data_dir)
    tests = inputs.with_isp(
        filter_frequent_keys(inputs.plausible_tests(), "ip", reliability.MIN_TESTS)
    )
    return project(tests, "test_id", "ip", "date_test", "upshaper", "downshaper")


def ip_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each frequent tester's verdicts differ from its majority verdict."""
    inputs = Inputs(spark, data_dir)
    # The ISP depends only on the IP address, so the join can run after the aggregation.
    testers = inputs.with_isp(
        reliability.find_frequent_testers(inputs.plausible_tests())
    )
    return reliability.compute_error_rates(testers)


def error_rate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the detector's mean error rate and its 95% confidence interval."""
    return reliability.error_rate_summary(ip_error_rates(spark, data_dir))


def error_rate_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the frequent testers in each of ten error rate bins."""
    return reliability.error_rate_histogram(ip_error_rates(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the detector's false positives and negatives, and the resulting correction."""
    return reliability.confusion_matrix(ip_error_rates(spark, data_dir))
