"""Hypothesis tests on the report data, per ISP and overall (rows with a null `isp_id`)."""

from pyspark.sql import DataFrame, SparkSession

from throttlescope.operators import association, comparison
from throttlescope.queries.inputs import Inputs

_GROUP_KEY = "isp_id"


def pearson_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson residual of each verdict pair, assuming independence."""
    return association.pearson_residuals(Inputs(spark, data_dir).report_tests())


def chi_square_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of independence between upstream and downstream shaping."""
    contingency_tables = association.build_contingency_tables(
        Inputs(spark, data_dir).report_tests(), _GROUP_KEY
    )
    return association.chi_square_test(contingency_tables, _GROUP_KEY)


def fisher_exact_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test upstream and downstream shaping for independence (exact, valid for small samples)."""
    contingency_tables = association.build_contingency_tables(
        Inputs(spark, data_dir).report_tests(), _GROUP_KEY
    )
    return association.fisher_exact_test(contingency_tables, _GROUP_KEY)


def correlation_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the correlation of upstream and downstream capacity, with a confidence interval."""
    return association.correlation_test(
        Inputs(spark, data_dir).report_tests(), _GROUP_KEY
    )


def welch_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean capacity of shaped and unshaped tests without assuming equal variances."""
    moments = comparison.compute_sample_moments(
        Inputs(spark, data_dir).report_tests(), _GROUP_KEY
    )
    return comparison.welch_t_test(moments, _GROUP_KEY)


def pooled_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean capacity of shaped and unshaped tests, assuming equal variances."""
    moments = comparison.compute_sample_moments(
        Inputs(spark, data_dir).report_tests(), _GROUP_KEY
    )
    return comparison.pooled_t_test(moments, _GROUP_KEY)


def variance_f_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the capacity variance of shaped and unshaped tests with an F-test."""
    moments = comparison.compute_sample_moments(
        Inputs(spark, data_dir).report_tests(), _GROUP_KEY
    )
    return comparison.variance_f_test(moments, _GROUP_KEY)


def rank_sum_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the capacity of shaped and unshaped tests with a Wilcoxon rank-sum test."""
    ranks = comparison.sample_ranks(Inputs(spark, data_dir).report_tests(), _GROUP_KEY)
    return comparison.rank_sum_test(ranks, _GROUP_KEY)


def ks_two_sample_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare shaped and unshaped capacity distributions with a Kolmogorov-Smirnov test."""
    ranks = comparison.sample_ranks(Inputs(spark, data_dir).report_tests(), _GROUP_KEY)
    return comparison.ks_two_sample_test(ranks, _GROUP_KEY)
