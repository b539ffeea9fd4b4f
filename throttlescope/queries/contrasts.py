"""Shaping rate confidence intervals and comparisons by month, time of day and server."""

from pyspark.sql import DataFrame, SparkSession

from throttlescope.operators import contrasts, networks, rates
from throttlescope.operators.frames import with_columns
from throttlescope.operators.quality import filter_plausible
from throttlescope.queries.inputs import Inputs


def country_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's share of shaped connections, with its standard error and 95% CI."""
    inputs = Inputs(spark, data_dir)
    address_rates = inputs.with_country(
        rates.compute_address_rates(inputs.plausible_tests())
    )
    return contrasts.compute_rate_confidence_intervals(address_rates, "country_code")


def shaping_change_by_isp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the month in which each ISP most likely started or stopped shaping."""
    inputs = Inputs(spark, data_dir)
    tests = with_columns(inputs.graded_tests(), month="trunc(date(date_test), 'MONTH')")
    monthly_address_rates = rates.compute_allocated_address_rates(
        tests, inputs["ip_as"], ["month"]
    )
    return contrasts.detect_change_points(
        networks.attach_isp(monthly_address_rates, *inputs.isp_tables())
    )


def peak_hour_shaping_by_isp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ISP's peak (local evening) and off-peak shaping of the same connections."""
    inputs = Inputs(spark, data_dir)
    return contrasts.compare_peak_rates(
        filter_plausible(inputs.enriched(inputs["probe_tests"]))
    )


def server_bias_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each server's observed shaping rate with the rate expected from its clients' ISPs."""
    inputs = Inputs(spark, data_dir)
    server_address_rates = rates.compute_address_rates(
        inputs.plausible_tests(), ["server"]
    )
    return contrasts.compute_server_bias(inputs.with_isp(server_address_rates))
