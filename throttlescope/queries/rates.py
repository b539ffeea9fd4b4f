"""Shaping rates with equal weight per IP address, using plausible tests unless noted otherwise."""

from pyspark.sql import DataFrame, SparkSession

from throttlescope.operators import editions, league, networks, rates, reliability
from throttlescope.queries.inputs import Inputs
from throttlescope.runtime import materialize
from throttlescope.sources import feeds


def per_ip_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shaping rates and speed reductions per IP address."""
    return rates.compute_address_rates(Inputs(spark, data_dir).plausible_tests())


def shaping_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of shaped connections per country."""
    return rates.compute_country_rates(
        Inputs(spark, data_dir).with_country(per_ip_stats(spark, data_dir))
    )


def shaping_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of shaped connections per country and region."""
    return rates.compute_region_rates(
        Inputs(spark, data_dir).with_city(per_ip_stats(spark, data_dir))
    )


def shaping_by_isp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of shaped connections per ISP and registry country."""
    inputs = Inputs(spark, data_dir)
    return rates.shaping_by_isp(
        inputs.graded_tests(), inputs["ip_as"], *inputs.isp_tables()
    )


def shaping_by_isp_worldwide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of shaped connections per ISP across all countries."""
    inputs = Inputs(spark, data_dir)
    ip_rates = rates.compute_allocated_address_rates(
        inputs.graded_tests(), inputs["ip_as"]
    )
    rates_with_isp = networks.attach_isp(ip_rates, *inputs.isp_tables())
    return rates.average_address_rates(rates_with_isp, ["isp_id", "isp_name"])


def repeat_tester_country_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute country rates for the strictest tier: IP addresses with at least three tests."""
    inputs = Inputs(spark, data_dir)
    ip_rates = rates.compute_repeat_tester_rates(inputs.graded_tests())
    return rates.compute_country_rates(inputs.with_country(ip_rates))


def shaper_settings_by_isp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ISP's allowed burst size and the shaping rate applied after the burst."""
    return rates.estimate_shaper_settings(Inputs(spark, data_dir).report_tests())


def shaping_trend_by_isp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ISP's share of shaped connections year over year."""
    inputs = Inputs(spark, data_dir)
    return rates.compute_yearly_isp_trend(
        inputs.graded_tests(), inputs["ip_as"], *inputs.isp_tables()
    )


def country_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published percentages for countries with enough IP addresses and tests."""
    return league.build_country_ranking(shaping_by_country(spark, data_dir))


def isp_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank ISPs with enough samples within each country, and flag those likely to shape traffic."""
    return league.build_isp_ranking(shaping_by_isp(spark, data_dir))


def corrected_country_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the published country percentages for the detector's estimated error rates."""
    inputs = Inputs(spark, data_dir)
    tests = inputs.plausible_tests()
    ip_rates = materialize(
        rates.compute_address_rates(tests, **reliability.VERDICT_COUNTS)
    )
    ranking = league.build_country_ranking(
        rates.compute_country_rates(inputs.with_country(ip_rates))
    )
    error_rates = reliability.compute_error_rates(
        inputs.with_isp(reliability.filter_frequent_testers(ip_rates))
    )
    return league.apply_detector_correction(
        ranking, reliability.confusion_matrix(error_rates)
    )


def isp_remap_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ISP results under the current and newly downloaded ASN mappings."""
    inputs = Inputs(spark, data_dir)
    ip_rates = rates.compute_allocated_address_rates(
        inputs.graded_tests(), inputs["ip_as"]
    )
    new_isp_tables = inputs.edition(feeds.ASN_MAP), inputs.edition(feeds.ISP_NAMES)
    return editions.compute_remap_impact(ip_rates, inputs.isp_tables(), new_isp_tables)
