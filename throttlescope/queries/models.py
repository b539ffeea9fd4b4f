"""Queries that build features and fit models on the report tests."""

from pyspark.sql import DataFrame, SparkSession

from throttlescope.models import binomial, clusters, features, least_squares, tree
from throttlescope.operators.frames import project
from throttlescope.queries.inputs import Inputs, create_temp_store

_OUTCOMES_AND_MEANS = ("n_shaped", "n_unshaped", *features.ADDRESS_MEANS)


def ip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-IP features: verdict counts, mean client metrics, country and ISP."""
    inputs = Inputs(spark, data_dir)
    geolocated = inputs.with_country(_build_address_features(inputs))
    return project(geolocated, "ip", *_OUTCOMES_AND_MEANS, "country_code", "isp_name")


def isp_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute eight feature means and their z-scores for each ISP."""
    return features.build_isp_profiles(Inputs(spark, data_dir).report_tests())


def capacity_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of upstream capacity on verdict, client version and server."""
    return least_squares.capacity_regression(Inputs(spark, data_dir).report_tests())


def shaping_glm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a binomial GLM of shaping on per-IP capacities, client version and timer resolution."""
    return binomial.fit_shaping_model(_build_address_features(Inputs(spark, data_dir)))


def shaping_glm_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the binomial shaping GLM with per-country effects."""
    inputs = Inputs(spark, data_dir)
    geolocated = inputs.with_country(_build_address_features(inputs))
    return binomial.fit_shaping_model(
        geolocated, binomial.Factor("country_code", "country")
    )


def shaping_glm_isp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit binomial shaping GLMs with per-ISP effects, for all ISPs and for large ISPs only."""
    return binomial.fit_isp_shaping_models(
        _build_address_features(Inputs(spark, data_dir))
    )


def isp_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision tree on tests from large ISPs and return the predicted ISP per test."""
    model = tree.fit_isp_tree(
        features.filter_large_isp_tests(Inputs(spark, data_dir).report_tests())
    )
    with create_temp_store(spark).run() as run:
        model.write_rules(run.folder("models/isp_tree"))
    return model.predictions


def cluster_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tests from large ISPs into five clusters by verdict and capacity."""
    return clusters.cluster_tests(
        features.filter_large_isp_tests(Inputs(spark, data_dir).report_tests())
    )


def _build_address_features(inputs: Inputs) -> DataFrame:
    return inputs.with_isp(features.build_address_features(inputs.plausible_tests()))
