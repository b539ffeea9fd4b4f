"""Streaming jobs that each run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from throttlescope.plans.warehouse import HISTORY
from throttlescope.queries.inputs import Inputs, create_temp_store
from throttlescope.streaming import monitors
from throttlescope.streaming.ingest import ingest_archive_stream


def stream_ingest_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all archives into an empty store, and return the graded, geolocated tests."""
    inputs = Inputs(spark, data_dir)
    store = create_temp_store(spark)
    archives = inputs.stream("probe_archives")
    ingest_archive_stream(store, archives, inputs.geography()).awaitTermination()
    return store.read(HISTORY).drop(
        "test_id", "file_name", "line_no", "ingest_run", "month"
    )


def stream_country_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the share of shaped connections per country over a stream of tests."""
    inputs = Inputs(spark, data_dir)
    store = create_temp_store(spark)
    tests = inputs.stream("probe_tests")
    monitors.track_country_rates(
        store, tests, inputs["country_ranges"]
    ).awaitTermination()
    return store.read(monitors.LIVE_COUNTRY_RATES)


def stream_daily_shaping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily shaping rates and counts by quality grade over a stream of CSV lines."""
    inputs = Inputs(spark, data_dir)
    store = create_temp_store(spark)
    monitors.track_daily_shaping(store, inputs.stream("batch_lines")).awaitTermination()
    return monitors.read_daily_shaping(store)


def stream_frequent_testers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track verdict counts per frequent tester over a stream of tests."""
    inputs = Inputs(spark, data_dir)
    store = create_temp_store(spark)
    tests = inputs.stream("probe_tests")
    monitors.track_frequent_testers(
        store, tests, inputs.address_isps()
    ).awaitTermination()
    return monitors.frequent_testers(store)
