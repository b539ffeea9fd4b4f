"""Queries for each step of parsing unpacked probe logs."""

from pyspark.sql import DataFrame, SparkSession

from throttlescope.operators import logs
from throttlescope.operators.frames import project, repartition_if_small
from throttlescope.queries.inputs import Inputs


def triage_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each log as usable, empty, aborted or incomplete."""
    classified = logs.classify_logs(Inputs(spark, data_dir)["probe_logs"])
    return project(classified, "archive_path", "member_path", "status")


def extract_shaper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the verdict, burst sizes and rates per direction from each usable log."""
    return logs.extract_shaper(
        repartition_if_small(Inputs(spark, data_dir)["probe_logs"])
    )


def extract_capacity_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the link capacities, timer resolution and client version from each usable log."""
    return logs.extract_capacity_header(
        repartition_if_small(Inputs(spark, data_dir)["probe_logs"])
    )


def extract_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the client IP, test time and server from the log and archive file names."""
    return logs.extract_identity(Inputs(spark, data_dir)["probe_logs"])


def parse_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a status to every log and parse the valid ones into typed test records."""
    return logs.parse_logs(
        repartition_if_small(Inputs(spark, data_dir)["probe_logs"])
    ).drop("log_text")
