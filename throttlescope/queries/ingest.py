"""Queries that ingest archives and CSV batches into the history table."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from throttlescope.operators.frames import project, repartition_if_small
from throttlescope.plans import (
    adoption,
    conversion,
    ingest,
    publish,
    quarantine,
    weekly,
)
from throttlescope.plans.warehouse import HISTORY
from throttlescope.queries.inputs import Inputs, create_temp_store, resolve_as_of
from throttlescope.schemas import TEST_FIELDS
from throttlescope.sources import archives, batches

WEEK = timedelta(days=7)


def weekly_run(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Add pending archives and registry responses to the existing data, and rebuild all results."""
    inputs = Inputs(spark, data_dir)
    store = create_temp_store(spark)
    adoption.import_tables(store, inputs)
    run_inputs = inputs["probe_archives"], inputs["whois_lines"]
    return weekly.run_weekly(store, *run_inputs, resolve_as_of(as_of))


def second_weekly_run(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the results of two runs a week apart, first on partial input, then on full input."""
    inputs = Inputs(spark, data_dir)
    store = create_temp_store(spark)
    as_of = resolve_as_of(as_of)
    adoption.import_tables(store, inputs)
    archives_df = inputs["probe_archives"]
    whois_lines = inputs["whois_lines"]
    first_run_inputs = _filter_archives_before(
        archives_df, as_of - WEEK
    ), _take_first_half(whois_lines)
    first_results = weekly.run_weekly(store, *first_run_inputs, as_of - WEEK)
    second_results = weekly.run_weekly(store, archives_df, whois_lines, as_of)
    return project(first_results, "1 AS run", "*").union(
        project(second_results, "2 AS run", "*")
    )


def update_open_csv(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the open dataset's lines after two weekly updates, with the run that added each."""
    inputs = Inputs(spark, data_dir)
    store = create_temp_store(spark)
    geography = inputs.stored_geography(store)
    archives_df = inputs["probe_archives"]
    ingest.import_history(store, inputs["probe_tests"], geography)
    ingest.import_ledger(store, inputs["archive_ledger"])
    earlier_archives = _filter_archives_before(archives_df, resolve_as_of(as_of) - WEEK)
    run_index_by_path = {}
    for run_index, archive_batch in enumerate([None, earlier_archives, archives_df]):
        if archive_batch is not None:
            ingest.ingest_archives(store, archive_batch, geography)
        with store.run() as run:
            publish.update_open_csv(run)
        run_index_by_path.setdefault(store.current(publish.CLEAN_CSV), run_index)
    line_dfs = (
        project(batches.read_clean_lines(spark, path), run=run_index, line="value")
        for path, run_index in run_index_by_path.items()
    )
    return reduce(DataFrame.union, line_dfs)


def ingest_pending_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest archives not yet in the ledger, adding a quality grade and location to each test."""
    inputs = Inputs(spark, data_dir)
    store = create_temp_store(spark)
    ingest.import_ledger(store, inputs["archive_ledger"])
    ingest.ingest_archives(store, inputs["probe_archives"], inputs.geography())
    derived_columns = ("data_quality", "country_code", "local_date_test")
    return project(
        store.read(HISTORY),
        "archive_path",
        "member_path",
        *TEST_FIELDS,
        *derived_columns,
    )


def append_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append tests from the CSV batches with new IDs and return the updated history."""
    inputs = Inputs(spark, data_dir)
    store = create_temp_store(spark)
    geography = inputs.geography()
    ingest.import_history(store, inputs["probe_tests"], geography)
    ingest.append_batches(store, repartition_if_small(inputs["batch_lines"]), geography)
    derived_columns = ("data_quality", "local_date_test")
    return project(
        store.read(HISTORY),
        "test_id",
        "file_name",
        "line_no",
        *TEST_FIELDS,
        *derived_columns,
    )


def pending_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archives that have not been fully processed, with their sizes."""
    inputs = Inputs(spark, data_dir)
    size_expr = "bigint(octet_length(content))"
    listing = project(inputs["probe_archives"], "archive_path", size_bytes=size_expr)
    return archives.pending_archives(listing, inputs["archive_ledger"])


def read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per log in each valid archive."""
    return archives.read_archives(Inputs(spark, data_dir)["probe_archives"])


def archives_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all archives to CSV and error lists, and count each archive's logs by outcome."""
    archives_df = Inputs(spark, data_dir)["probe_archives"]
    summary = conversion.archives_to_csv(create_temp_store(spark), archives_df)
    return project(summary, "archive_path", "state", *conversion.LOG_COUNTS)


def validate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split CSV lines into valid and rejected rows, and report the reason for each rejection."""
    lines = repartition_if_small(Inputs(spark, data_dir)["batch_lines"])
    return conversion.partition_lines_by_validity(create_temp_store(spark), lines).drop(
        "line"
    )


def read_test_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the usable lines of all CSV batches into a typed staging table."""
    lines = repartition_if_small(Inputs(spark, data_dir)["batch_lines"])
    return conversion.stage_batches(create_temp_store(spark), lines)


def write_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every rejected archive, log and CSV line with its source and rejection reason."""
    inputs = Inputs(spark, data_dir)
    store = create_temp_store(spark)
    rejected_df = quarantine.quarantine_rejects(
        store, inputs["probe_archives"], inputs["batch_lines"]
    )
    return project(
        rejected_df, "source_kind", "origin", "member_path", "line_no", "reason"
    )


def _filter_archives_before(archives_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Keep archives whose path date is before the `cutoff` date and in the same year."""
    return archives_df.filter(
        f"archive_path >= '{cutoff:%Y}' AND archive_path < '{cutoff:%Y/%m/%d}'"
    )


def _take_first_half(replies: DataFrame) -> DataFrame:
    file_names = replies.select("file_name").distinct()
    middle_row = file_names.orderBy("file_name").offset(file_names.count() // 2).first()
    return replies.filter(
        col("file_name") < (middle_row.file_name if middle_row else "")
    )
