"""Store maintenance jobs. Each query first populates a temporary store to run against."""

from pyspark.sql import DataFrame, SparkSession

from throttlescope.functions.syntax import is_in, text
from throttlescope.operators.frames import project
from throttlescope.plans import ingest, maintenance, reconciliation
from throttlescope.plans.warehouse import HISTORY
from throttlescope.queries.inputs import Inputs, create_temp_store
from throttlescope.schemas import TEST_FIELDS
from throttlescope.sources import feeds

INGEST_RUNS = 5


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact small files after five appends, and return the history with file metadata."""
    inputs = Inputs(spark, data_dir)
    store = create_temp_store(spark)
    geography = inputs.stored_geography(store)
    lines = inputs["batch_lines"]
    ingest.import_history(store, inputs["probe_tests"], geography)
    for delivery in _split_into_deliveries(lines, INGEST_RUNS):
        ingest.append_batches(store, delivery, geography)
    maintenance.compact_history(store)
    extra_columns = ("data_quality", "local_date_test", "data_file", "file_bytes")
    history = maintenance.read_history_with_file_metadata(store)
    return project(
        history, "test_id", "file_name", "line_no", *TEST_FIELDS, *extra_columns
    )


def relocate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each test's country and local time before and after a backfill with new lookups."""
    inputs = Inputs(spark, data_dir)
    store = create_temp_store(spark)
    ingest.import_history(store, inputs["probe_tests"], inputs.geography())
    geo_columns = ("country_code", "local_date_test")
    before = project(
        store.read(HISTORY), "test_id", **{f"old_{name}": name for name in geo_columns}
    )
    new_geo_tables = inputs.edition(feeds.COUNTRY_RANGES), inputs.edition(
        feeds.TIME_ZONES
    )
    maintenance.relocate_history(store, *new_geo_tables)
    return project(
        store.read(HISTORY).join(before, "test_id"),
        "test_id",
        "ip",
        "date_test",
        *(column for name in geo_columns for column in (f"old_{name}", name)),
        changed=" OR ".join(
            f"old_{name} IS DISTINCT FROM {name}" for name in geo_columns
        ),
    )


def reconcile_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what was ingested from each listed or processed archive, and flag duplicates."""
    inputs = Inputs(spark, data_dir)
    store = create_temp_store(spark)
    ingest.import_ledger(store, inputs["archive_ledger"])
    ingest.ingest_archives(store, inputs["probe_archives"], inputs.geography())
    return reconciliation.reconcile_archives(store, inputs["probe_archives"])


def _split_into_deliveries(lines: DataFrame, num_buckets: int) -> list[DataFrame]:
    """Split lines into `num_buckets` DataFrames by file name hash, keeping each batch intact.

    The first `num_buckets` files are assigned one per bucket so that no bucket is empty.
    """
    seed_files = [
        row[0]
        for row in lines.select("file_name")
        .distinct()
        .sort("file_name")
        .take(num_buckets)
    ]
    bucket_expr = (
        f"NOT {is_in('file_name', seed_files)} AND pmod(hash(file_name), {num_buckets})"
    )
    conditions = (
        f"file_name = {text(name)} OR {bucket_expr} = {i}"
        for i, name in enumerate(seed_files)
    )
    return list(map(lines.where, conditions))
