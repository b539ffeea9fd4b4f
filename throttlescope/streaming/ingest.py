"""Ingest archives as they arrive. The ledger makes batch replays idempotent."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from throttlescope.operators.logs import DEFAULT_TOOL
from throttlescope.plans.ingest import ingest_archives, ingest_folder
from throttlescope.plans.warehouse import Geography
from throttlescope.sources.store import Store
from throttlescope.sources.tables import UNLIMITED_FILE_AGE_OPTIONS
from throttlescope.streaming.triggers import start_stream

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def ingest_archive_stream(
    store: Store,
    archives_df: DataFrame,
    geography: Geography | None = None,
    every: str | None = None,
    tool: str = DEFAULT_TOOL,
) -> StreamingQuery:
    """Ingest a stream of archives into the test history.

    If `geography` is omitted, each micro-batch uses the store's current lookup tables.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        ingest_archives(store, batch_df, geography or Geography.stored_in(store), tool)

    return start_stream(archives_df, store, "ingest_archives", process_batch, every)


def watch_archive_folder(
    store: Store, folder: str, every: str | None = None, tool: str = DEFAULT_TOOL
) -> StreamingQuery:
    """Run `ingest_folder` immediately, and again whenever new files arrive.

    Spark's file stream source ignores empty and hidden files, so it is used only as a trigger.
    Those files are ingested along with the next file that Spark detects.
    """

    def ingest_new_files(*_args: object) -> None:
        ingest_folder(store, folder, Geography.stored_in(store), tool)

    ingest_new_files()
    reader = store.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    files_df = reader.options(
        recursiveFileLookup="true", **UNLIMITED_FILE_AGE_OPTIONS
    ).load(folder)
    return start_stream(
        files_df.select("path"), store, "watch_archives", ingest_new_files, every
    )
