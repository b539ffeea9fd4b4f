"""Read probe log archives from a table of `archive_path` and `content`, or from a folder.

Files that Spark's built-in reader would skip or reject are referenced by an extra `uri` column
instead of inline content, and are opened by the task that unpacks them.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from throttlescope.functions.syntax import is_in
from throttlescope.operators.frames import (
    aggregate,
    with_columns,
    project,
    repartition_if_small,
    add_missing_columns,
)
from throttlescope.operators.joins import (
    dimension_join,
    can_broadcast,
    lookup_join,
    anti_join_existing,
)
from throttlescope.operators.logs import DEFAULT_TOOL, parse_logs
from throttlescope.runtime import staged
from throttlescope.sources import tarballs
from throttlescope.sources.folders import Folder

# Pickle the unpacking code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(tarballs)

# Larger files are streamed rather than loaded as a single binary value.
MAX_HELD_BYTES = 128 * 2**20

_UNPACKED_SCHEMA = "archive_path string, state string, member_no int, member_path string, log_text string"
_DIGEST_EXPR = "sha2(content, 256)"

# Matches paths that Spark does not treat as hidden files or glob patterns.
_PLAIN_PATH = re.compile(r"(?:[^\W_][\w .+-]*+/)*[^\W_][\w .+-]*(?<!_)")


class ArchiveFile(NamedTuple):
    """An archive file's path relative to its folder, full URI and size in bytes."""

    archive_path: str
    uri: str
    size: int


def pending_archives(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the listing rows whose `archive_path` is not in the ledger of processed archives."""
    return anti_join_existing(listing, ledger, ["archive_path"])


@contextmanager
def pending_contents(archives: DataFrame, ledger: DataFrame) -> Iterator[DataFrame]:
    """Like `pending_archives`, but select the pending paths before reading any content.

    Data files with no pending archives are pruned, and fully pending files are read without a
    join. Only partially pending files are semi-joined against their pending paths.
    """
    file_expr = "_metadata.file_path" if _is_multi_file_scan(archives) else "''"
    if file_expr == "''" and can_broadcast(ledger):
        yield lookup_join(
            archives, ledger.select("archive_path"), "archive_path", "left_anti"
        )
        return
    listing = project(archives, "archive_path", file=file_expr)
    with staged(pending_archives(listing, ledger)) as paths:
        combined = with_columns(listing, pending=False).union(
            with_columns(paths, pending=True)
        )
        counts = aggregate(
            combined, ["file"], n="count_if(pending)", total="count_if(NOT pending)"
        )
        file_counts = counts.filter("n > 0").collect()
        fully_pending = [row.file for row in file_counts if row.n == row.total]
        partially_pending = [row.file for row in file_counts if row.n < row.total]
        with staged(
            paths.filter(is_in("file", partially_pending)).select("archive_path")
        ) as join_keys:
            filtered = archives.filter(is_in(file_expr, partially_pending))
            filtered = dimension_join(filtered, join_keys, "archive_path", "left_semi")
            yield archives.filter(is_in(file_expr, fully_pending)).union(filtered)


def unpack_archives(archives: DataFrame) -> DataFrame:
    """Unpack archives into one row per log, plus one status row per archive.

    The status row's `state` is done, missing or corrupt_archive. Logs are the regular `.txt` files
    at any depth, numbered in archive order and stripped of NUL bytes. A corrupt archive yields no
    logs, including any that precede the corruption.
    """
    return repartition_if_small(_with_uri(archives)).mapInArrow(
        tarballs.unpack_batches, _UNPACKED_SCHEMA
    )


def read_archives(archives: DataFrame) -> DataFrame:
    """Return one row per log. Corrupt archives are logged on the executors and skipped."""
    return unpack_archives(archives).filter("state IS NULL").drop("state")


def parse_archives(archives: DataFrame, tool: str = DEFAULT_TOOL) -> DataFrame:
    """Unpack archives and parse each log, keeping `log_text` only for rejected logs."""
    parsed = parse_logs(unpack_archives(archives), tool)
    return parsed.withColumn("log_text", expr("if(status = 'ok', NULL, log_text)"))


def compute_archive_digests(archives: DataFrame) -> DataFrame:
    """Compute the SHA-256 `digest` of each archive's content, or null if the content is missing."""
    inline_digests = project(
        _with_uri(archives).filter("uri IS NULL"), "archive_path", digest=_DIGEST_EXPR
    )
    if "uri" not in archives.columns:
        return inline_digests
    streamed = archives.filter("uri IS NOT NULL")
    return inline_digests.union(
        streamed.mapInArrow(tarballs.digest_batches, inline_digests.schema)
    )


def read_archive_folder(
    spark: SparkSession, folder: str, ledger: DataFrame | None = None
) -> DataFrame:
    """Load the files from `list_archive_folder` into a DataFrame ready for unpacking."""
    return open_archive_files(spark, list_archive_folder(spark, folder, ledger))


def list_archive_folder(
    spark: SparkSession, folder: str, ledger: DataFrame | None = None
) -> list[ArchiveFile]:
    """Recursively list a folder's files without opening them, excluding those in the ledger.

    Every file is treated as an archive regardless of name or size, so non-archive files are later
    reported as corrupt.
    """
    root = Folder(spark, folder)
    prefix_len = len(root.uri().rstrip("/")) + 1
    files = [ArchiveFile(uri[prefix_len:], uri, size) for uri, size in root.files()]
    if ledger is not None:
        pending = pending_archives(_create_listing_df(spark, files), ledger).toArrow()
        files = [ArchiveFile(**row) for row in pending.to_pylist()]
    return sorted(files)


def open_archive_files(spark: SparkSession, files: Sequence[ArchiveFile]) -> DataFrame:
    """Load files from a single folder as rows of `archive_path` and either `content` or `uri`."""
    inline_files, other_files = [], []
    for file in files:
        can_inline = 0 < file.size <= MAX_HELD_BYTES and _PLAIN_PATH.fullmatch(
            file.archive_path
        )
        (inline_files if can_inline else other_files).append(file)
    num_partitions = (
        min(len(other_files), sum(file.size for file in other_files) // MAX_HELD_BYTES)
        + 1
    )
    archives = project(
        _create_listing_df(spark, other_files).repartition(num_partitions),
        "archive_path",
        content="if(size = 0, X'', NULL)",
        uri="if(size = 0, NULL, uri)",
    )
    if not inline_files:
        return archives
    inline_df = spark.read.format("binaryFile").load(
        [file.uri for file in inline_files]
    )
    relative_path = f"substr(path, {len(inline_files[0].uri) - len(inline_files[0].archive_path) + 1})"
    return _with_uri(project(inline_df, "content", archive_path=relative_path)).union(
        archives
    )


def _create_listing_df(spark: SparkSession, files: Sequence[ArchiveFile]) -> DataFrame:
    schema = pa.schema(
        {"archive_path": pa.string(), "uri": pa.string(), "size": pa.int64()}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([file._asdict() for file in files], schema)
    )


def _with_uri(archives: DataFrame) -> DataFrame:
    return add_missing_columns(archives, {"uri": "string"}).select(
        "archive_path", "content", "uri"
    )


def _is_multi_file_scan(archives: DataFrame) -> bool:
    """Return whether the DataFrame directly scans multiple files, which allows file pruning."""
    try:
        archives.metadataColumn("_metadata")
    except AnalysisException:
        return False
    return len(archives.inputFiles()) > 1
