"""Read input tables, each stored as a Parquet file or folder named `<table>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from throttlescope import schemas

INPUT_TABLES = {
    "probe_tests": schemas.TESTS,
    "probe_archives": schemas.ARCHIVES,
    "archive_ledger": schemas.ARCHIVE_LEDGER,
    "probe_logs": schemas.LOGS,
    "batch_lines": schemas.FILE_LINES,
    "whois_lines": schemas.FILE_LINES,
    "feed_lines": schemas.FEED_LINES,
    "ip_as": schemas.IP_AS,
    "asn_map": schemas.ASN_MAP,
    "isp_names": schemas.ISP_NAMES,
    "country_ranges": schemas.COUNTRY_RANGES,
    "time_zones": schemas.TIME_ZONES,
}

# Approximate input size limit per micro-batch. Remaining files are deferred to the next batch.
STREAM_BATCH_BYTES = 32 * 2**30

# By default, file streams ignore files a week older than the newest, which can skip copied files.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


@dataclass(frozen=True)
class Tables:
    """Reads the input tables with their declared schemas: `tables["probe_tests"]`."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        reader = self.spark.read.schema(schemas.to_ddl(INPUT_TABLES[name]))
        return reader.parquet(f"{self.folder}/{name}.parquet")

    def stream(self, name: str, batch_bytes: int = STREAM_BATCH_BYTES) -> DataFrame:
        """Read the table's files as a streaming DataFrame."""
        reader = self.spark.readStream.schema(schemas.to_ddl(INPUT_TABLES[name]))
        reader = reader.options(
            maxBytesPerTrigger=batch_bytes, **UNLIMITED_FILE_AGE_OPTIONS
        )
        # The file stream source rejects a literal path to a single file, but accepts a matching glob.
        return reader.parquet(f"{self.folder}/{name}.{{parquet}}")
