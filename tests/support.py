"""Helpers for building test data and comparing results."""

import io
import math
import tarfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from operator import itemgetter
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from throttlescope import schemas
from throttlescope.plans.warehouse import Geography
from throttlescope.queries import catalog
from throttlescope.sources.store import Run
from throttlescope.sources.tables import INPUT_TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(4,2)": pa.decimal128(4, 2),
    "decimal(7,4)": pa.decimal128(7, 4),
    "decimal(10,2)": pa.decimal128(10, 2),
}

# The file names, log and CSV line below are synthetic and all describe the same measurement.
ARCHIVE = "2013/05/01/20130501T000000Z-node1-abc01-probe-0001.tgz"
MEMBER = "2013/05/01/192.0.2.10_20130501T12:30:45.123Z.txt"
LOG = """Client version: 3
sleep time resolution: 1.05 ms.
session opened
upstream capacity: 1000.00 Kbps.
downstream capacity: 8000.00 Kbps.
Upstream: Burst size: 500-600 KB; Shaping rate: 600 Kbps.
Downstream: No shaper detected.
Median received rate: 7600 Kbps.
"""
CSV_LINE = (
    '"192.0.2.10","2013-05-01 12:30:45","node1-abc01",3,1.05,"TRUE",500,600,600,'
    '"FALSE",NULL,NULL,NULL,NULL,7600,1000.00,8000.00'
)
PARSED_TEST = {
    **dict.fromkeys(schemas.TEST_FIELDS),
    "ip": "192.0.2.10",
    "date_test": datetime(2013, 5, 1, 12, 30, 45),
    "server": "node1-abc01",
    "client_version": 3,
    "sleeptime": Decimal("1.05"),
    "upshaper": True,
    "minupburstsize": 500,
    "maxupburstsize": 600,
    "upshapingrate": 600,
    "downshaper": False,
    "downmedianrate": 7600,
    "upcapacity": Decimal("1000.00"),
    "downcapacity": Decimal("8000.00"),
}


def make_arrow_table(
    schema: schemas.Columns, records: Iterable[Mapping | Sequence]
) -> pa.Table:
    """Build a typed Arrow table from dicts or tuples. Columns missing from a dict are null."""
    rows = [
        r if isinstance(r, Mapping) else dict(zip(schema, r, strict=True))
        for r in records
    ]
    arrays = {}
    for name, dtype in schema.items():
        values = [row.get(name) for row in rows]
        if dtype.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        arrays[name] = pa.array(values, _ARROW_TYPES[dtype])
    return pa.table(arrays)


def make_df(
    spark: SparkSession, schema: schemas.Columns, records: Iterable
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, records), schemas.to_ddl(schema)
    )


def fill_test_defaults(records: Iterable[Mapping], first_id: int = 1) -> list[dict]:
    """Fill in a sequential test ID and a default IP address and timestamp where missing."""
    defaults = {"ip": "192.0.2.1", "date_test": datetime(2013, 5, 1)}
    return [
        {"test_id": n, **defaults, **record}
        for n, record in enumerate(records, start=first_id)
    ]


def make_tests(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, schemas.TESTS, fill_test_defaults(records))


def numbered(name: str, lines: Iterable[str], start: int = 1) -> list[tuple]:
    """Return a (file name, line number, line) row for each line of a file."""
    return [
        (name, line_number, line) for line_number, line in enumerate(lines, start=start)
    ]


def make_csv_line(**overrides: str) -> str:
    """Return `CSV_LINE` with the raw text of the given fields overridden."""
    return ",".join(
        (dict(zip(schemas.TEST_FIELDS, CSV_LINE.split(","))) | overrides).values()
    )


def make_ranges(spark: SparkSession, ranges: Iterable[tuple]) -> DataFrame:
    """Build country IP ranges from (begin, end, code) tuples, using the lowercase code as the name."""
    rows = [
        (None, None, begin, end, code, code and code.lower())
        for begin, end, code in ranges
    ]
    return make_df(spark, schemas.COUNTRY_RANGES, rows)


def make_geography(spark: SparkSession, country_code: str = "XA") -> Geography:
    """Build lookups for XA (Paris time) and XB (Tokyo time), mapping 192.0.2.0/24 to `country_code`."""
    zones = [
        {"zone_id": 1, "country_code": "XA", "timezone": "Europe/Paris"},
        {"zone_id": 2, "country_code": "XB", "timezone": "Asia/Tokyo"},
    ]
    ranges_df = make_ranges(spark, [(3221225984, 3221226239, country_code)])
    return Geography(ranges_df, make_df(spark, schemas.TIME_ZONES, zones))


def make_archive(
    members: Iterable[tuple[str, str | bytes | None]], mode: str = "w:gz"
) -> bytes:
    """Build a tar archive from (name, content) pairs. `None` content creates a directory."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode=mode) as archive:
        for name, content in members:
            data = content.encode() if isinstance(content, str) else content or b""
            header = tarfile.TarInfo(name)
            header.size = len(data)
            header.type = tarfile.DIRTYPE if content is None else tarfile.REGTYPE
            archive.addfile(header, io.BytesIO(data))
    return buffer.getvalue()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = (tuple(row.values()) for row in collect_dicts(df.select(*columns or "*")))
    return sorted(rows, key=_nulls_first)


def collect_as_map(df: DataFrame, key: str, value: str) -> dict:
    return dict(collect_tuples(df, key, value))


def _nulls_first(values: Iterable) -> list:
    return [(value is not None, 0 if value is None else value) for value in values]


def assert_same_rows(
    actual: Iterable[Mapping], expected: Iterable[Mapping], rel=1e-9
) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats within a tolerance."""
    actual, expected = list(actual), list(expected)
    assert len(actual) == len(expected)
    if not expected:
        return
    assert actual[0].keys() == expected[0].keys()
    float_cols = [
        name
        for name in expected[0]
        if any(isinstance(r[name], float) for r in expected)
    ]
    exact_cols = [name for name in expected[0] if name not in float_cols]

    def sort_rows(rows: list[Mapping]) -> list[tuple]:
        keys = (_nulls_first(row[name] for name in exact_cols) for row in rows)
        return sorted(zip(keys, rows, strict=True), key=itemgetter(0))

    def is_close(a, b) -> bool:
        return (
            a == b
            or None not in (a, b)
            and math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
        )

    for (key, row), (expected_key, expected_row) in zip(
        sort_rows(actual), sort_rows(expected), strict=True
    ):
        rows_match = key == expected_key and all(
            is_close(row[name], expected_row[name]) for name in float_cols
        )
        assert rows_match, f"\n     got {row}\nexpected {expected_row}"


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable automatic broadcast joins."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@contextmanager
def stopped_after_writing(table_name: str) -> Iterator[None]:
    """Inject a failure right after the table's files are written and assert that the block raises."""
    original_save = Run.save

    def save_then_fail(run, table, df):
        result = original_save(run, table, df)
        if table.name == table_name:
            raise RuntimeError("stopped by the test")
        return result

    with mock.patch.object(Run, "save", save_then_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


class QueryResults:
    """Cached results of the named queries and their reference SQL for one data directory."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark, self.folder = spark, folder
        self._results: dict[str, Future] = {}
        self._expected: dict[str, list[dict]] = {}

    def prepare(self, names: Iterable[str]) -> None:
        """Run queries and their reference SQL concurrently. Errors are raised on result access."""
        queries = catalog.get_queries()

        def run_query(name: str) -> pa.Table:
            return queries[name](self.spark, str(self.folder)).toArrow()

        with ThreadPoolExecutor(8) as pool:
            for name in names:
                if name not in self._results:
                    self._results[name] = pool.submit(run_query, name)
                    if catalog.has_reference_sql(name):
                        pool.submit(self.plain, name)

    def table(self, name: str) -> pa.Table:
        self.prepare([name])
        return self._results[name].result()

    def __getitem__(self, name: str) -> list[dict]:
        return self.table(name).to_pylist()

    def sql(self, statement: str, **table_overrides: Iterable[Mapping]) -> list[dict]:
        """Run SQL in DuckDB, optionally overriding input tables with the given rows."""
        with duckdb.connect(config={"threads": 2}) as conn:
            for name, schema in INPUT_TABLES.items():
                if name in table_overrides:
                    conn.register(name, make_arrow_table(schema, table_overrides[name]))
                elif name in statement:
                    conn.sql(
                        f"CREATE VIEW {name} AS FROM '{self.folder / name}.parquet'"
                    )
            result = conn.sql(statement)
            columns = result.columns
            return [dict(zip(columns, row, strict=True)) for row in result.fetchall()]

    def plain(self, name: str, **table_overrides: Iterable[Mapping]) -> list[dict]:
        """Return the rows of a query's reference SQL, cached unless tables are overridden."""
        if table_overrides:
            return self.sql(catalog.load_reference_sql(name), **table_overrides)
        if name not in self._expected:
            self._expected[name] = self.sql(catalog.load_reference_sql(name))
        return self._expected[name]
