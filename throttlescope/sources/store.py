"""A store of Parquet tables and exports with atomic commits.

Each change is a numbered run that writes only to new folders, `<table>/run=<number>`, and commits
by publishing an index of the folders that make up each table. Readers use the latest index.
A job that fails partway therefore leaves the previous state intact, and data is never overwritten
or deleted. Only one job may write to a store at a time.
"""

import json
import threading
from collections import deque
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from throttlescope.operators.frames import conform_to_schema, create_empty_df
from throttlescope.schemas import Columns, to_ddl
from throttlescope.sources.folders import Folder

# A job cleans up its own index files, but retains the latest few since readers may be opening them.
_MAX_RETAINED_INDEXES = 3


@dataclass(frozen=True)
class Table:
    """A table definition. Runs append to `cumulative` tables and replace all others."""

    name: str
    columns: Columns
    cumulative: bool = False
    partition_by: tuple[str, ...] = ()

    @classmethod
    def like(cls, name: str, df: DataFrame) -> "Table":
        """Define a non-cumulative table with the DataFrame's schema."""
        return cls(name, dict(df.dtypes))


class Store:
    """Manages the tables and exports under a root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._runs = Folder(spark, f"{self.root}/_runs")
        self._lock = threading.RLock()
        self._newest = {"serial": 0, "last_run": 0, "folders": {}, "notes": {}}
        self._published = deque()

    @contextmanager
    def run(self) -> Iterator["Run"]:
        """Start a run and commit its writes if the block exits without an exception."""
        with self._lock:
            run_number = max([self._index()["last_run"], *self._numbers("started")]) + 1
            self._runs.mark(f"{run_number}.started")
        run = Run(self, run_number)
        yield run
        with self._lock:
            self._finish(run)

    def note(self, key: str, default: Any = None) -> Any:
        """Return the most recently committed metadata value for `key`, or `default` if unset."""
        return self._index()["notes"].get(key, default)

    def versions(self, name: str) -> list[str]:
        """Return the folders that make up a table or export, oldest first."""
        return [
            f"{self.root}/{folder}" for folder in self._index()["folders"].get(name, [])
        ]

    def current(self, name: str) -> str:
        """Return the latest folder of a table or export."""
        versions = self.versions(name)
        if not versions:
            raise FileNotFoundError(
                f"no finished run has written {name} in {self.root}"
            )
        return versions[-1]

    def read(self, table: Table, after_run: int = 0) -> DataFrame:
        """Read a snapshot of the table, optionally limited to data written after run `after_run`."""
        versions = self.versions(table.name)
        return self.read_versions(
            table, [v for v in versions if _parse_run_number(v) > after_run]
        )

    def read_versions(self, table: Table, folders: Sequence[str]) -> DataFrame:
        """Read the given folders from the table's `versions`, or partitions within them."""
        if not folders:
            return create_empty_df(self.spark, table.columns)
        reader = self.spark.read.schema(to_ddl(table.columns))
        if not table.partition_by:
            return reader.parquet(*folders)
        df = reader.option("basePath", f"{self.root}/{table.name}").parquet(*folders)
        return df.selectExpr(*table.columns)

    def _numbers(self, extension: str) -> list[int]:
        name_parts = (name.partition(".") for name in self._runs.names())
        return [int(number) for number, _, suffix in name_parts if suffix == extension]

    def _index(self) -> dict:
        with self._lock:
            serial = max(self._numbers("json"), default=0)
            if serial > self._newest["serial"]:
                self._newest = json.loads(self._runs.read(f"{serial}.json"))
            return self._newest

    def _finish(self, run: "Run") -> None:
        previous_index = self._index()
        folders = dict(previous_index["folders"])
        for name, retained_folders in run.kept_folders.items():
            base_folders = (
                folders.get(name, []) if retained_folders is None else retained_folders
            )
            relative_paths = [
                folder.removeprefix(f"{self.root}/") for folder in base_folders
            ]
            folders[name] = [*relative_paths, f"{name}/run={run.number}"]
        index = {
            "serial": previous_index["serial"] + 1,
            "last_run": max(previous_index["last_run"], run.number),
            "folders": folders,
            "notes": previous_index["notes"] | run.notes,
        }
        self._runs.publish(
            name := f"{index['serial']}.json", json.dumps(index, indent=1)
        )
        self._newest = index
        self._published.append(name)
        self._runs.remove(f"{run.number}.started")
        if len(self._published) > _MAX_RETAINED_INDEXES:
            self._runs.remove(self._published.popleft())


@dataclass(frozen=True)
class Run:
    """A transaction on a store. It may write each table or export at most once.

    `notes` holds small JSON metadata values, such as job progress, committed with the tables.
    """

    store: Store
    number: int
    notes: dict[str, Any] = field(default_factory=dict)
    # Existing folders to retain for each table or export written; None retains all of them.
    kept_folders: dict[str, Sequence[str] | None] = field(default_factory=dict)

    def folder(self, name: str, keeping: Sequence[str] | None = ()) -> str:
        """Register and return this run's output folder for `name`, retaining those in `keeping`."""
        self.kept_folders[name] = keeping
        return f"{self.store.root}/{name}/run={self.number}"

    def write(self, table: Table, df: DataFrame) -> DataFrame:
        """Write `df`, matching columns by name, and return it as read back from the new files."""
        return self.store.read_versions(table, [self.save(table, df)])

    def save(self, table: Table, df: DataFrame) -> str:
        """Like `write`, but return the output folder without reading it back."""
        folder = self.folder(table.name, None if table.cumulative else ())
        writer = conform_to_schema(df, table.columns).write.option(
            "maxRecordsPerFile", 0
        )
        writer.parquet(folder, partitionBy=table.partition_by or None)
        return folder

    def replace(self, table: Table, df: DataFrame, keeping: Sequence[str] = ()) -> str:
        """Replace a cumulative table's contents with `df`, retaining the folders in `keeping`."""
        self.save(table, df)
        return self.folder(table.name, keeping)


def _parse_run_number(folder: str) -> int:
    return int(folder.rpartition("/run=")[2].partition("/")[0])
