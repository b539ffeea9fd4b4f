"""Publish result tables and open datasets. Use `store.current(name)` to get an export's path."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from throttlescope.functions.parsing import cast_unless
from throttlescope.operators.frames import with_columns, project, has_same_rows
from throttlescope.plans import warehouse
from throttlescope.schemas import ENRICHED, GRID_CELL, RATES, RESULT_MEASURES, Columns
from throttlescope.sources import batches, exports
from throttlescope.sources.store import Run, Store, Table

CLEAN_CSV = "exports/tests"
ENRICHED_CSV = "exports/enriched_tests"


@dataclass(frozen=True)
class ResultSpec:
    """A result table and the name, schema and sort order of its export."""

    table: Table
    export: str
    file_columns: Columns
    order: tuple[str, ...]


_TIER_AND_MEASURES = {"max_data_quality": "int", **RESULT_MEASURES}

BY_COUNTRY = ResultSpec(
    warehouse.COUNTRY_RESULTS,
    "exports/by_country",
    {"country_code": "string", "country_name": "string", **_TIER_AND_MEASURES},
    order=("country_code",),
)
BY_ISP = ResultSpec(
    warehouse.ISP_RESULTS,
    "exports/by_isp",
    {
        "isp_name": "string",
        "country_code": "string",
        **_TIER_AND_MEASURES,
        "isp_id": "bigint",
    },
    order=("country_code", "up_or_down_shape_rate", "isp_id"),
)


def write_results(run: Run, spec: ResultSpec, grid: DataFrame) -> DataFrame:
    """Overwrite a result table and its files for each period and tier. Returns the stored table.

    The files are read back before commit, and the run fails unless all non-rate columns match.
    """
    stored = run.write(spec.table, grid)
    published = export_results(run, spec, stored)
    if not has_same_rows(stored.drop(*RATES), published.drop(*RATES)):
        raise RuntimeError(
            f"the files of {spec.export} do not read back as they were written"
        )
    return stored


def export_results(
    run: Run,
    spec: ResultSpec,
    grid: DataFrame,
    cells: Sequence[tuple[str, str]] = exports.ALL_CELLS,
) -> DataFrame:
    """Write one file per period and tier in `cells`, and return the rows read back from them."""
    folder = run.folder(spec.export)
    with_quality = with_columns(
        grid, max_data_quality=cast_unless("tier", "NULL", "int")
    )
    rows = project(with_quality, *GRID_CELL, *spec.file_columns)
    exports.write_result_files(rows, spec.order, folder, cells)
    return _read_files(run.store, spec, folder)


def read_result_files(store: Store, spec: ResultSpec) -> DataFrame:
    """Read a result table from its published files, where rates have three decimal places."""
    return _read_files(store, spec, store.current(spec.export))


def _read_files(store: Store, spec: ResultSpec, folder: str) -> DataFrame:
    rows = exports.read_export(store.spark, {**spec.file_columns, **GRID_CELL}, folder)
    return project(rows, *spec.table.columns)


def export_clean_csv(run: Run, tests: DataFrame) -> None:
    """Overwrite the gzipped, 17-column open dataset of all tests."""
    batches.write_clean_csv(tests, run.folder(CLEAN_CSV), compression="gzip")


def update_open_csv(run: Run) -> None:
    """Incrementally append new tests to the open dataset, leaving existing files unchanged.

    The dataset consists of the folders in `store.versions(CLEAN_CSV)`.
    """
    high_watermark = run.store.note(CLEAN_CSV, 0)
    run.notes[CLEAN_CSV] = run.number
    tests = warehouse.read_history_since(run.store, high_watermark)
    if not high_watermark:
        export_clean_csv(run, tests)
    elif not tests.isEmpty():
        batches.write_clean_csv(
            tests, run.folder(CLEAN_CSV, keeping=None), compression="gzip"
        )


def invalidate_clean_csv(run: Run) -> None:
    """Reset the high watermark to force a full export on the next update, after deleting tests."""
    run.notes[CLEAN_CSV] = 0


def export_enriched(
    run: Run, enriched: DataFrame, name: str = ENRICHED_CSV
) -> DataFrame:
    """Overwrite the gzipped, 25-column open dataset. Returns the rows read back from its files."""
    folder = run.folder(name)
    exports.write_export(enriched, ENRICHED, folder, compression="gzip")
    return exports.read_export(run.store.spark, ENRICHED, folder)
