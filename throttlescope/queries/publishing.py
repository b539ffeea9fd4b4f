"""Jobs that publish results, open datasets and reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from throttlescope.operators import grid
from throttlescope.operators.frames import project, repartition_if_small
from throttlescope.operators.quality import filter_period, grade_quality
from throttlescope.plans import publish, reports
from throttlescope.queries.inputs import Inputs, create_temp_store, resolve_as_of
from throttlescope.sources import batches
from throttlescope.sources.store import Store


def publish_country_results(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Store and export the rates per country for every period and quality tier."""
    inputs = Inputs(spark, data_dir)
    sums = grid.compute_partial_sums(inputs.graded_tests(), resolve_as_of(as_of))
    country_grid = grid.build_country_grid(inputs.with_country(sums))
    with create_temp_store(spark).run() as run:
        return publish.write_results(run, publish.BY_COUNTRY, country_grid)


def publish_isp_results(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Store and export the rates per ISP and country for every period and quality tier."""
    return _publish_isp_grid(
        Inputs(spark, data_dir), create_temp_store(spark), resolve_as_of(as_of)
    )


def read_published(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Publish the ISP results and read back the exported files, which use three decimal places."""
    store = create_temp_store(spark)
    _publish_isp_grid(Inputs(spark, data_dir), store, resolve_as_of(as_of))
    return publish.read_result_files(store, publish.BY_ISP)


def export_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full history as 17-field CSV, and return each test's CSV line."""
    tests = Inputs(spark, data_dir)["probe_tests"]
    with create_temp_store(spark).run() as run:
        publish.export_clean_csv(run, tests)
    return project(tests, "test_id", line=batches.csv_line_expr())


def export_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export tests with a known ISP in the 25-column schema, and return the exported rows."""
    inputs = Inputs(spark, data_dir)
    enriched = inputs.enriched(
        grade_quality(repartition_if_small(inputs["probe_tests"]))
    )
    with create_temp_store(spark).run() as run:
        return publish.export_enriched(run, enriched)


def build_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exports and all report tables, and return the summary metrics."""
    return _build_period_report(Inputs(spark, data_dir), "all_data", resolve_as_of())


def build_recent_report(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Build the report using only tests from the last six months."""
    return _build_period_report(
        Inputs(spark, data_dir), "last_6_months", resolve_as_of(as_of)
    )


def build_extended_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the statistical report tables, and return the hypothesis test results."""
    return reports.build_extended_report(
        create_temp_store(spark), Inputs(spark, data_dir).report_tests()
    )


def _publish_isp_grid(inputs: Inputs, store: Store, as_of: datetime) -> DataFrame:
    sums = grid.compute_partial_sums_by_network(
        inputs.graded_tests(), inputs["ip_as"], as_of
    )
    with store.run() as run:
        return publish.write_results(
            run, publish.BY_ISP, grid.build_isp_grid(sums, *inputs.isp_tables())
        )


def _build_period_report(inputs: Inputs, period: str, as_of: datetime) -> DataFrame:
    tests = grade_quality(
        repartition_if_small(filter_period(inputs["probe_tests"], period, as_of))
    )
    enriched = inputs.enriched(tests, how="left")
    return reports.build_report(
        create_temp_store(inputs.spark), enriched, inputs.with_country, period
    )
