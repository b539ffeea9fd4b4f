"""Memory-bound stages scale their partition count with the input to keep task size bounded."""

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrame

from tests.support import without_broadcasts
from throttlescope import schemas
from throttlescope.operators import audits, comparison, grid, rates
from throttlescope.operators.frames import conform_to_schema, with_columns, project
from throttlescope.operators.quality import grade_quality

AS_OF = datetime(2015, 7, 20)


@pytest.fixture
def rows_of(spark):
    """Build synthetic DataFrames of any size. They are only planned, never materialized."""

    def make_synthetic_df(columns: schemas.Columns, num_rows: int) -> DataFrame:
        df = project(spark.range(num_rows), **dict.fromkeys(columns, "string(id)"))
        return conform_to_schema(df, columns)

    return make_synthetic_df


@pytest.fixture
def assert_tasks_grow(rows_of, capsys):
    """Assert that 10x the input rows gives 10x the partitions in the shuffle on a column."""

    def get_partition_count(df: DataFrame, column: str) -> int:
        df.explain("formatted")
        shuffles = re.findall(
            r"hashpartitioning\((.*), (\d+)\)", capsys.readouterr().out
        )
        return max(int(count) for key, count in shuffles if f"{column}#" in key)

    def check(transform, column: str) -> None:
        small, large = (
            get_partition_count(transform(rows_of(schemas.TESTS, n * 2**30)), column)
            for n in (1, 10)
        )
        assert large == 10 * small

    return check


def test_network_rate_partitions_scale_with_input(rows_of, assert_tasks_grow):
    def compute_network_totals(tests_df):
        ip_as_df = rows_of(schemas.IP_AS, 10)
        return grid.network_totals(
            grid.compute_partial_sums_by_network(
                grade_quality(tests_df), ip_as_df, AS_OF
            )
        )

    assert_tasks_grow(compute_network_totals, "ip")


def test_daily_network_join_partitions_scale_with_input(
    spark, rows_of, assert_tasks_grow
):
    ip_as_df = rows_of(schemas.IP_AS, 10)
    with without_broadcasts(spark):
        assert_tasks_grow(
            lambda tests_df: rates.sum_tests_by_network(tests_df, ip_as_df), "ip"
        )


def test_country_rate_partitions_scale_with_input(assert_tasks_grow):
    def compute_country_rates(tests_df):
        sums_df = grid.compute_partial_sums(grade_quality(tests_df), AS_OF)
        return grid.build_country_grid(
            with_columns(sums_df, country_code="left(ip, 2)", country_name="''")
        )

    assert_tasks_grow(compute_country_rates, "ip")


def test_deduplication_partitions_scale_with_input(assert_tasks_grow):
    assert_tasks_grow(audits.drop_duplicate_tests, "date_test")


def test_capacity_count_partitions_scale_with_input(assert_tasks_grow):
    assert_tasks_grow(comparison.sample_ranks, "value")


def test_capacity_band_sort_partitions_scale_with_input(assert_tasks_grow):
    assert_tasks_grow(comparison.sample_ranks, "band")
