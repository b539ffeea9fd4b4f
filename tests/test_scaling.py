"""Test query plan properties that affect scalability on a large cluster."""

import re
from datetime import datetime
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    make_df,
    collect_as_map,
    settings,
    collect_tuples,
    without_broadcasts,
)
from throttlescope.operators import joins
from throttlescope.operators.frames import aggregate, with_columns, repartition_if_small
from throttlescope.operators.quality import filter_period
from throttlescope.plans.warehouse import HISTORY
from throttlescope.queries.catalog import get_queries
from throttlescope.sources.archives import pending_contents

AQE_DISABLED = {"spark.sql.adaptive.enabled": "false"}

SINGLE_PASS_QUERIES = [
    "shaping_by_country",
    "shaping_by_region",
    "shaping_by_isp",
    "isp_remap_impact",
    "repeat_tester_country_rates",
    "shaping_change_by_isp",
    "server_bias_audit",
    "dataset_summary",
    "capacity_ecdf",
    "kernel_density",
    "confusion_matrix",
    "fisher_exact_test",
    "rank_sum_test",
    "ks_two_sample_test",
]


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain_query(name: str, mode: str = "formatted") -> str:
        with settings(spark, AQE_DISABLED):
            get_queries()[name](spark, str(data_root / "sf0.001")).explain(mode)
        return capsys.readouterr().out

    return explain_query


@pytest.fixture
def skewed(spark):
    """Return skewed tests: a third share one hot IP, and a tenth of the rest have a null IP."""
    ip_expr = (
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 10 != 1 THEN string(id % 5000) END"
    )
    return spark.range(60_000).selectExpr("id AS test_id", f"{ip_expr} AS ip")


@pytest.fixture
def lookup(spark):
    return spark.range(4000).selectExpr(
        "if(id = 0, 'hot', string(id)) AS ip", "id AS found"
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
@pytest.mark.parametrize("name", SINGLE_PASS_QUERIES)
def test_history_is_scanned_once_without_cross_joins_or_python_udfs(
    spark, plan_of, name, broadcast_limit
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        plan = plan_of(name)
    assert len(re.findall(r"Location: .*probe_tests", plan)) == 1
    assert not re.search("Cartesian|NestedLoop|Python|Arrow|Pandas", plan)


@pytest.mark.parametrize("name", ["shaping_by_isp", "repeat_tester_country_rates"])
def test_rates_aggregate_before_join_without_skew_sampling(spark, plan_of, name):
    with without_broadcasts(spark), mock.patch.object(
        joins, "salts_by_share"
    ) as salts_mock:
        plan = plan_of(name, "simple")
    plan_above_scan = plan[: plan.index("struct<ip:string,date_test")]
    assert plan_above_scan.rindex("partial_count") > plan_above_scan.rindex("Exchange")
    assert not salts_mock.called


@pytest.mark.parametrize("name", ["build_report", "build_recent_report"])
def test_reports_scan_history_once(spark, data_root, name):
    original_init = DataFrameWriter.__init__
    scanned_files = []

    def record_scans(writer, df):
        scanned_files.extend(file for file in df.inputFiles() if "probe_tests" in file)
        original_init(writer, df)

    with without_broadcasts(spark), mock.patch.object(
        DataFrameWriter, "__init__", record_scans
    ):
        get_queries()[name](spark, str(data_root / "sf0.001"))
    assert len(scanned_files) == 1


@pytest.mark.parametrize("name", ["parse_logs", "grade_quality"])
def test_row_wise_queries_avoid_shuffles_and_python_udfs(plan_of, name):
    assert not re.search("Exchange|Python|Arrow|Pandas", plan_of(name))


@pytest.mark.parametrize(
    "name", ["deciles", "capacity_ecdf", "rank_sum_test", "kernel_density"]
)
def test_ranking_avoids_single_partition_shuffle(plan_of, name):
    assert "SinglePartition" not in plan_of(name)


@pytest.mark.parametrize(
    "name", ["parse_logs", "new_ips", "read_city_locations", "report_frame"]
)
def test_codegen_methods_stay_below_jit_size_limit(plan_of, name):
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(name, "codegen"))
    assert max(map(int, method_sizes)) < 8000


@pytest.mark.parametrize(
    "name", ["measure_summary", "boxplot_stats", "capacity_by_country"]
)
def test_multi_pass_queries_do_not_rescan_history(plan_of, name):
    assert not re.search(
        "probe_tests|Cartesian|NestedLoop|Python|Arrow|Pandas", plan_of(name)
    )


def test_period_filter_prunes_history_month_partitions(spark, store, capsys):
    with store.run() as run:
        history = run.write(
            HISTORY, make_df(spark, HISTORY.columns, [{"month": 201001}])
        )
    filter_period(history, "last_3_months", datetime(2015, 7, 20, 12)).explain(
        "formatted"
    )
    assert re.search(
        r"PartitionFilters: .*month#\d+ >= 201504", capsys.readouterr().out
    )


def test_scans_prune_unused_columns(plan_of):
    assert "ReadSchema: struct<ip:string>" in plan_of("locate_country")
    assert "log_text" not in plan_of("extract_identity")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, lookup, how):
    with without_broadcasts(spark):
        salted = joins.lookup_join(skewed, lookup, "ip", how)
        assert collect_tuples(salted) == collect_tuples(
            skewed.join(lookup, "ip", how), *salted.columns
        )


def test_salting_spreads_hot_key_across_partitions(spark, skewed, lookup):
    shuffle_conf = AQE_DISABLED | {"spark.sql.shuffle.partitions": "16"}
    with without_broadcasts(spark), settings(spark, shuffle_conf):
        joined = joins.lookup_join(skewed, lookup, "ip", "left")
        counts_df = aggregate(
            with_columns(joined, task="spark_partition_id()"), ["task"], n="count(*)"
        )
        partition_sizes = collect_as_map(counts_df, "task", "n")
    assert max(partition_sizes.values()) < 2 * 60_000 / 16


def test_only_hot_keys_are_salted(spark, skewed):
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        salted = skewed.select("ip", joins.salts_by_share(skewed, "ip").alias("salts"))
    assert set(collect_tuples(salted.where("salts > 1").distinct())) == {
        ("hot", 64),
        (None, 128),
    }


def test_large_table_is_prefiltered_to_keys_of_small_batch(spark):
    with joins.narrowed(spark.range(2 * 10**6), spark.range(-2, 2), "id") as filtered:
        assert collect_tuples(filtered) == [(0,), (1,)]


def test_small_batch_anti_join_does_not_shuffle_existing_table(spark, capsys):
    unmatched = joins.anti_join_existing(
        spark.range(-2, 3), spark.range(2 * 10**6), ["id"]
    )
    unmatched.explain()
    assert "LeftSemi, BuildRight" in capsys.readouterr().out
    assert collect_tuples(unmatched) == [(-2,), (-1,)]


def test_archives_are_not_shuffled_when_ledger_exceeds_broadcast_threshold(
    spark, capsys
):
    ledger = spark.range(2, 1000).selectExpr("string(id) AS archive_path")
    archives = spark.range(500).selectExpr(
        "string(id) AS archive_path", "binary('x') AS content"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        with pending_contents(archives, ledger) as pending:
            pending.explain()
            assert collect_tuples(pending) == [("0", b"x"), ("1", b"x")]
    assert "hashpartitioning" not in capsys.readouterr().out


def test_only_lookups_of_known_small_size_are_broadcast(spark):
    assert joins.can_broadcast(spark.range(1000).join(spark.range(10**5), "id"))
    assert not joins.can_broadcast(spark.range(10**9))
    assert not joins.can_broadcast(
        spark.range(10**6).selectExpr("repeat('x', 300) AS wide")
    )
    with without_broadcasts(spark):
        assert not joins.can_broadcast(spark.range(1), joins.DIMENSION_BROADCAST_BYTES)
    assert not joins.can_broadcast(spark.createDataFrame([(1,)], "id int"))


def test_large_inputs_are_not_repartitioned(spark):
    large_df = spark.range(10**10)
    assert repartition_if_small(large_df) is large_df
