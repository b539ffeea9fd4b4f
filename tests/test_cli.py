"""End-to-end CLI tests using files on disk, from store initialization to reports."""

import re
from pathlib import Path

import pytest

from tests.support import (
    ARCHIVE,
    CSV_LINE,
    LOG,
    MEMBER,
    assert_same_rows,
    collect_dicts,
    make_archive,
    collect_tuples,
)
from throttlescope.cli import main
from throttlescope.plans import conversion, publish, reports, weekly
from throttlescope.plans.warehouse import HISTORY, IP_AS, IP_LOCATIONS
from throttlescope.queries.catalog import get_queries
from throttlescope.sources import batches, feeds
from throttlescope.sources.store import Store

REPORT_TABLES = {
    reports.REPORT: [
        "dataset_summary",
        "calendar_grid",
        "hourly_shaping_rate",
        "shaping_crosstab",
        "pearson_residuals",
        "error_rate_summary",
        "error_rate_histogram",
        "confusion_matrix",
        "measure_summary",
        "capacity_by_shaping",
        "capacity_by_country",
        "capacity_histogram",
    ],
    reports.EXTENDED_REPORT: [
        "tests_per_week",
        "measure_summary",
        "deciles",
        "boxplot_stats",
        "error_rate_summary",
        "confusion_matrix",
    ],
}


@pytest.fixture(scope="module")
def files(sample, tmp_path_factory) -> Path:
    """Write the sample archives, WHOIS responses, batches and feeds in their delivery layout."""
    root = tmp_path_factory.mktemp("delivered")
    content_expr = "encode(string_agg(line || chr(10), '' ORDER BY line_no))"
    for file in sample.sql(
        f"""SELECT 'archives/' || archive_path AS path, content FROM probe_archives
        UNION ALL SELECT 'feeds/' || feed || '.csv', {content_expr} FROM feed_lines GROUP BY feed
        UNION ALL SELECT 'replies/' || file_name, {content_expr} FROM whois_lines GROUP BY file_name
        UNION ALL SELECT 'batches/' || replace(file_name, '/', '-'), {content_expr} FROM batch_lines
                  WHERE NOT contains(line, chr(10)) GROUP BY file_name"""
    ):
        if file["content"] is not None:
            path = root / file["path"]
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(file["content"])
    return root


def run(*args) -> None:
    main([str(arg) for arg in args])


def assert_rounded_ranking_matches(ranking_df, expected_rows: list[dict]) -> None:
    actual = {
        (row["country_code"], row.get("isp_id")): row
        for row in collect_dicts(ranking_df)
    }
    assert len(actual) == len(expected_rows)
    for expected in expected_rows:
        for name, value in actual[
            expected["country_code"], expected.get("isp_id")
        ].items():
            if isinstance(value, float):
                assert value == pytest.approx(round(value, 1))
                assert value == pytest.approx(expected[name], abs=0.0500001)
            elif name not in ("position", "likely_shaping"):
                assert value == expected[name]


def test_landed_archives_are_converted_ingested_and_deduplicated(
    store, tmp_path, capsys
):
    landing_dir = tmp_path / "landing"
    whois_dir = tmp_path / "replies"
    (landing_dir / ARCHIVE).parent.mkdir(parents=True)
    (landing_dir / ARCHIVE).write_bytes(make_archive([(MEMBER, LOG)] * 2))
    whois_dir.mkdir()

    run("convert", store.root, landing_dir)
    (csv_file,) = Path(store.current(conversion.ARCHIVE_CSV)).glob("*/part-*")
    assert csv_file.read_text().splitlines() == [CSV_LINE] * 2

    run("watch", store.root, landing_dir)
    assert collect_tuples(store.read(HISTORY), "archive_path", "member_no") == [
        (ARCHIVE, 1),
        (ARCHIVE, 2),
    ]

    run("reconcile", store.root, landing_dir)
    assert "|ingested|true     |2 " in capsys.readouterr().out

    run("deduplicate", store.root)
    run("compact", store.root)
    assert "compacted: nothing" in capsys.readouterr().out
    run("weekly", store.root, landing_dir, "--replies", whois_dir)
    assert set(
        collect_tuples(weekly.read_all_results(store), "period", "number_tests")
    ) == {("all_data", 1)}


def test_init_warns_about_missing_feeds_and_never_overwrites(
    spark, tmp_path, caplog, capsys
):
    store = Store(spark, str(tmp_path / "store"))
    feeds_dir = tmp_path / "feeds"
    feeds_dir.mkdir()
    (feeds_dir / "isp_names.csv").write_text("1,One\n")
    run("init", store.root, feeds_dir)
    assert (
        "asn_map is missing" in caplog.text
        and "isp_names is missing" not in caplog.text
    )

    (feeds_dir / "isp_names.csv").write_text("1,Renamed\n")
    (feeds_dir / "asn_map.csv").write_text("1,7\n")
    run("init", store.root, feeds_dir)
    assert collect_tuples(store.read(feeds.ISP_NAMES.table)) == [(1, "One")]
    assert collect_tuples(store.read(feeds.ASN_MAP.table)) == [(7, 1)]

    run("refresh", store.root, feeds_dir)
    assert "replaced: isp_names\n" in capsys.readouterr().out
    assert collect_tuples(store.read(feeds.ISP_NAMES.table)) == [(1, "Renamed")]


def test_named_query_writes_its_result(spark, sample, tmp_path):
    run("query", "pending_archives", sample.folder, "--output", tmp_path / "out")
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert_same_rows(collect_dicts(output_df), sample.plain("pending_archives"))


def test_named_query_respects_as_of_option(spark, sample, tmp_path):
    options = "--as-of", "9999-12-31", "--output", tmp_path / "out"
    run("query", "publish_country_results", sample.folder, *options)
    recent_df = spark.read.parquet(str(tmp_path / "out")).filter("period != 'all_data'")
    assert recent_df.filter("year(begin_date) < 9999").isEmpty()


def test_every_named_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert re.findall(r"^\| `(\w+)` \|", query_docs, re.MULTILINE) == list(
        get_queries()
    )
