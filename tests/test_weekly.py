"""End-to-end tests of the weekly job, with failures at each commit and edge-case input files."""

import gzip
from collections import Counter
from datetime import datetime
from pathlib import Path
from unittest import mock

import pytest

from tests.support import (
    ARCHIVE,
    CSV_LINE,
    LOG,
    MEMBER,
    PARSED_TEST,
    collect_dicts,
    make_df,
    make_archive,
    make_geography,
    make_tests,
    numbered,
    settings,
    collect_tuples,
)
from throttlescope import schemas
from throttlescope.plans import ingest, publish, weekly
from throttlescope.plans.reconciliation import reconcile_archives
from throttlescope.plans.warehouse import HISTORY, QUARANTINE, Geography, write_edition
from throttlescope.sources import archives, batches, feeds
from throttlescope.sources.store import Run, Store

VALID_ARCHIVE = make_archive([(MEMBER, LOG)])


def fail_at_commit(commit_number: int, after_commit: bool):
    """Fail the job immediately before or after the given commit."""
    original_finish, commits = Store._finish, []

    def commit_or_fail(store, run):
        commits.append(run)
        if (
            len(commits) < commit_number
            or len(commits) == commit_number
            and after_commit
        ):
            original_finish(store, run)
        if len(commits) >= commit_number:
            raise InterruptedError("stopped by the test")

    return mock.patch.object(Store, "_finish", commit_or_fail)


def test_retry_after_failure_at_any_commit_ingests_exactly_once(spark, store):
    with store.run() as run:
        write_edition(run, feeds.COUNTRY_RANGES, make_geography(spark).country_ranges)
        write_edition(run, feeds.ASN_MAP, make_df(spark, schemas.ASN_MAP, [(7, 1)]))
        write_edition(
            run, feeds.ISP_NAMES, make_df(spark, schemas.ISP_NAMES, [(1, "One")])
        )
    whois_df = make_df(
        spark, schemas.FILE_LINES, numbered("1.txt", ["7|192.0.2.10|XA|2001-01-01|"])
    )
    archive_rows = [("corrupt.tgz", b"made-up damage")]
    published_versions = []
    for week, failure_point in enumerate(
        [(1, True), (2, True), (3, False), (3, True)], start=1
    ):
        archive_rows.append((ARCHIVE.replace("0001", f"000{week}"), VALID_ARCHIVE))
        inputs = (
            make_df(spark, schemas.ARCHIVES, archive_rows),
            whois_df,
            datetime(2013, 6, week),
        )
        with fail_at_commit(*failure_point), pytest.raises(InterruptedError):
            weekly.run_weekly(Store(spark, store.root), *inputs)
        results_df = weekly.run_weekly(Store(spark, store.root), *inputs)
        counts = collect_tuples(
            results_df, "result_kind", "country_code", "number_ip", "number_tests"
        )
        assert Counter(counts) == {
            ("country", "XA", 1, week): 9,
            ("isp", "XA", 1, week): 9,
        }
        *previous_versions, latest_version = store.versions(publish.CLEAN_CSV)
        assert previous_versions == published_versions
        assert collect_tuples(batches.read_clean_lines(spark, latest_version)) == [
            (CSV_LINE,)
        ]
        published_versions.append(latest_version)
    assert (
        collect_dicts(batches.read_clean_csv(spark, *published_versions))
        == [PARSED_TEST] * 4
    )
    assert len(set(collect_tuples(store.read(HISTORY), "test_id"))) == 4
    assert collect_tuples(store.read(QUARANTINE), "origin") == [("corrupt.tgz",)]


def test_every_file_in_folder_is_ingested_or_quarantined(spark, store, tmp_path):
    mixed_archive = make_archive([(MEMBER, LOG), ("a.txt", "")])
    files = {
        ARCHIVE: VALID_ARCHIVE,
        f"_hidden/{ARCHIVE}": VALID_ARCHIVE,
        f"a:[1] %20/{ARCHIVE}": mixed_archive,
    }
    files |= {
        "X.TGZ": mixed_archive,
        "empty.tgz": b"",
        "also empty": b"",
        ".notes": b"a",
        "old.tgz": b"?",
    }
    for path, content in files.items():
        (tmp_path / "landing" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "landing" / path).write_bytes(content)
    landing_dir = str(tmp_path / "landing")
    ledger_rows = [("old.tgz",), ("gone.tgz",)] * 2
    ingest.import_ledger(store, make_df(spark, schemas.ARCHIVE_LEDGER, ledger_rows))

    def reconcile() -> list[tuple]:
        return collect_tuples(
            reconcile_archives(store, archives.read_archive_folder(spark, landing_dir))
        )

    assert Counter(row[1] for row in reconcile()) == {
        "pending": 7,
        "finished_before": 1,
        "unlisted": 1,
    }
    ingest.ingest_folder(
        store, landing_dir, make_geography(spark), delivery_bytes=3 * len(mixed_archive)
    )
    assert len(store.versions(HISTORY.name)) == 2
    paths_before = set(Path(store.root).rglob("*"))
    assert reconcile() == [
        (".notes", "corrupt_archive", True, 0, 0, None),
        (ARCHIVE, "ingested", True, 1, 0, None),
        ("X.TGZ", "ingested", True, 0, 2, None),
        (f"_hidden/{ARCHIVE}", "ingested", True, 1, 0, ARCHIVE),
        (f"a:[1] %20/{ARCHIVE}", "ingested", True, 1, 1, "X.TGZ"),
        ("also empty", "corrupt_archive", True, 0, 0, None),
        ("empty.tgz", "corrupt_archive", True, 0, 0, None),
        ("gone.tgz", "unlisted", True, 0, 0, None),
        ("old.tgz", "finished_before", True, 0, 0, None),
    ]
    assert set(Path(store.root).rglob("*")) == paths_before


def test_import_with_many_addresses_shuffles_only_by_month(
    spark, store, tmp_path, capsys
):
    def materialize(name, df):
        df.write.parquet(str(tmp_path / name))
        return spark.read.parquet(str(tmp_path / name))

    def explain_and_save(run, table, df):
        if table is HISTORY:
            df.explain()
        return original_save(run, table, df)

    source = make_geography(spark)
    original_save = Run.save
    geography = Geography(
        materialize("ranges", source.country_ranges),
        materialize("zones", source.time_zones),
    )
    tests_df = materialize(
        "tests", make_tests(spark, [{}, {}, {"ip": "198.51.100.1"}, {"ip": "x"}])
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        with mock.patch.object(Run, "save", explain_and_save):
            ingest.import_history(store, tests_df, geography)
    plan = capsys.readouterr().out
    assert "hashpartitioning(month" in plan and "hashpartitioning(ip" not in plan
    countries = Counter(collect_tuples(store.read(HISTORY), "ip", "country_code"))
    assert countries == {
        ("192.0.2.1", "XA"): 2,
        ("198.51.100.1", None): 1,
        ("x", None): 1,
    }


def test_each_clean_csv_part_is_compressed_and_has_header(spark, store):
    for path in (ARCHIVE, f"again/{ARCHIVE}"):
        archives_df = make_df(
            spark, schemas.ARCHIVES, [{"archive_path": path, "content": VALID_ARCHIVE}]
        )
        ingest.ingest_archives(store, archives_df, make_geography(spark))
        with store.run() as run:
            publish.update_open_csv(run)
    files = [
        f
        for folder in store.versions(publish.CLEAN_CSV)
        for f in Path(folder).glob("part-*")
    ]
    contents = [gzip.decompress(file.read_bytes()).decode() for file in files]
    assert contents == [f"{batches.HEADER}\n{CSV_LINE}\n"] * 2
