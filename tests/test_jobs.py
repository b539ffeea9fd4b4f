"""Test that jobs store the same state regardless of batching, interruptions and reruns."""

from datetime import datetime
from pathlib import Path
from unittest import mock

import pytest
from pyspark import TaskContext

from tests.support import (
    ARCHIVE,
    CSV_LINE,
    LOG,
    MEMBER,
    make_csv_line,
    collect_dicts,
    make_df,
    collect_as_map,
    make_archive,
    make_geography,
    make_ranges,
    make_tests,
    numbered,
    stopped_after_writing,
    collect_tuples,
)
from throttlescope.operators import geo, joins
from throttlescope.plans import (
    conversion,
    dimensions,
    ingest,
    lookups,
    maintenance,
    publish,
    quarantine,
)
from throttlescope.plans.warehouse import (
    ARCHIVE_LEDGER,
    BATCH_LEDGER,
    HISTORY,
    IP_AS,
    IP_LOCATIONS,
    QUARANTINE,
    Geography,
)
from throttlescope.schemas import ARCHIVES, FEED_LINES, FILE_LINES, TIME_ZONES
from throttlescope.sources import feeds

LATE_ARCHIVE = ARCHIVE.replace("0001", "0002")
INPUT_ARCHIVES = [
    (
        ARCHIVE,
        make_archive([(MEMBER, LOG), (MEMBER, LOG), ("a.txt", ""), ("a.txt", "")]),
    ),
    ("corrupt.tgz", b"made-up damage"),
    (LATE_ARCHIVE, None),
]
EXPECTED_REJECTS = [
    ("archive", "corrupt.tgz", "corrupt_archive"),
    ("log", ARCHIVE, "empty"),
    ("log", ARCHIVE, "empty"),
]


def read_rejects(store) -> list[tuple]:
    return collect_tuples(store.read(QUARANTINE), "source_kind", "origin", "reason")


def test_archives_are_ingested_exactly_once_after_interruption(spark, store):
    archives_df = make_df(spark, ARCHIVES, INPUT_ARCHIVES)
    with stopped_after_writing(HISTORY.name):
        ingest.ingest_archives(store, archives_df, make_geography(spark))
    assert (
        collect_tuples(store.read(HISTORY))
        == collect_tuples(store.read(ARCHIVE_LEDGER))
        == read_rejects(store)
        == []
    )
    assert collect_tuples(store.read(IP_LOCATIONS)) == []

    ingest.ingest_archives(store, archives_df, make_geography(spark))
    assert collect_tuples(store.read(ARCHIVE_LEDGER), "archive_path") == [
        (ARCHIVE,),
        ("corrupt.tgz",),
    ]

    # The missing archive arrives late, after its IP has been remapped to another country.
    updated_df = make_df(
        spark,
        ARCHIVES,
        [*INPUT_ARCHIVES[:2], (LATE_ARCHIVE, make_archive([(MEMBER, LOG)]))],
    )
    ingest.ingest_archives(store, updated_df, make_geography(spark, "XB"))
    history_df = store.read(HISTORY)
    expected_lineage = [(ARCHIVE, 1), (ARCHIVE, 2), (LATE_ARCHIVE, 1)]
    assert collect_tuples(history_df, "archive_path", "member_no") == expected_lineage
    assert len(set(collect_tuples(history_df, "test_id"))) == 3
    local_time = datetime(2013, 5, 1, 14, 30, 45)
    assert set(collect_tuples(history_df, "country_code", "local_date_test")) == {
        ("XA", local_time)
    }
    assert set(collect_tuples(history_df, "month")) == {(201305,)}
    assert collect_tuples(store.read(IP_LOCATIONS), "ip", "country_code") == [
        ("192.0.2.10", "XA")
    ]
    assert read_rejects(store) == EXPECTED_REJECTS


def test_task_retry_does_not_drop_or_duplicate_rows(spark, store):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost, as made up by the test")

    lines_df = make_df(
        spark, FILE_LINES, numbered("1.csv", [CSV_LINE] * 300)
    ).repartition(3)
    flaky_df = lines_df.mapInArrow(fail_on_first_attempt, lines_df.schema)
    ingest.append_batches(store, flaky_df, make_geography(spark))
    line_numbers, ids = zip(*collect_tuples(store.read(HISTORY), "line_no", "test_id"))
    assert line_numbers == tuple(range(1, 301)) and len(set(ids)) == 300


def test_batches_are_appended_exactly_once_and_maintenance_preserves_data(spark, store):
    geography = make_geography(spark)
    first_batch = numbered("1.csv", [CSV_LINE, "torn", CSV_LINE])
    both_batches = first_batch + numbered("2.csv", [make_csv_line(ip='"10.0.0.1"')])
    for _ in range(2):
        ingest.import_history(store, make_tests(spark, [{}]), geography)
    ingest.append_batches(store, make_df(spark, FILE_LINES, first_batch), geography)
    with stopped_after_writing(BATCH_LEDGER.name):
        ingest.append_batches(
            store, make_df(spark, FILE_LINES, both_batches), geography
        )
    ingest.append_batches(store, make_df(spark, FILE_LINES, both_batches), geography)

    history = collect_tuples(store.read(HISTORY), "file_name", "line_no", "test_id")
    assert [row[:2] for row in history] == [
        (None, None),
        ("1.csv", 1),
        ("1.csv", 3),
        ("2.csv", 1),
    ]
    assert history[0][2] == 1 and len({row[2] for row in history}) == 4
    assert collect_tuples(store.read(QUARANTINE), "line_no", "text") == [(2, "torn")]

    locations = collect_tuples(store.read(IP_LOCATIONS))
    assert {HISTORY.name, IP_LOCATIONS.name} <= set(
        maintenance.compact(store, min_versions=3)
    )
    assert len(store.versions(HISTORY.name)) == 1
    assert (
        collect_tuples(store.read(HISTORY), "file_name", "line_no", "test_id")
        == history
    )
    assert collect_tuples(store.read(IP_LOCATIONS)) == locations

    maintenance.deduplicate_history(store)
    assert collect_tuples(store.read(HISTORY), "file_name") == [
        (None,),
        ("1.csv",),
        ("2.csv",),
    ]


@pytest.mark.parametrize("stored", [[2**63 - 1], [-(2**63), 5, 2**63 - 3], [-9]])
def test_new_ids_are_consecutive_and_do_not_collide_with_existing_ids(
    spark, store, stored
):
    geography = make_geography(spark)
    ingest.import_history(
        store, make_tests(spark, ({"test_id": n} for n in stored)), geography
    )
    for name in ("1.csv", "2.csv"):
        lines_df = make_df(
            spark, FILE_LINES, numbered(name, [CSV_LINE] * 5)
        ).repartition(3)
        ingest.append_batches(store, lines_df, geography)
    new_ids = sorted(
        {test_id for (test_id,) in collect_tuples(store.read(HISTORY), "test_id")}
        - set(stored)
    )
    assert new_ids == list(range(new_ids[0], new_ids[0] + 10))


def test_compaction_only_rewrites_partitions_with_multiple_small_files(spark, store):
    def list_data_files() -> list[tuple]:
        return collect_tuples(
            maintenance.read_history_with_file_metadata(store)
            .select("month", "data_file")
            .distinct()
        )

    geography = make_geography(spark)
    large_file_rows = [
        {"ip": str(n), "date_test": datetime(2013, 5, 2)} for n in range(9000)
    ]
    small_file_row = {"date_test": datetime(2012, 1, 1)}
    ingest.import_history(
        store, make_tests(spark, [*large_file_rows, small_file_row]), geography
    )
    imported_files = list_data_files()
    for name in ("1.csv", "2.csv"):
        lines_df = make_df(spark, FILE_LINES, numbered(name, [CSV_LINE]))
        ingest.append_batches(store, lines_df, geography)
    history = collect_tuples(store.read(HISTORY))
    with stopped_after_writing(HISTORY.name):
        maintenance.compact_history(store, small_bytes=20_000)
    assert len(list_data_files()) == 4

    assert maintenance.compact_history(store, small_bytes=20_000)
    assert len(list_data_files()) == 3 and set(imported_files) < set(list_data_files())
    assert collect_tuples(store.read(HISTORY)) == history
    assert not maintenance.compact_history(store, small_bytes=20_000)
    overlapping_batches = numbered("2.csv", [CSV_LINE]) + numbered("3.csv", [CSV_LINE])
    ingest.append_batches(
        store, make_df(spark, FILE_LINES, overlapping_batches), geography
    )
    assert store.read(HISTORY).count() == len(history) + 1


def test_stored_segments_are_broadcast_only_within_size_threshold(spark, store, capsys):
    lines = [f'"","",{300 * n},{300 * n + 280},"X{n}","Name"' for n in range(200)]
    feed_lines_df = make_df(spark, FEED_LINES, numbered("country_ranges", lines))
    dimensions.refresh_dimensions(store, feed_lines_df, [feeds.COUNTRY_RANGES])
    tests_df = make_tests(spark, ({"ip": f"0.0.{n}.{n}"} for n in range(256)))
    expected = collect_tuples(
        geo.locate_country(tests_df, store.read(feeds.COUNTRY_RANGES.table))
    )
    for threshold, expect_broadcast in (
        (joins.MAX_BROADCAST_BYTES, True),
        (1000, False),
    ):
        with mock.patch.object(joins, "MAX_BROADCAST_BYTES", threshold):
            geolocated_df = geo.locate_country(
                tests_df, Geography.stored_in(store).country_ranges
            )
        geolocated_df.explain("extended")
        plan = capsys.readouterr().out
        assert (
            "strategy=broadcast" in plan
        ) == expect_broadcast and "Window" not in plan
        assert collect_tuples(geolocated_df) == expected


def test_import_history_requires_empty_history(spark, store):
    with store.run() as run:
        run.write(
            HISTORY, make_df(spark, HISTORY.columns, [{"test_id": 1, "month": 201305}])
        )
    with pytest.raises(ValueError, match="empty history"):
        ingest.import_history(store, make_tests(spark, [{}]), make_geography(spark))


def test_geolocated_ips_are_preserved_and_unmatched_ips_are_retried(spark, store):
    def update_locations(last_octets, ranges):
        tests_df = make_tests(
            spark, ({"ip": f"0.0.0.{octet}"} for octet in last_octets)
        )
        geography = Geography(
            make_ranges(spark, ranges), make_df(spark, TIME_ZONES, [])
        )
        locations_df = lookups.update_locations(store, tests_df, geography)
        return collect_tuples(
            locations_df,
            "ip",
            "country_code",
            "country_name",
            "first_run",
            "located_run",
        )

    update_locations([1, 1, 2, 9], [(1, 1, "XA")])
    expected = [
        ("0.0.0.1", "XA", "xa", 1, 1),
        ("0.0.0.2", "XB", "xb", 1, 2),
        ("0.0.0.3", "XB", "xb", 2, 2),
        ("0.0.0.9", None, None, 1, None),
    ]
    with stopped_after_writing(IP_LOCATIONS.name):
        update_locations([4], [(0, 9, "XC")])
    ingest.import_ledger(
        store, make_df(spark, {"archive_path": "string"}, [("unrelated",)])
    )
    for _ in range(2):
        assert update_locations([1, 3], [(0, 5, "XB")]) == expected


def test_existing_ips_are_not_rewritten_when_geo_version_is_unchanged(spark, store):
    geography = make_geography(spark)
    for ips in (["192.0.2.1", "10.0.0.1"], ["192.0.2.1", "192.0.2.2"]):
        tests_df = make_tests(spark, ({"ip": ip} for ip in ips))
        lookups.update_locations(store, tests_df, geography)
    assert collect_tuples(store.read(IP_LOCATIONS, after_run=1), "ip", "first_run") == [
        ("192.0.2.2", 2)
    ]


def test_whois_merge_does_not_overwrite_existing_networks(spark, store):
    lookups.import_networks(
        store, make_df(spark, IP_AS.columns, [{"ip": "0.0.0.1"}]).drop("is_new")
    )
    first_batch = numbered("1.txt", ["7|0.0.0.1|||", "8|0.0.0.2|||"])
    second_batch = numbered("2.txt", ["5|0.0.0.2|||", "9|0.0.0.3|||"])
    for lines in (first_batch, second_batch, first_batch + second_batch):
        merged_df = lookups.merge_whois_replies(
            store, make_df(spark, FILE_LINES, lines)
        )
    assert collect_tuples(merged_df, "ip", "as_number", "is_new") == [
        ("0.0.0.1", None, False),
        ("0.0.0.2", 8, True),
        ("0.0.0.3", 9, True),
    ]


def test_quarantine_is_idempotent(spark, store):
    lines_df = make_df(
        spark, FILE_LINES, numbered("1.csv", ["", "", make_csv_line(sleeptime=".")])
    )
    conversion.stage_batches(store, lines_df)
    for _ in range(2):
        quarantine.quarantine_rejects(
            store, make_df(spark, ARCHIVES, INPUT_ARCHIVES), lines_df
        )
    bad_lines = [
        ("line", "1.csv", reason) for reason in ("bad_shape", "bad_shape", "bad_value")
    ]
    assert read_rejects(store) == sorted(EXPECTED_REJECTS + bad_lines)
    partition_dirs = {
        path.name for path in Path(store.root).glob("quarantine/*/reason=*")
    }
    assert partition_dirs == {
        f"reason={reason}" for *_, reason in EXPECTED_REJECTS + bad_lines
    }


def test_lines_are_stored_unchanged_and_partitioned_by_validity(spark, store):
    invalid_lines = ["", f" {CSV_LINE}", f"{CSV_LINE}\r", "é,\0"]
    lines_df = make_df(spark, FILE_LINES, numbered("1.csv", [CSV_LINE, *invalid_lines]))
    conversion.partition_lines_by_validity(store, lines_df)
    for is_valid, expected in (("true", [CSV_LINE]), ("false", invalid_lines)):
        partition_dir = (
            f"{store.current(conversion.VALIDATED_LINES.name)}/is_valid={is_valid}"
        )
        assert (
            list(
                collect_as_map(
                    spark.read.parquet(partition_dir), "line_no", "line"
                ).values()
            )
            == expected
        )


def test_converted_lines_can_be_traced_to_source_archive(spark, store, caplog):
    unsupported_log = LOG.replace("No shaper detected", "inconclusive")
    extra_archives = [
        (ARCHIVE.replace("abc01", f"s{n}"), make_archive([(MEMBER, LOG)] * n))
        for n in range(9)
    ]
    archive_rows = [
        *INPUT_ARCHIVES[:2],
        *extra_archives,
        (LATE_ARCHIVE, make_archive([(MEMBER, unsupported_log)])),
    ]
    manifest = collect_dicts(
        conversion.archives_to_csv(store, make_df(spark, ARCHIVES, archive_rows))
    )
    entries = {entry["archive_path"]: entry for entry in manifest}
    for n, (path, _) in enumerate(extra_archives[1:], start=1):
        shard_dir = Path(
            store.current(conversion.ARCHIVE_CSV), f"shard={entries[path]['shard']}"
        )
        (file,) = shard_dir.glob("part-*")
        lines = file.read_text().splitlines()[entries[path]["first_line"] - 1 :]
        assert (
            lines[: entries[path]["n_ok"]]
            == [make_csv_line(server=f'"node1-s{n}"')] * n
        )

    errors_df = spark.read.csv(store.current(conversion.ARCHIVE_ERRORS), header=True)
    assert collect_tuples(
        errors_df, "level", "reason", "archive_path", "member_path"
    ) == [
        ("ERROR", "corrupt_archive", "corrupt.tgz", None),
        ("ERROR", "empty", ARCHIVE, "a.txt"),
        ("ERROR", "empty", ARCHIVE, "a.txt"),
        ("WARNING", "unsupported_downstream", LATE_ARCHIVE, MEMBER),
    ]
    assert "unsupported verdict" in caplog.text


def test_refresh_atomically_replaces_only_changed_tables(spark, store):
    def refresh(asn_lines, isp_lines):
        rows = numbered("asn_map", asn_lines) + numbered("isp_names", isp_lines)
        return dimensions.refresh_dimensions(
            store, make_df(spark, FEED_LINES, rows), feeds.ISP_FEEDS
        )

    assert refresh(["1,7", "1,8"], ["1,One", "2,"]) == ["asn_map", "isp_names"]
    with stopped_after_writing("isp_names"):
        refresh(["2,7"], ["2,Two"])
    assert refresh(["1,8"], ["2,", "torn", "1,One"]) == ["asn_map"]
    assert collect_tuples(store.read(feeds.ASN_MAP.table)) == [(8, 1)]
    assert store.current("isp_names").endswith("/run=1")


def test_isp_exports_are_sorted_by_country_then_rate(spark, store):
    isps = [
        ("XA", 0.5, "c"),
        ("XA", None, 'a; "b"'),
        (None, 0.9, None),
        ("NA", 1 / 3, "d"),
    ]
    rows = [
        {"period": "last_3_months", "tier": "1", "isp_id": isp_id, "isp_name": name}
        | {"country_code": code, "up_or_down_shape_rate": rate}
        for isp_id, (code, rate, name) in enumerate(isps)
    ]
    with store.run() as run:
        publish.write_results(
            run, publish.BY_ISP, make_df(spark, publish.BY_ISP.table.columns, rows)
        )
    (file,) = Path(store.current(publish.BY_ISP.export)).glob(
        "period=last_3_months/tier=1/part-*"
    )
    header, *lines = file.read_text().splitlines()
    assert header.startswith("isp_name;country_code;max_data_quality;up_shape_rate;")
    assert [line.rsplit(";", 7)[0] for line in lines] == [
        "NULL;NULL;1;NULL;NULL;0.900",
        "d;NA;1;NULL;NULL;0.333",
        '"a; ""b""";XA;1;NULL;NULL;NULL',
        "c;XA;1;NULL;NULL;0.500",
    ]
