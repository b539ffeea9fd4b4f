"""Tests for CSV batches, WHOIS responses, lookup files and exports. Malformed lines are synthetic."""

from datetime import date, datetime
from decimal import Decimal

from tests.support import (
    CSV_LINE,
    PARSED_TEST,
    assert_same_rows,
    make_csv_line,
    collect_dicts,
    make_df,
    collect_as_map,
    make_tests,
    numbered,
    settings,
    collect_tuples,
)
from throttlescope.schemas import FEED_LINES, FILE_LINES, GRID_CELL
from throttlescope.sources import batches, exports, feeds, whois
from throttlescope.sources.lines import read_lines
from throttlescope.sources.tables import Tables


def make_lines_df(spark, lines):
    return make_df(spark, FILE_LINES, numbered("a", lines))


def load(spark, feed, *lines) -> list[tuple]:
    return collect_tuples(
        feeds.load_feed(make_df(spark, FEED_LINES, numbered(feed.name, lines)), feed)
    )


def test_validation_reports_first_invalid_field(spark):
    reasons = {
        CSV_LINE: None,
        make_csv_line(
            date_test='"2013-19-39 99:99:99"', ip='"999.0.0.1"', sleeptime="."
        ): None,
        "": "field_count",
        CSV_LINE + ",": "field_count",
        make_csv_line(server='"a,b"'): "field_count",
        batches.HEADER: "field_1",
        make_csv_line(server="NULL"): "field_3",
        make_csv_line(client_version="３", upcapacity="1"): "field_4",
        make_csv_line(upshaper="TRUE"): "field_6",
        make_csv_line(downshaper='"false"'): "field_10",
        make_csv_line(upmedianrate=""): "field_14",
        make_csv_line(upcapacity="1."): "field_16",
        CSV_LINE + "\r": "field_17",
    }
    assert (
        collect_as_map(
            batches.validate_lines(make_lines_df(spark, reasons)), "line", "reason"
        )
        == reasons
    )


def test_parsing_rejects_well_formed_values_that_fail_to_cast(spark):
    statuses = {
        make_csv_line(upmedianrate="0002147483647", sleeptime="99.994"): "ok",
        make_csv_line(upmedianrate="2147483648"): "bad_value",
        make_csv_line(sleeptime="99.995"): "bad_value",
        make_csv_line(sleeptime="."): "bad_value",
        make_csv_line(upcapacity="9" * 5000 + ".0"): "bad_value",
        make_csv_line(date_test='"2013-02-29 00:00:00"'): "bad_value",
        make_csv_line(date_test='"2013-02-28 24:00:00"'): "bad_value",
        CSV_LINE[:40]: "bad_shape",
    }
    assert (
        collect_as_map(
            batches.parse_lines(make_lines_df(spark, statuses)), "line", "status"
        )
        == statuses
    )


def test_csv_line_round_trips(spark):
    parsed_df = batches.parse_valid_tests(make_lines_df(spark, [CSV_LINE]))
    assert collect_dicts(parsed_df) == [{"file_name": "a", "line_no": 1, **PARSED_TEST}]
    assert collect_tuples(
        parsed_df.selectExpr(f"{batches.csv_line_expr()} AS line")
    ) == [(CSV_LINE,)]


def test_clean_csv_has_one_header_per_file_and_round_trips(spark, data_root, tmp_path):
    servers = (' a,"b" ', "", "NULL", None, "a\n", '\n\n"b"\n,c')
    edge_cases_df = make_tests(
        spark, [{"server": server, "sleeptime": -0.5} for server in servers]
    )
    tests_df = (
        Tables(spark, str(data_root / "sf0.001"))["probe_tests"]
        .union(edge_cases_df)
        .repartition(3)
    )
    batches.write_clean_csv(tests_df, str(tmp_path / "csv"))
    files = [file.read_text().splitlines() for file in tmp_path.glob("csv/part-*")]
    assert [(lines[0], lines.count(lines[0])) for lines in files] == [
        (batches.HEADER, 1)
    ] * 3
    assert batches.HEADER.startswith(
        "IP,date_test,server,clientversion,sleeptime,upshaper,"
    )
    restored_df = batches.read_clean_csv(spark, str(tmp_path / "csv"))
    assert_same_rows(
        collect_dicts(restored_df), collect_dicts(tests_df.drop("test_id"))
    )


def test_empty_clean_csv_contains_only_header(spark, tmp_path):
    batches.write_clean_csv(make_tests(spark, []), str(tmp_path / "csv"))
    assert [file.read_text() for file in tmp_path.glob("csv/part-*")] == [
        batches.HEADER + "\n"
    ]


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    long_file = [f"line {n}" for n in range(3000)]
    short_file = ["a\r", "", "b\rc"]
    (tmp_path / "long.txt").write_bytes("\n".join(long_file).encode())
    (tmp_path / "short.txt").write_bytes("\n".join([*short_file, ""]).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        actual = collect_tuples(read_lines(spark, str(tmp_path)))
    assert actual == numbered("long.txt", long_file) + numbered("short.txt", short_file)


def test_whois_deduplicates_by_address_without_merging_records(spark):
    first_response = [
        "Bulk mode; made-up banner",
        "64513   | 192.0.2.1  | XB | 2006-01-01 | SECOND",
        "64512   | 192.0.2.1  | NA | 2005-03-01 | ONE | TWO ",
        "NA      | 192.0.2.2  |    | 2005-02-30 | NA",
        "64512   | 192.0.2.2  | XA | 2005-03-01 | LATER",
        "64512   | 2001:db8:: | XA | 2005-03-01 | IPV6",
        "64512   | 192.0.2.3  | XA",
        "Error: 1 | 192.0.2.4 | XA | 2005-03-01 | x",
    ]
    lines = numbered("2.txt", ["1|192.0.2.1|XC||NEWER"]) + numbered(
        "1.txt", first_response
    )
    assert collect_tuples(whois.parse_whois(make_df(spark, FILE_LINES, lines))) == [
        ("192.0.2.1", 64512, "NA", date(2005, 3, 1), "ONE | TWO"),
        ("192.0.2.2", None, None, None, "NA"),
    ]


def test_quoted_feeds_preserve_text_and_reject_malformed_quoting(spark):
    quotes = '"' * 20_000
    valid_lines = ['NA,01," A, ""B"" "', 'NA,"01",""', f'NA,1,"{quotes}{quotes}"']
    malformed_lines = [
        'NA,02,"open',
        'NA,03,"a"b',
        'NA,04,a"b',
        "NA,05",
        "NA,06,a,b",
        "NA,,a",
        "",
    ]
    assert load(spark, feeds.REGIONS, *valid_lines, *malformed_lines) == [
        (1, "NA", "01", ' A, "B" '),
        (2, "NA", "01", None),
        (3, "NA", "1", quotes),
    ]


def test_feed_skips_preamble_by_position_and_keeps_first_line_per_key(spark):
    lines = [
        "1,2,3",
        "4,5,6",
        '"7","9","2"',
        "7,8,1",
        "10,4294967296,1",
        "11,12,2147483648",
    ]
    assert load(spark, feeds.CITY_BLOCKS, *lines, "13, 14,1", "15,16,") == [(7, 9, 2)]


def test_optional_numbers_may_be_empty_but_not_malformed(spark):
    lines = [
        "",
        "",
        "1,XA,01,A,007,-1.00005,,,042",
        "2,XA,,,,north,,,",
        "3,XA,,,,1e1,,,",
    ]
    expected = (1, "XA", "01", "A", "007", Decimal("-1.0001"), None, None, "042")
    assert load(spark, feeds.CITY_LOCATIONS, *lines) == [expected]


def test_provider_feeds_are_unquoted_and_ignore_extra_fields(spark):
    assert load(spark, feeds.ASN_MAP, "10,0", "9,0,x", '"1",2', "3") == [(0, 9)]
    names = ["1,\"A\" 'b' ,c", "1,Later", "2,", "3", "x,y"]
    assert load(spark, feeds.ISP_NAMES, *names) == [(1, "\"A\" 'b' "), (2, None)]


def test_export_round_trips_arbitrary_text(spark, tmp_path):
    texts = [
        None,
        "",
        "NULL",
        r"\NULL",
        "NA",
        " a; b ",
        '"q"',
        "x\r\ny",
        "#1",
        "\\",
        "Télé 網",
    ]
    columns = {"name": "string", "moment": "timestamp_ntz", "rate": "double"}
    rows = [
        (text, datetime(2014, 3, 9, 2, 30, 0, n), 1e-9 / 3 * n)
        for n, text in enumerate(texts)
    ]
    df = make_df(spark, columns, [*rows, (None, None, None)])
    exports.write_export(df, columns, str(tmp_path / "out"), "gzip")
    assert {file.suffix for file in tmp_path.glob("out/part-*")} == {".gz"}
    assert collect_tuples(
        exports.read_export(spark, columns, str(tmp_path / "out"))
    ) == collect_tuples(df)


def test_writes_one_sorted_file_per_period_and_tier(spark, tmp_path):
    columns = {**GRID_CELL, "code": "string", "up_shape_rate": "double"}
    rows = [("XB ", 2 / 3), (None, None), ("NA", 0.0005), ('X;"A"', -1234567.0)]
    grid_df = make_df(
        spark, columns, [("all_data", "NULL", *row) for row in rows]
    ).repartition(3)
    exports.write_result_files(grid_df, ["code"], str(tmp_path / "out"))
    files = {
        file.parts[-3:-1]: file.read_text() for file in tmp_path.glob("out/*/*/part-*")
    }
    assert files.pop(("period=all_data", "tier=NULL")).splitlines() == [
        "code;up_shape_rate",
        "NULL;NULL",
        "NA;0.001",
        '"X;""A""";-1234567.000',
        "XB ;0.667",
    ]
    assert list(files.values()) == ["code;up_shape_rate\n"] * 11
    restored = collect_tuples(
        exports.read_export(spark, columns, str(tmp_path / "out"))
    )
    assert restored[:2] == [
        ("all_data", "NULL", None, None),
        ("all_data", "NULL", "NA", 0.001),
    ]
