"""Tests for log parsing. Each case applies a single change to the synthetic sample log."""

from datetime import datetime
from decimal import Decimal

import pytest

from tests.support import (
    ARCHIVE,
    LOG,
    MEMBER,
    PARSED_TEST,
    collect_dicts,
    make_df,
    collect_tuples,
)
from throttlescope.operators import logs
from throttlescope.schemas import LOGS, TEST_FIELDS

UP_VERDICT = "Upstream: Burst size: 500-600 KB; Shaping rate: 600 Kbps.\n"
NO_UP_VERDICT = dict.fromkeys(
    ["upshaper", "minupburstsize", "maxupburstsize", "upshapingrate"]
)


def replace_in_log(old: str, new: str) -> dict:
    assert old in LOG
    return {"log_text": LOG.replace(old, new)}


# Case name -> (input overrides, expected output overrides).
VALID_CASES = {
    "unchanged": ({}, {}),
    "scattered NUL characters": ({"log_text": "\0".join(LOG)}, {}),
    "carriage returns before line feeds": (replace_in_log("\n", "\r\n"), {}),
    "no final line feed": ({"log_text": LOG.rstrip()}, {}),
    "a very long trace": (
        replace_in_log("session opened", "train 1: 50 packets\n" * 50_000 + "x"),
        {},
    ),
    "other units": (
        replace_in_log("KB; Shaping rate: 600 Kbps", "kb; Shaping rate: 600 Mbps"),
        {},
    ),
    "a second verdict": ({"log_text": LOG + "Upstream: No shaper detected.\n"}, {}),
    "text after the version": (replace_in_log("version: 3", "version: 3.9 beta"), {}),
    "one burst size": (replace_in_log("500-600", "500"), {"maxupburstsize": 500}),
    "an unknown verdict": (
        replace_in_log(UP_VERDICT, "Upstream: inconclusive\n"),
        NO_UP_VERDICT,
    ),
    "an indented verdict": (replace_in_log("Upstream:", " Upstream:"), NO_UP_VERDICT),
    "a gap before the median": (
        replace_in_log("\nMedian", "\n\nMedian"),
        {"downmedianrate": None},
    ),
    "a late timer line": ({"log_text": "\n\n" + LOG}, {"sleeptime": None}),
    "no capacity line": (
        replace_in_log("upstream capacity: 1000.00 Kbps.\n", ""),
        {"upcapacity": None},
    ),
    "a half to round": (
        replace_in_log("1000.00", "1000.005"),
        {"upcapacity": Decimal("1000.01")},
    ),
    "nothing before the point": (
        replace_in_log("1.05", ".5"),
        {"sleeptime": Decimal("0.50")},
    ),
    "nothing after the point": (replace_in_log("8000.00", "8000."), {}),
    "a time that the session's zone skips": (
        {"member_path": "999.0.02.1_20140309T02:30:00.txt"},
        {"ip": "999.0.02.1", "date_test": datetime(2014, 3, 9, 2, 30)},
    ),
}

REJECTED_CASES = {
    "no text": ({"log_text": ""}, "empty"),
    "only NUL characters": ({"log_text": "\0\0"}, "empty"),
    "only white space": ({"log_text": " \n"}, "no_upstream"),
    "aborted": ({"log_text": LOG + "aborting due to high loss rate"}, "high_loss"),
    "no upstream verdict": (replace_in_log(UP_VERDICT, ""), "no_upstream"),
    "no downstream verdict": (
        replace_in_log("Downstream:", "downstream:"),
        "no_downstream",
    ),
    "a capacity without point": (replace_in_log("1000.00", "1000"), "malformed"),
    "an upstream capacity ending in a point": (
        replace_in_log("1000.00", "1000."),
        "malformed",
    ),
    "a capacity that overflows when rounded": (
        replace_in_log("1000.00", "99999999.995"),
        "malformed",
    ),
    "a split verdict": (replace_in_log("; Shaping", ";\nShaping"), "malformed"),
    "an oversized burst": (replace_in_log("500-600", "500-2147483648"), "malformed"),
    "an unreadable median": (replace_in_log("7600 ", "76.5 "), "malformed"),
    "an indented median": (replace_in_log("Median", " Median"), "malformed"),
    "an IPv6 client": (
        {"member_path": "2001:db8::1_20130501T12:30:45Z.txt"},
        "malformed",
    ),
    "an impossible day": (
        {"member_path": "192.0.2.1_20130229T12:30:45Z.txt"},
        "malformed",
    ),
    "a leap second": ({"member_path": "192.0.2.1_20120630T23:59:60Z.txt"}, "malformed"),
    "an archive without server": (
        {"archive_path": "20130501Z-probe-1.tgz"},
        "malformed",
    ),
}


@pytest.fixture(scope="module")
def parsed(spark) -> dict[str, dict]:
    base_row = {"archive_path": ARCHIVE, "member_path": MEMBER, "log_text": LOG}
    rows = [
        {"name": name, **base_row, **overrides}
        for name, (overrides, _) in (VALID_CASES | REJECTED_CASES).items()
    ]
    logs_df = make_df(spark, {"name": "string", **LOGS}, rows).repartition(2)
    return {row["name"]: row for row in collect_dicts(logs.parse_logs(logs_df))}


@pytest.mark.parametrize("name", VALID_CASES)
def test_valid_log_parses_to_expected_fields(parsed, name):
    expected = PARSED_TEST | VALID_CASES[name][1]
    assert parsed[name]["status"] == "ok"
    assert {field: parsed[name][field] for field in TEST_FIELDS} == expected
    assert parsed[name]["unsupported"] == (expected["upshaper"] is None)


@pytest.mark.parametrize("name", REJECTED_CASES)
def test_invalid_log_is_rejected_with_all_fields_null(parsed, name):
    assert parsed[name]["status"] == REJECTED_CASES[name][1]
    assert {parsed[name][field] for field in TEST_FIELDS} == {None}
    assert parsed[name]["unsupported"] is False


def test_extract_identity_supports_custom_tool_name(spark):
    logs_df = make_df(
        spark, LOGS, [(ARCHIVE.replace("probe", "net.meter"), MEMBER, LOG)]
    )
    assert collect_tuples(logs.extract_identity(logs_df, "net.meter"), "server") == [
        ("node1-abc01",)
    ]
    assert collect_tuples(logs.extract_identity(logs_df), "server") == [(None,)]
