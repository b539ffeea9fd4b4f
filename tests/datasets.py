"""Helpers that write full sets of input tables for tests. All rows added here are synthetic."""

import gzip
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import (
    ARCHIVE,
    CSV_LINE,
    LOG,
    MEMBER,
    PARSED_TEST,
    make_arrow_table,
    fill_test_defaults,
    make_csv_line,
    make_archive,
    numbered,
)
from throttlescope.sources.tables import INPUT_TABLES

_INT_MAX = 2**31 - 1


def _make_daily_tests(ip: str, num_days: int, **fields) -> list[dict]:
    start = datetime(2014, 3, 9, 2, 30)
    return [
        {"ip": ip, "date_test": start + timedelta(days=n), **fields}
        for n in range(num_days)
    ]


_SHAPED = {
    "upshaper": True,
    "downshaper": True,
    "upcapacity": 900.1,
    "downcapacity": 4000.7,
}
_UNSHAPED = {**_SHAPED, "upshaper": False, "downshaper": False}

_TESTS = [
    # A frequent tester with tied verdicts and constant capacities, and the only IP of its ISP.
    *_make_daily_tests("192.0.2.1", 25, **_SHAPED),
    *_make_daily_tests("192.0.2.1", 25, **_UNSHAPED),
    # A frequent tester with no known measurements or metadata.
    *_make_daily_tests("192.0.2.2", 50),
    *_make_daily_tests(
        "192.0.2.3", 1, minupburstsize=_INT_MAX, maxupburstsize=_INT_MAX, server="NULL"
    ),
    *_make_daily_tests(
        "192.0.2.3", 1, server='a "b", c; d ', sleeptime=0.05, upcapacity=20000
    ),
    *_make_daily_tests(
        "192.0.2.3", 1, server="", upcapacity=-3.5, upmedianrate=_INT_MAX
    ),
    *_make_daily_tests("192.0.2.3", 1, upcapacity=0.01, upshapingrate=_INT_MAX),
    {"ip": "192.0.2.3", "date_test": datetime(2015, 4, 20)},
    {"ip": "192.0.2.3", "date_test": datetime(2015, 4, 19, 23, 59, 59, 999999)},
    *(
        {"ip": ip}
        for ip in ("", "192.0.2.1\n", " 192.0.2.1", "192.0.2", "0192.0.2.1", "::1")
    ),
    *({"ip": ip} for ip in ("0.0.0.0", "255.255.255.255", "192.000.002.001")),
    *[PARSED_TEST] * 3,
]

_MALFORMED_LOGS = [
    LOG.replace("\n", "\r\n"),
    LOG.replace("\n", "\r"),
    LOG.replace("session opened", "one\u2028line with Upstream: in it"),
    LOG.replace("500-600", "500-99999999999"),
    LOG.replace("1.05", "."),
    LOG.replace("1.05", "99.995"),
    LOG.replace("600 Kbps.", "600 Kbps. No shaper detected"),
    "Upstream: Downstream: No shaper detected",
]

_CSV_LINES = [
    CSV_LINE,
    CSV_LINE,
    CSV_LINE + "\n",
    make_csv_line(date_test='"2014-03-09 02:30:00"'),
    make_csv_line(date_test='"0000-01-01 00:00:00"'),
    make_csv_line(sleeptime=".755", downcapacity="80."),
    make_csv_line(upcapacity="99999999.995"),
]

EDGE_CASE_ROWS = {
    "probe_tests": fill_test_defaults(_TESTS, first_id=10**12),
    "ip_as": [
        ("192.0.2.1", 4_294_967_001, "NA", date(2014, 3, 10), None),
        ("192.0.2.2", 4_294_967_002, None, None, None),
        ("192.0.2.3", 4_294_967_003, "A1", date(2000, 1, 1), None),
    ],
    "asn_map": [(4_294_967_000 + n, 9000 + n) for n in (1, 2, 3)],
    "isp_names": [(9001, "NULL"), (9002, ' two\nlines; "quoted" \\'), (9003, "")],
    "country_ranges": [
        (None, None, 3221225984, 3221226239, "ZY", "Zed"),
        (None, None, 3221225984, 3221226239, "ZY", "Zed"),
        (None, None, 3221225986, 3221225986, None, "Nameless"),
        (None, None, 3221225987, 3221225990, "ZY", "Other Zed"),
        (None, None, None, 3221226239, "ZX", "Unbounded"),
        (None, None, -5, 3, "ZW", None),
        (None, None, 2**32 - 2, 2**40, "ZV", "Beyond"),
    ],
    "time_zones": [
        {"zone_id": 900 + n, "country_code": "ZY", "timezone": zone}
        for n, zone in enumerate(
            ("europe/paris", "+02:00", "Asia/Tokyo ", "Asia/Kolkata", "UTC")
        )
    ],
    "probe_logs": [(ARCHIVE, MEMBER, text) for text in (LOG, LOG, *_MALFORMED_LOGS)],
    "probe_archives": [
        (
            ARCHIVE,
            make_archive((MEMBER, text) for text in (LOG, LOG, *_MALFORMED_LOGS)),
        ),
        ("no-tar.tgz", gzip.compress(b"not a tar")),
    ],
    "batch_lines": numbered("odd.csv", _CSV_LINES),
    "whois_lines": numbered(
        "odd.txt",
        [
            "7 | 192.0.2.10 | NA | 2005-02-30 | a | b ",
            "NA| 192.0.2.10 |||",
            "4294967296|192.0.2.11|XA|2005-2-3|\t",
            "Error: 1 | 192.0.2.12 | XA | 2005-02-03 | x",
        ],
    ),
    "feed_lines": [
        *numbered(
            "regions",
            ['ZY,01,"open', 'ZY,0"2,x', 'ZY,"03",""""', "ZY,04,", ",05,x"],
            10**6,
        ),
        *numbered(
            "city_blocks", ["5,4294967296,1", "+6,7,1", '"8",9,"1"', "8,10,2"], 10**6
        ),
        *numbered(
            "city_locations",
            ["99001,,,,,-.00005,999.99995,,", "99002,,,,,1.,-.5,,"],
            10**6,
        ),
        *numbered("unknown_feed", ["1,2"]),
    ],
}


def write_with_edge_cases(source_dir: Path, target_dir: Path) -> None:
    """Copy a directory of input tables, appending `EDGE_CASE_ROWS`."""
    for name, columns in INPUT_TABLES.items():
        edge_cases = make_arrow_table(columns, EDGE_CASE_ROWS.get(name, []))
        source_table = pq.read_table(source_dir / f"{name}.parquet").cast(
            edge_cases.schema
        )
        pq.write_table(
            pa.concat_tables([source_table, edge_cases]), target_dir / f"{name}.parquet"
        )


def write_empty_tables(target_dir: Path) -> None:
    """Write an empty Parquet file for each input table."""
    for name, columns in INPUT_TABLES.items():
        pq.write_table(make_arrow_table(columns, []), target_dir / f"{name}.parquet")
