"""Compare archive queries with reference Python extraction and SQL parsing."""

import gzip
import io
import tarfile
import zlib
from collections import Counter

import pytest

from tests.support import assert_same_rows, fill_test_defaults
from throttlescope.operators.logs import STATUSES
from throttlescope.queries import catalog
from throttlescope.schemas import TEST_FIELDS

ENRICHED_COLUMNS = ("data_quality", "country_code", "local_date_test")


@pytest.fixture(scope="module", autouse=True)
def prepare(sample):
    jobs = [
        "weekly_run",
        "append_tests",
        "ingest_pending_archives",
        "stream_ingest_archives",
    ]
    jobs += [
        "second_weekly_run",
        "update_open_csv",
        "compact_history",
        "relocate_history",
    ]
    jobs += ["reconcile_archives"]
    sample.prepare([*jobs, "archives_to_csv", "write_quarantine", "read_archives"])


def unpack_archive(content: bytes) -> list[tuple[str, str]] | None:
    try:
        with tarfile.open(
            fileobj=io.BytesIO(gzip.decompress(content)), mode="r:"
        ) as archive:
            members = [m for m in archive if m.isfile() and m.name.endswith(".txt")]
            raw = [(m.name, archive.extractfile(m).read()) for m in members]
    except (tarfile.TarError, zlib.error, OSError, EOFError):
        return None
    return [
        (name, data.replace(b"\0", b"").decode(errors="replace")) for name, data in raw
    ]


def select_columns(rows, *names):
    return [{name: row.get(name) for name in names} for row in rows]


@pytest.fixture(scope="module")
def members(sample) -> dict:
    """Map each archive with non-null content to its logs, or to None if it is corrupt."""
    archive_rows = sample.sql("FROM probe_archives WHERE content IS NOT NULL")
    return {row["archive_path"]: unpack_archive(row["content"]) for row in archive_rows}


@pytest.fixture(scope="module")
def logs(sample, members) -> list[dict]:
    """Return each log's text and parsed fields, plus enrichment columns for valid logs."""
    records = [
        {
            "archive_path": path,
            "member_no": member_no,
            "member_path": name,
            "log_text": text,
        }
        for path in members
        for member_no, (name, text) in enumerate(members[path] or [], start=1)
    ]
    # Prefix each member path with its list index so SQL results can be matched back to the log.
    indexed = [
        {**log, "member_path": f"{n}/{log['member_path']}"}
        for n, log in enumerate(records)
    ]
    for parsed in sample.plain("parse_logs", probe_logs=indexed):
        records[int(parsed.pop("member_path").partition("/")[0])].update(parsed)
    tests = [
        {**log, "test_id": n} for n, log in enumerate(records) if log["status"] == "ok"
    ]
    for enriched in sample.plain("located_tests", probe_tests=tests):
        records[enriched["test_id"]].update(
            {name: enriched[name] for name in ENRICHED_COLUMNS}
        )
    return records


@pytest.fixture(scope="module")
def pending_tests(sample, logs) -> list[dict]:
    processed = {row["archive_path"] for row in sample.sql("FROM archive_ledger")}
    return [
        log
        for log in logs
        if log["status"] == "ok" and log["archive_path"] not in processed
    ]


def test_read_archives_extracts_all_logs(sample, logs):
    expected = select_columns(
        logs, "archive_path", "member_no", "member_path", "log_text"
    )
    assert_same_rows(sample["read_archives"], expected)


def test_pending_archives_are_ingested(sample, pending_tests):
    expected = select_columns(
        pending_tests, "archive_path", "member_path", *TEST_FIELDS, *ENRICHED_COLUMNS
    )
    assert_same_rows(sample["ingest_pending_archives"], expected)


def test_stream_ingests_all_archives(sample, logs):
    tests = [log for log in logs if log["status"] == "ok"]
    expected = select_columns(
        tests,
        "archive_path",
        "member_no",
        "member_path",
        *TEST_FIELDS,
        *ENRICHED_COLUMNS,
    )
    assert_same_rows(sample["stream_ingest_archives"], expected)


def test_conversion_reports_log_counts_per_archive(sample, members, logs):
    counts = Counter((log["archive_path"], log["status"]) for log in logs)
    counts += Counter(
        (log["archive_path"], "unsupported") for log in logs if log["unsupported"]
    )
    counts += Counter((log["archive_path"], "logs") for log in logs)
    states = {
        path: "corrupt_archive" if members[path] is None else "done" for path in members
    }
    expected = [
        {
            "archive_path": (path := row["archive_path"]),
            "state": states.get(path, "missing"),
            **{
                f"n_{kind}": counts[path, kind]
                for kind in ("logs", *STATUSES, "unsupported")
            },
        }
        for row in sample.sql("SELECT archive_path FROM probe_archives")
    ]
    assert_same_rows(sample["archives_to_csv"], expected)


def test_quarantine_contains_all_rejected_records(sample, members, logs):
    accepted = {
        (row["file_name"], row["line_no"]) for row in sample.plain("read_test_csv")
    }
    corrupt_paths = [path for path in members if members[path] is None]
    expected = [
        ("archive", path, None, None, "corrupt_archive") for path in corrupt_paths
    ]
    for log in logs:
        if log["status"] != "ok":
            expected.append(
                ("log", log["archive_path"], log["member_path"], None, log["status"])
            )
    for line in sample.plain("validate_rows"):
        if (line["file_name"], line["line_no"]) not in accepted:
            reason = "bad_value" if line["is_valid"] else "bad_shape"
            expected.append(("line", line["file_name"], None, line["line_no"], reason))
    assert Counter(
        tuple(row.values()) for row in sample["write_quarantine"]
    ) == Counter(expected)


@pytest.mark.parametrize("name", ["append_tests", "compact_history"])
def test_appended_tests_get_unique_ids(sample, name):
    expected = sample.plain("appended_history")
    history = select_columns(sample[name], *expected[0])
    assert len({row["test_id"] for row in history} - {None}) == len(history)
    without_new_ids = [
        {**row, "test_id": None} if row["file_name"] else row for row in history
    ]
    assert_same_rows(without_new_ids, expected)


def test_compaction_leaves_one_file_per_month(sample):
    history = sample["compact_history"]
    files = {
        (r["date_test"].timetuple()[:2], r["data_file"], r["file_bytes"])
        for r in history
    }
    assert len(files) == len({month for month, _, size in files if size > 0})


def expected_weekly_grid(
    sample, kind: str, new_tests: list[dict], day: int = 20, **whois_tables
) -> list[dict]:
    """Return the reference SQL results for a run on the given day of July 2015."""
    history = fill_test_defaults(
        select_columns(sample.sql("FROM probe_tests") + new_tests, *TEST_FIELDS)
    )
    networks = sample.plain("merge_whois_replies", **whois_tables)
    statement = catalog.load_reference_sql(f"publish_{kind}_results").replace(
        "-20'", f"-{day}'"
    )
    results = sample.sql(statement, probe_tests=history, ip_as=networks)
    for row in results:
        row.update(
            result_kind=kind,
            isp_id=row.get("isp_id"),
            group_name=row.pop(f"{kind}_name"),
        )
    return results


def is_in_first_batch(log: dict) -> bool:
    return "2015" <= log["archive_path"] < "2015/07/13"


def test_clean_csv_is_updated_incrementally(sample, pending_tests):
    tests = fill_test_defaults(select_columns(pending_tests, *TEST_FIELDS), first_id=0)
    expected = [
        {"run": 0, "line": row["line"]} for row in sample.plain("export_clean_csv")
    ]
    for row in sample.plain("export_clean_csv", probe_tests=tests):
        run = 1 if is_in_first_batch(pending_tests[row["test_id"]]) else 2
        expected.append({"run": run, "line": row["line"]})
    assert_same_rows(sample["update_open_csv"], expected)


def test_regeolocation_matches_full_recompute_with_new_geo_data(sample):
    geo_columns = ("country_code", "local_date_test")
    geo_tables = {
        name: sample.plain(f"read_{name}") for name in ("country_ranges", "time_zones")
    }
    previous_by_id = {row["test_id"]: row for row in sample.plain("located_tests")}
    expected = select_columns(
        sample.plain("located_tests", **geo_tables),
        "test_id",
        "ip",
        "date_test",
        *geo_columns,
    )
    for row in expected:
        row |= {
            f"old_{name}": previous_by_id[row["test_id"]][name] for name in geo_columns
        }
        row["changed"] = any(row[name] != row[f"old_{name}"] for name in geo_columns)
    assert_same_rows(sample["relocate_history"], expected)


def test_reconciliation_reports_every_archive(sample, members, logs):
    contents = {
        row["archive_path"]: row["content"] for row in sample.sql("FROM probe_archives")
    }
    processed = {row["archive_path"] for row in sample.sql("FROM archive_ledger")}
    originals = {
        contents[path]: path
        for path in sorted(contents, reverse=True)
        if contents[path]
    }
    counts = Counter((log["archive_path"], log["status"] == "ok") for log in logs)
    states = dict.fromkeys(contents, "missing")
    states |= {
        path: "corrupt_archive" if members[path] is None else "ingested"
        for path in members
    }
    states |= {
        path: "finished_before" if path in contents else "unlisted"
        for path in processed
    }
    expected = [
        {
            "archive_path": path,
            "state": state,
            "in_ledger": state != "missing",
            "n_tests": counts[path, True] * (state == "ingested"),
            "n_rejected": counts[path, False] * (state == "ingested"),
            "copy_of": (
                None
                if (original := originals.get(contents.get(path))) == path
                else original
            ),
        }
        for path, state in states.items()
    ]
    assert_same_rows(sample["reconcile_archives"], expected)
