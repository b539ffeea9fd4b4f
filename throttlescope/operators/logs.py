"""Parse probe logs into test records using projections over a DataFrame of logs.

A log looks like this, with any number of trace lines in between:

    Client version: 4
    sleep time resolution: 2.00 ms.
    upstream capacity: 905.25 Kbps.
    downstream capacity: 5400.00 Kbps.
    Upstream: Burst size: 700-750 KB; Shaping rate: 410 Kbps.
    Downstream: No shaper detected.
    Median received rate: 5120 Kbps.

A missing line yields a null field. A line that is present but cannot be parsed marks the whole
log as malformed. If a label occurs on several lines, the first occurrence is used.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from throttlescope.functions.addresses import DOTTED_QUAD
from throttlescope.functions.parsing import (
    TIME,
    capture,
    cast_unless,
    matches_prefix,
    to_timestamp,
)
from throttlescope.functions.syntax import any_of, explode_records, text
from throttlescope.operators.frames import (
    with_columns,
    filter_without_pushdown,
    project,
    select_with_codegen_barrier,
)
from throttlescope.schemas import DIRECTIONS, TEST_FIELDS

STATUSES = ("ok", "empty", "high_loss", "no_upstream", "no_downstream", "malformed")

# Tool name that follows the server name in an archive's file name.
DEFAULT_TOOL = "probe"

# Messages and labels logged by the probe.
_HIGH_LOSS_MESSAGE = "aborting due to high loss rate"
_VERDICT_LABELS = {"up": "Upstream:", "down": "Downstream:"}
_NO_SHAPER_MESSAGE = "No shaper detected"
_MEDIAN_LABEL = "Median received rate"


@dataclass(frozen=True)
class _MetricPattern:
    """Pattern for a `label: number` line, and the section of the log to search."""

    label: str
    number: str
    within: str


_HEADER_EXPR = r"substring_index(body, '\n', 3)"
_METRIC_PATTERNS = {
    "upcapacity": _MetricPattern("upstream capacity", r"([0-9]+\.[0-9]+) ", "body"),
    "downcapacity": _MetricPattern("downstream capacity", r"([0-9]+\.[0-9]*) ", "body"),
    "sleeptime": _MetricPattern(
        "sleep time resolution", r"([0-9]*\.[0-9]*) ", _HEADER_EXPR
    ),
    "client_version": _MetricPattern("Client version", r"([0-9]+)", _HEADER_EXPR),
}

_PATH_COLUMNS = ("archive_path", "member_path")


def classify_logs(logs: DataFrame) -> DataFrame:
    """Add `body` (the log text without NUL characters) and a `status` based on its content."""
    return with_columns(
        logs,
        body="replace(log_text, chr(0))",
        status=f"""CASE
            WHEN body = '' THEN 'empty'
            WHEN contains(body, {text(_HIGH_LOSS_MESSAGE)}) THEN 'high_loss'
            WHEN NOT contains(body, {text(_VERDICT_LABELS["up"])}) THEN 'no_upstream'
            WHEN NOT contains(body, {text(_VERDICT_LABELS["down"])}) THEN 'no_downstream'
            WHEN body IS NOT NULL THEN 'ok' END""",
    )


def extract_shaper(logs: DataFrame) -> DataFrame:
    """Return one row per valid log and direction, with the shaping verdict and its rates."""
    records = (
        {
            "direction": text(side),
            **_null_if_exprs(f"{side}_malformed", _get_verdict_fields(side).items()),
            "malformed": f"{side}_malformed",
        }
        for side in DIRECTIONS
    )
    return project(
        with_columns(_filter_valid_logs(logs), **_verdict_exprs()),
        *_PATH_COLUMNS,
        explode_records(records),
    )


def extract_capacity_header(logs: DataFrame) -> DataFrame:
    """Extract the link capacities, timer resolution and client version from each valid log."""
    metric_exprs = _null_if_exprs(
        "readings_malformed", ((name, name) for name in _METRIC_PATTERNS)
    )
    parsed_logs = with_columns(_filter_valid_logs(logs), **_metric_exprs())
    return project(
        parsed_logs, *_PATH_COLUMNS, **metric_exprs, malformed="readings_malformed"
    )


def extract_identity(logs: DataFrame, tool: str = DEFAULT_TOOL) -> DataFrame:
    """Extract the client IP and timestamp from the log name and the server from the archive name."""
    parsed_logs = with_columns(logs, **_path_metadata_exprs(tool))
    return project(
        parsed_logs,
        *_PATH_COLUMNS,
        "ip",
        "date_test",
        "server",
        malformed="identity_malformed",
    )


def parse_logs(logs: DataFrame, tool: str = DEFAULT_TOOL) -> DataFrame:
    """Add a `status` to every log and populate the 17 test fields where the status is `ok`.

    A test with an unrecognised verdict format is kept, with a null verdict and `unsupported` set.
    """
    verdict_columns = [
        name for side in DIRECTIONS for name in _get_verdict_fields(side).values()
    ]
    verdict_error_flags = [f"{side}_malformed" for side in DIRECTIONS]
    logs_with_verdicts = select_with_codegen_barrier(
        with_columns(classify_logs(logs), **_verdict_exprs()),
        [*logs.columns, "body", "status", *verdict_columns, *verdict_error_flags],
    )
    is_malformed = any_of(
        [*verdict_error_flags, "identity_malformed", "readings_malformed"]
    )
    parsed_logs = with_columns(
        logs_with_verdicts,
        **_path_metadata_exprs(tool),
        **_metric_exprs(),
        outcome=f"if(status = 'ok' AND {is_malformed}, 'malformed', status)",
        rejected="outcome IS DISTINCT FROM 'ok'",
    )
    return project(
        parsed_logs,
        *logs.columns,
        status="outcome",
        unsupported="NOT rejected AND (upshaper IS NULL OR downshaper IS NULL)",
        **_null_if_exprs("rejected", ((name, name) for name in TEST_FIELDS)),
    )


def _filter_valid_logs(logs: DataFrame) -> DataFrame:
    return filter_without_pushdown(
        classify_logs(logs), "status = 'ok'", [*_PATH_COLUMNS, "body"]
    )


def _null_if_exprs(
    condition: str, columns: Iterable[tuple[str, str]]
) -> dict[str, str]:
    """Build an expression for each (alias, column) pair that is null when `condition` is true."""
    return {alias: f"if({condition}, NULL, {column})" for alias, column in columns}


def _first_matching_line_expr(
    source_expr: str, label: str, and_next: bool = False
) -> str:
    """Build an expression for the first line containing `label`, or an empty string if none does.

    `and_next` also includes the following line. Only line feeds are treated as line terminators.
    On long logs, searching for the label directly is twice as fast as matching a regex per line.
    """
    line_prefix = (
        rf"substring_index(substring_index({source_expr}, {text(label)}, 1), '\n', -1)"
    )
    remainder_pattern = f"(?d){label}.*" + (r"\n?.*" if and_next else "")
    return f"coalesce({line_prefix} || regexp_substr({source_expr}, {text(remainder_pattern)}), '')"


def _get_verdict_fields(side: str) -> dict[str, str]:
    """Map generic verdict field names to the column names for one direction."""
    return {
        "shaper": f"{side}shaper",
        "min_burst": f"min{side}burstsize",
        "max_burst": f"max{side}burstsize",
        "shaping_rate": f"{side}shapingrate",
        "median_rate": f"{side}medianrate",
    }


def _verdict_exprs() -> dict[str, str]:
    """Build expressions that parse each direction's verdict line and the line after it."""
    exprs = {}
    for side, label in _VERDICT_LABELS.items():
        shaper, min_burst, max_burst, shaping_rate, median_rate = _get_verdict_fields(
            side
        ).values()
        line = f"{side}_line"
        next_line = f"{side}_following"
        numbers = f"{side}_numbers"
        burst_pattern = f"{label} Burst size: [0-9]+(?:-[0-9]+)? "
        verdict_match = capture(
            line, burst_pattern + "[Kk][Bb]; Shaping rate: [0-9]+ ", group=0
        )
        exprs |= {
            f"{side}_lines": _first_matching_line_expr("body", label, and_next=True),
            line: rf"substring_index({side}_lines, '\n', 1)",
            shaper: f"""CASE
                WHEN contains({line}, {text(_NO_SHAPER_MESSAGE)}) THEN false
                WHEN {matches_prefix(line, burst_pattern)} THEN true END""",
            # One or two burst sizes, followed by the shaping rate.
            numbers: f"""if({shaper},
                try_cast(regexp_extract_all({verdict_match}, '[0-9]+', 0) AS array<int>), NULL)""",
            min_burst: f"get({numbers}, 0)",
            max_burst: f"get({numbers}, array_size({numbers}) - 2)",
            shaping_rate: f"get({numbers}, array_size({numbers}) - 1)",
            next_line: f"if(NOT {shaper}, substr({side}_lines, length({line}) + 2), '')",
            median_rate: cast_unless(
                capture(next_line, f"{_MEDIAN_LABEL}: ([0-9]+) "), "", "int"
            ),
            f"{side}_malformed": f"""if({shaper},
                {min_burst} IS NULL OR {max_burst} IS NULL OR {shaping_rate} IS NULL,
                {median_rate} IS NULL AND contains({next_line}, {text(_MEDIAN_LABEL)}))""",
        }
    return exprs


def _metric_exprs() -> dict[str, str]:
    """Build expressions that parse the `label: number` lines."""
    exprs = {}
    for name, pattern in _METRIC_PATTERNS.items():
        raw_value = capture(f"{name}_line", f"{pattern.label}: {pattern.number}")
        exprs[f"{name}_line"] = _first_matching_line_expr(pattern.within, pattern.label)
        exprs[name] = cast_unless(raw_value, "", TEST_FIELDS[name])
    error_conditions = (
        f"{name}_line != '' AND {name} IS NULL" for name in _METRIC_PATTERNS
    )
    return {**exprs, "readings_malformed": any_of(error_conditions)}


def _path_metadata_exprs(tool: str) -> dict[str, str]:
    """Build expressions that parse metadata from log and archive file names.

    Logs are named `<ip>_<time>...` and archives are named `<time>Z-<server>-<tool>...`.
    """
    member_pattern = f"({DOTTED_QUAD})_([0-9]{{8}}T{TIME})"
    archive_pattern = f"[0-9A-Za-z]*Z-([0-9A-Za-z]+-[0-9A-Za-z]+)-{re.escape(tool)}"
    return {
        "member_name": "substring_index(member_path, '/', -1)",
        "stamp": f"""regexp_replace(
            {capture("member_name", member_pattern, 2)}, '(....)(..)(..)T', '$1-$2-$3 ')""",
        "date_test": to_timestamp("stamp"),
        "ip": f"if(date_test IS NULL, NULL, {capture('member_name', member_pattern)})",
        "archive_name": "substring_index(archive_path, '/', -1)",
        "server": f"nullif({capture('archive_name', archive_pattern)}, '')",
        "identity_malformed": "date_test IS NULL OR server IS NULL",
    }
