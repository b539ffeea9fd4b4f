"""Validate, parse and write the 17-field CSV format for test records.

    "10.1.2.3","2015-05-01 12:30:45","node1-abc01",4,2.00,"TRUE",700,750,410,"FALSE",NULL,...

Validation only checks the format of a line. Invalid dates and numeric overflow are detected later,
when the fields are cast.
"""

from pyspark.sql import DataFrame, SparkSession

from throttlescope.functions import parsing
from throttlescope.functions.addresses import DOTTED_QUAD
from throttlescope.functions.syntax import any_of, text
from throttlescope.operators.frames import (
    aggregate,
    conform_to_schema,
    with_columns,
    filter_without_pushdown,
    project,
)
from throttlescope.schemas import TEST_FIELDS

NULL_TOKEN = "NULL"

# The regex that each field must match.
_FIELD_PATTERNS = {
    "ip": f'"{DOTTED_QUAD}"',
    "date_test": f'"{parsing.DATE} {parsing.TIME}"',
    "server": '"[0-9A-Za-z-]+"',
    "client_version": "[0-9]+|NULL",
    "sleeptime": r"[0-9]*\.[0-9]*|NULL",
    "upshaper": '"TRUE"|"FALSE"|NULL',
    "minupburstsize": "[0-9]+|NULL",
    "maxupburstsize": "[0-9]+|NULL",
    "upshapingrate": "[0-9]+|NULL",
    "downshaper": '"TRUE"|"FALSE"|NULL',
    "mindownburstsize": "[0-9]+|NULL",
    "maxdownburstsize": "[0-9]+|NULL",
    "downshapingrate": "[0-9]+|NULL",
    "upmedianrate": "[0-9]+|NULL",
    "downmedianrate": "[0-9]+|NULL",
    "upcapacity": r"[0-9]+\.[0-9]+|NULL",
    "downcapacity": r"[0-9]+\.[0-9]*|NULL",
}

# The header of the published files.
HEADER = (
    "IP,date_test,server,clientversion,sleeptime,"
    "upshaper,minupburstsize,maxupburstsize,upshapingrate,"
    "downshaper,mindownburstsize,maxdownburstsize,downshapingrate,"
    "upmedianrate,downmedianrate,upcapacity,downcapacity"
)


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Add `is_valid` and `reason`, which is field_count or field_N for the first invalid field."""
    error_cases = " ".join(
        f"WHEN NOT {parsing.matches(f'fields[{index}]', pattern)} THEN 'field_{index + 1}'"
        for index, pattern in enumerate(_FIELD_PATTERNS.values())
    )
    # Valid lines need a single regex match. Only invalid lines are split to find the failing field.
    return with_columns(
        lines_df,
        is_valid=_is_well_formed("line"),
        fields="if(is_valid, NULL, split(line, ','))",
        reason=f"CASE WHEN array_size(fields) != {len(_FIELD_PATTERNS)} THEN 'field_count' {error_cases} END",
    ).drop("fields")


def _is_well_formed(line_col: str) -> str:
    return parsing.matches(
        line_col, ",".join(f"(?:{pattern})" for pattern in _FIELD_PATTERNS.values())
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add the 17 typed fields and a `status` column: ok, bad_shape or bad_value.

    The fields are fully parsed only where the status is ok.
    """
    field_exprs, cast_failures = {}, []
    for index, (name, dtype) in enumerate(TEST_FIELDS.items()):
        field = f"fields[{index}]"
        if dtype == "string":
            field_exprs[name] = field
            continue
        if dtype == "timestamp_ntz":
            field_exprs[name] = parsing.to_timestamp(field)
        else:
            field_exprs[name] = parsing.cast_unless(field, NULL_TOKEN, dtype)
        cast_failures.append(f"{name} IS NULL AND {field} != {text(NULL_TOKEN)}")
    return with_columns(
        lines_df,
        fields=f"""if({_is_well_formed("line")}, split(replace(line, '"'), ','), NULL)""",
        **field_exprs,
        status=f"""CASE
            WHEN fields IS NULL THEN 'bad_shape'
            WHEN {any_of(cast_failures)} THEN 'bad_value'
            ELSE 'ok' END""",
    ).drop("fields")


def parse_valid_tests(lines_df: DataFrame) -> DataFrame:
    """Return `file_name`, `line_no` and the 17 typed fields of each valid line."""
    return filter_without_pushdown(
        parse_lines(lines_df), "status = 'ok'", ["file_name", "line_no", *TEST_FIELDS]
    )


def csv_line_expr() -> str:
    """Return a SQL expression that serializes a test's 17 fields as a CSV line."""
    field_exprs = []
    for name, dtype in TEST_FIELDS.items():
        exprs_to_quote = {
            "string": name,
            "timestamp_ntz": f"substring_index(string({name}), '.', 1)",
            "boolean": parsing.format_boolean(name),
        }
        serialized = (
            parsing.quote(exprs_to_quote[dtype])
            if dtype in exprs_to_quote
            else f"string({name})"
        )
        field_exprs.append(f"coalesce({serialized}, {text(NULL_TOKEN)})")
    return f"concat_ws(',', {', '.join(field_exprs)})"


def write_clean_csv(tests_df: DataFrame, path: str, compression: str = "none") -> None:
    """Write tests as CSV files that each start with the header, without a shuffle.

    Spark's CSV writer has no per-column quoting, so the lines are written as text and the header
    is prepended to the first row of each partition.
    """
    # The lower 33 bits of this ID are the row number within the partition.
    is_first_row = (
        "monotonically_increasing_id() = shiftleft(bigint(spark_partition_id()), 33)"
    )
    header_expr = f"if({is_first_row}, {text(HEADER)} || chr(10), '')"
    lines_df = project(tests_df, line=f"{header_expr} || {csv_line_expr()}")
    if tests_df.isEmpty():
        lines_df = tests_df.sparkSession.sql(f"SELECT {text(HEADER)}")
    writer = lines_df.write.option("maxRecordsPerFile", 0).option(
        "zlib.compress.level", "BEST_SPEED"
    )
    writer.text(path, compression=compression)


def read_clean_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read the raw text of each record written by `write_clean_csv` into a `value` column."""
    lines_df = spark.read.text(list(paths), lineSep="\n").filter(
        f"value != {text(HEADER)}"
    )
    fields = parsing.split_csv("value", len(TEST_FIELDS))
    return lines_df.filter(f"{fields} IS NOT NULL").union(
        _merge_multiline_records(lines_df.filter(f"{fields} IS NULL"))
    )


def read_clean_csv(spark: SparkSession, *paths: str) -> DataFrame:
    """Read files written by `write_clean_csv`, failing on malformed records.

    Spark's CSV reader cannot distinguish an unquoted NULL from the quoted string "NULL".
    """
    fields = parsing.split_csv("value", len(TEST_FIELDS))
    validated_fields = f"coalesce({fields}, raise_error('not a test: ' || value))"
    fields_df = project(read_clean_lines(spark, *paths), fields=validated_fields)
    field_exprs = {
        name: parsing.unquote(f"nullif(fields[{index}], {text(NULL_TOKEN)})")
        for index, name in enumerate(TEST_FIELDS)
    }
    return conform_to_schema(project(fields_df, **field_exprs), TEST_FIELDS)


def _merge_multiline_records(fragments_df: DataFrame) -> DataFrame:
    """Reassemble the rare records that contain a line break inside a quoted field.

    Such a record spans from one line with an odd number of quotes to the next such line.
    """
    positioned_df = project(
        fragments_df,
        "value",
        file="_metadata.file_path",
        place="struct(_metadata.file_block_start, monotonically_increasing_id())",
        odd="""regexp_count(value, '"') % 2""",
    )
    record_id_expr = "(sum(odd) OVER (PARTITION BY file ORDER BY place) - odd) div 2"
    concat_expr = (
        "array_join(sort_array(collect_list(struct(place, value))).value, chr(10))"
    )
    records_df = aggregate(
        with_columns(positioned_df, record=record_id_expr),
        ["file", "record"],
        value=concat_expr,
    )
    return records_df.select("value")
