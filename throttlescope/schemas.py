"""Column names and Spark types of the tables that the library reads and writes."""

from collections.abc import Mapping

Columns = Mapping[str, str]

DIRECTIONS = ("up", "down")

# The 17 fields of a test record, in CSV column order.
TEST_FIELDS = {
    "ip": "string",
    "date_test": "timestamp_ntz",
    "server": "string",
    "client_version": "int",
    "sleeptime": "decimal(4,2)",
    "upshaper": "boolean",
    "minupburstsize": "int",
    "maxupburstsize": "int",
    "upshapingrate": "int",
    "downshaper": "boolean",
    "mindownburstsize": "int",
    "maxdownburstsize": "int",
    "downshapingrate": "int",
    "upmedianrate": "int",
    "downmedianrate": "int",
    "upcapacity": "decimal(10,2)",
    "downcapacity": "decimal(10,2)",
}

VERDICT_FIELDS = ("upshaper", "downshaper")
CAPACITY_FIELDS = ("upcapacity", "downcapacity")
BURST_FIELDS = (
    "minupburstsize",
    "maxupburstsize",
    "mindownburstsize",
    "maxdownburstsize",
)

TESTS = {"test_id": "bigint", **TEST_FIELDS}

ARCHIVES = {"archive_path": "string", "content": "binary"}

ARCHIVE_LEDGER = {"archive_path": "string"}

LOGS = {"archive_path": "string", "member_path": "string", "log_text": "string"}

FILE_LINES = {"file_name": "string", "line_no": "bigint", "line": "string"}

FEED_LINES = {"feed": "string", "line_no": "bigint", "line": "string"}

IP_AS = {
    "ip": "string",
    "as_number": "bigint",
    "country_code": "string",
    "alloc_date": "date",
    "as_name": "string",
}

ASN_MAP = {"as_number": "bigint", "isp_id": "bigint"}

ISP_NAMES = {"isp_id": "bigint", "isp_name": "string"}

COUNTRY_RANGES = {
    "begin_ip": "string",
    "end_ip": "string",
    "begin_ip_num": "bigint",
    "end_ip_num": "bigint",
    "country_code": "string",
    "country_name": "string",
}

CITY_BLOCKS = {"begin_ip_num": "bigint", "end_ip_num": "bigint", "loc_id": "int"}

CITY_LOCATIONS = {
    "loc_id": "int",
    "country_code": "string",
    "region_code": "string",
    "city_name": "string",
    "postal_code": "string",
    "latitude": "decimal(7,4)",
    "longitude": "decimal(7,4)",
    "metro_code": "int",
    "area_code": "string",
}

REGIONS = {
    "line_no": "bigint",
    "country_code": "string",
    "region_code": "string",
    "region_name": "string",
}

TIME_ZONES = {
    "zone_id": "bigint",
    "country_code": "string",
    "country_code_3": "string",
    "country_name": "string",
    "latitude": "decimal(7,4)",
    "longitude": "decimal(7,4)",
    "currency": "string",
    "timezone": "string",
}

IP_LOCATIONS = {
    "ip": "string",
    "country_code": "string",
    "country_name": "string",
    "loc_id": "int",
    "city_name": "string",
    "region_code": "string",
    "region_name": "string",
    "first_run": "int",
    "located_run": "int",
    "region_run": "int",
}

# The source of a stored test: a log in an archive, or a line of a CSV batch.
PROVENANCE = {
    "archive_path": "string",
    "member_no": "int",
    "member_path": "string",
    "file_name": "string",
    "line_no": "bigint",
}

HISTORY = {
    "test_id": "bigint",
    **PROVENANCE,
    **TEST_FIELDS,
    "data_quality": "int",
    "country_code": "string",
    "local_date_test": "timestamp_ntz",
    "ingest_run": "int",
    "month": "int",
}

QUARANTINE = {
    "source_kind": "string",
    "origin": "string",
    "member_no": "int",
    "member_path": "string",
    "line_no": "bigint",
    "text": "string",
    "reason": "string",
}

ENRICHED = {
    "ip": "string",
    "date_test": "timestamp_ntz",
    "local_date_test": "timestamp_ntz",
    **TEST_FIELDS,
    "data_quality": "int",
    "country_code": "string",
    "country_name": "string",
    "as_number": "bigint",
    "country_code_as": "string",
    "isp_id": "bigint",
    "isp_name": "string",
}

RATES = (
    "up_shape_rate",
    "down_shape_rate",
    "up_or_down_shape_rate",
    "up_speed_reduction_rate",
    "down_speed_reduction_rate",
)

RESULT_MEASURES = {
    **dict.fromkeys(RATES, "double"),
    "number_ip": "bigint",
    "number_tests": "bigint",
    "begin_date": "date",
    "end_date": "date",
}

COUNTRY_RATES = {"country_code": "string", "country_name": "string", **RESULT_MEASURES}

ISP_RATES = {
    "isp_id": "bigint",
    "country_code": "string",
    "isp_name": "string",
    **RESULT_MEASURES,
}

# Results are published once for each period and quality tier.
GRID_CELL = {"period": "string", "tier": "string"}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
