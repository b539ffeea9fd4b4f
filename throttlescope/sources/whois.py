"""Parse saved bulk WHOIS responses and write WHOIS request lists.

64700   | 10.1.2.3   | XA | 2005-03-01 | NETWORK NAME
"""

from pyspark.sql import DataFrame

from throttlescope.functions import parsing
from throttlescope.functions.addresses import DOTTED_QUAD, MAX_UINT32
from throttlescope.operators.frames import (
    with_columns,
    deduplicate_by_key,
    filter_without_pushdown,
    project,
)
from throttlescope.schemas import IP_AS


def parse_whois(lines_df: DataFrame) -> DataFrame:
    """Return one AS record per IP address, dropping banners, errors and malformed lines.

    Duplicates are resolved by earliest response file, then lowest AS number, then line number.
    Unparseable AS numbers and dates become null.
    """
    as_number, ip, country, alloc_date, as_name = (
        f"nullif(trim(get(fields, {i})), '')" for i in range(5)
    )
    parsed_df = with_columns(
        lines_df.filter("NOT startswith(line, 'Error: ')"),
        fields="split(line, '[|]', 5)",
        ip=ip,
        as_number=parsing.to_unsigned(as_number, maximum=MAX_UINT32),
        country_code=country,
        alloc_date=parsing.to_date(alloc_date),
        as_name=as_name,
    )
    is_valid = f"array_size(fields) = 5 AND {parsing.matches('ip', DOTTED_QUAD)}"
    valid_df = filter_without_pushdown(
        parsed_df, is_valid, ["file_name", "line_no", *IP_AS]
    )
    return project(
        deduplicate_by_key(valid_df, ["ip"], ["file_name", "as_number", "line_no"]),
        *IP_AS,
    )


def write_requests(addresses_df: DataFrame, path: str) -> None:
    """Write the IP addresses for a bulk WHOIS lookup, one per line.

    Line breaks in malformed addresses are replaced with spaces to avoid creating extra requests.
    """
    project(addresses_df, line=r"translate(ip, '\r\n', '  ')").write.text(path)
