"""SQL expressions for strict parsing and formatting. Invalid input yields null, never an error."""

from throttlescope.functions.syntax import text

DIGITS = r"[0-9]+"
DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"

# Possessive quantifiers prevent regex backtracking and recursion on very long lines.
_SIGNED_DECIMAL = r"-?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

_QUOTE, _TWO_QUOTES = text('"'), text('""')


def matches_prefix(value: str, pattern: str) -> str:
    """Check whether the start of the string matches the pattern."""
    anchored = text(r"\A" + pattern)
    return f"regexp_like({value}, {anchored})"


def matches(value: str, pattern: str) -> str:
    """Check whether the entire string matches. Unlike `$`, this rejects a trailing newline."""
    return matches_prefix(value, rf"(?:{pattern})\z")


def capture(value: str, pattern: str, group: int = 1) -> str:
    """Extract a capture group from a prefix match, or an empty string if there is no match."""
    anchored = text(r"\A" + pattern)
    return f"regexp_extract({value}, {anchored}, {group})"


def cast_unless(value: str, null_marker: str, dtype: str) -> str:
    """Cast a string to `dtype`, returning null if it equals `null_marker` or the cast fails.

    A failed cast throws internally, which is expensive, so the common null marker is checked first.
    """
    return f"try_cast(nullif({value}, {text(null_marker)}) AS {dtype})"


def to_unsigned(value: str, dtype: str = "bigint", maximum: int | None = None) -> str:
    """Parse ASCII digits as an unsigned number that fits `dtype` and does not exceed `maximum`."""
    cast_expr = f"try_cast({value} AS {dtype})"
    range_check = "" if maximum is None else f" AND {cast_expr} <= {maximum}"
    return f"if({matches(value, DIGITS)}{range_check}, {cast_expr}, NULL)"


def to_decimal(value: str, dtype: str) -> str:
    """Parse digits with an optional minus sign and decimal point, rounding half up to `dtype`."""
    return _cast_if_matches(value, _SIGNED_DECIMAL, dtype)


def to_date(value: str) -> str:
    """Parse a valid calendar date in YYYY-MM-DD format."""
    return _cast_if_matches(value, f"(?!0000){DATE}", "date")


def to_timestamp(value: str) -> str:
    """Parse a valid YYYY-MM-DD HH:MM:SS string as a timestamp without time zone."""
    return _cast_if_matches(value, f"(?!0000){DATE} {TIME}", "timestamp_ntz")


def _cast_if_matches(value: str, pattern: str, dtype: str) -> str:
    return f"if({matches(value, pattern)}, try_cast({value} AS {dtype}), NULL)"


def format_boolean(flag: str) -> str:
    """Format a boolean as TRUE or FALSE."""
    return f"CASE WHEN {flag} THEN 'TRUE' WHEN NOT {flag} THEN 'FALSE' END"


def quote(value: str) -> str:
    """Wrap a string in double quotes, escaping embedded quotes by doubling them."""
    return f"concat({_QUOTE}, replace({value}, {_QUOTE}, {_TWO_QUOTES}), {_QUOTE})"


def unquote(field: str) -> str:
    """Return the unescaped value of a well-formed CSV field, quoted or unquoted."""
    unescaped = (
        f"replace(substr({field}, 2, length({field}) - 2), {_TWO_QUOTES}, {_QUOTE})"
    )
    return f"if(startswith({field}, {_QUOTE}), {unescaped}, {field})"


def split_csv(line: str, num_fields: int) -> str:
    """Split a CSV line into exactly `num_fields` well-formed fields, or return null.

    Quotes are preserved. Spark's CSV reader repairs malformed quoting, but such lines must be
    rejected in lookup files.
    """
    is_well_formed = matches(line, ",".join([_CSV_FIELD] * num_fields))
    field_pattern = text(f"({_CSV_FIELD}),")
    return f"if({is_well_formed}, regexp_extract_all({line} || ',', {field_pattern}), NULL)"
