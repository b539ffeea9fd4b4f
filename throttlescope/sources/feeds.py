"""Load the seven CSV lookup feeds. Invalid lines are rejected without failing the load."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from throttlescope import schemas
from throttlescope.functions import parsing
from throttlescope.functions.addresses import MAX_UINT32
from throttlescope.functions.syntax import any_of, text
from throttlescope.operators.frames import (
    with_columns,
    create_empty_df,
    deduplicate_by_key,
    filter_without_pushdown,
    project,
)
from throttlescope.sources.folders import Folder
from throttlescope.sources.lines import read_lines
from throttlescope.sources.store import Table


@dataclass(frozen=True)
class Feed:
    """The layout of a lookup file and its target table.

    Lines missing a `required` field are rejected. Rows are deduplicated by `key`, keeping the one
    with the lowest `precedence`. If `quoted` is false, quotes are treated as literal characters
    and extra fields are ignored. `field_order` defaults to the table's column order.
    """

    table: Table
    required: tuple[str, ...]
    key: tuple[str, ...]
    precedence: str = "line_no"
    preamble_lines: int = 0
    quoted: bool = True
    field_order: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return self.table.name


COUNTRY_RANGES = Feed(
    Table("country_ranges", schemas.COUNTRY_RANGES),
    required=("begin_ip_num", "end_ip_num"),
    key=("begin_ip_num", "end_ip_num"),
)
CITY_BLOCKS = Feed(
    Table("city_blocks", schemas.CITY_BLOCKS),
    required=("begin_ip_num", "end_ip_num", "loc_id"),
    key=("begin_ip_num",),
    preamble_lines=2,
)
CITY_LOCATIONS = Feed(
    Table("city_locations", schemas.CITY_LOCATIONS),
    required=("loc_id",),
    key=("loc_id",),
    preamble_lines=2,
)
REGIONS = Feed(
    Table("regions", schemas.REGIONS),
    required=("country_code", "region_code"),
    key=(),
    field_order=("country_code", "region_code", "region_name"),
)
ASN_MAP = Feed(
    Table("asn_map", schemas.ASN_MAP),
    required=("isp_id", "as_number"),
    key=("as_number",),
    precedence="isp_id",
    quoted=False,
    field_order=("isp_id", "as_number"),
)
ISP_NAMES = Feed(
    Table("isp_names", schemas.ISP_NAMES),
    required=("isp_id",),
    key=("isp_id",),
    quoted=False,
)
TIME_ZONES = Feed(
    Table("time_zones", schemas.TIME_ZONES),
    required=("zone_id",),
    key=("zone_id",),
    preamble_lines=2,
)

GEO_FEEDS = (COUNTRY_RANGES, CITY_BLOCKS, CITY_LOCATIONS, REGIONS)
ISP_FEEDS = (ASN_MAP, ISP_NAMES)
ALL_FEEDS = (*GEO_FEEDS, *ISP_FEEDS, TIME_ZONES)

_UINT32_FIELDS = ("begin_ip_num", "end_ip_num", "as_number", "isp_id")


def list_feeds(spark: SparkSession, folder: str) -> list[Feed]:
    """Return the feeds that have a `<name>.csv` file in the folder."""
    file_names = Folder(spark, folder).names()
    return [feed for feed in ALL_FEEDS if f"{feed.name}.csv" in file_names]


def read_feed_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lookup files in a folder as `feed`, `line_no` and `line` columns."""
    paths = [f"{folder}/{feed.name}.csv" for feed in list_feeds(spark, folder)]
    if not paths:
        return create_empty_df(spark, schemas.FEED_LINES)
    feed_expr = "substring_index(file_name, '.', 1) AS feed"
    return project(read_lines(spark, *paths), feed_expr, "line_no", "line")


def load_feed(feed_lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed into its typed table, deduplicated by key."""
    return deduplicate_feed(parse_valid_lines(feed_lines_df, feed), feed)


def parse_valid_lines(feed_lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Return `line_no` and the typed fields of each valid line in the feed."""
    names = feed.field_order or tuple(feed.table.columns)
    exprs = {
        "fields": (
            parsing.split_csv("line", len(names)) if feed.quoted else "split(line, ',')"
        )
    }
    reject_conditions = [f"get(fields, {len(names) - 1}) IS NULL"]
    for index, name in enumerate(names):
        field = f"get(fields, {index})"
        exprs[f"{name}_text"] = (
            f"nullif({parsing.unquote(field) if feed.quoted else field}, '')"
        )
        exprs[name] = _cast_field(name, feed.table.columns[name])
        expects_value = "true" if name in feed.required else f"{name}_text IS NOT NULL"
        reject_conditions.append(f"{expects_value} AND {name} IS NULL")
    lines_df = feed_lines_df.filter(
        f"feed = {text(feed.name)} AND NOT {is_preamble(feed)}"
    )
    return filter_without_pushdown(
        with_columns(lines_df, **exprs),
        f"NOT {any_of(reject_conditions)}",
        ["line_no", *names],
    )


def is_preamble(feed: Feed) -> str:
    return f"(line_no BETWEEN 1 AND {feed.preamble_lines})"


def deduplicate_feed(valid_df: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate `parse_valid_lines` output by the feed's key, if any, and select its columns."""
    if feed.key:
        valid_df = deduplicate_by_key(valid_df, feed.key, [feed.precedence])
    return project(valid_df, *feed.table.columns)


def _cast_field(name: str, dtype: str) -> str:
    raw_col = f"{name}_text"
    if dtype == "string":
        return raw_col
    if dtype.startswith("decimal"):
        return parsing.to_decimal(raw_col, dtype)
    return parsing.to_unsigned(
        raw_col, dtype, MAX_UINT32 if name in _UINT32_FIELDS else None
    )
