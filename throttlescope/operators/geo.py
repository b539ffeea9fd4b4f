"""IP geolocation and local time conversion."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from throttlescope.functions.addresses import ip_to_int
from throttlescope.operators.frames import (
    aggregate,
    with_columns,
    deduplicate_by_key,
    project,
)
from throttlescope.operators.intervals import range_lookup
from throttlescope.operators.joins import dimension_join

_COUNTRY_COLUMNS = ("country_code", "country_name")

# Converting to a time zone unknown to the JVM would fail the job. The JVM's list includes some
# non-IANA names and omits a few IANA names that Spark supports.
_JVM_ZONES = (
    "split(btrim(reflect('java.time.ZoneId', 'getAvailableZoneIds'), '[]'), ', ')"
)
_VALID_ZONE_CONDITION = f"""
    array_contains({_JVM_ZONES}, timezone) AND NOT startswith(timezone, 'SystemV/')
    OR timezone IN ('EST', 'GMT+0', 'GMT-0', 'HST', 'MST')"""


def locate_country(rows: DataFrame, country_ranges: DataFrame) -> DataFrame:
    """Add `ip_num`, `country_code` and `country_name` for each `ip`, keeping unmatched rows."""
    return range_lookup(_with_ip_num(rows), country_ranges, _COUNTRY_COLUMNS)


def fill_country(rows: DataFrame, country_ranges: DataFrame) -> DataFrame:
    """Where `country_code` is null, backfill the code and name from the matching range, if any."""
    ranges = with_columns(country_ranges, found="struct(country_code, country_name)")
    joined = range_lookup(_with_ip_num(rows), ranges, ["found"])
    return _fill_from_match(
        joined, rows.columns, _COUNTRY_COLUMNS, gap="country_code IS NULL"
    )


def fill_city(
    rows: DataFrame,
    city_blocks: DataFrame,
    city_locations: DataFrame,
    regions: DataFrame,
) -> DataFrame:
    """Backfill missing values in the `locate_city` columns, leaving unmatched rows unchanged."""
    blocks = with_columns(city_blocks, found="struct(loc_id)")
    joined = range_lookup(_with_ip_num(rows), blocks, ["found"])
    rows = _fill_from_match(joined, rows.columns, ["loc_id"], gap="loc_id IS NULL")
    cities = project(city_locations, "loc_id", found="struct(city_name, region_code)")
    joined = dimension_join(rows, cities, "loc_id", how="left")
    is_incomplete = "city_name IS NULL OR region_code IS NULL"
    rows = _fill_from_match(
        joined, rows.columns, ["city_name", "region_code"], gap=is_incomplete
    )
    with_region = attach_region(
        rows.withColumnRenamed("region_name", "known_name"), regions
    )
    other_columns = rows.drop("region_name").columns
    return project(
        with_region, *other_columns, region_name="coalesce(known_name, region_name)"
    )


def _fill_from_match(
    joined: DataFrame, columns: list[str], fill_columns: Sequence[str], gap: str
) -> DataFrame:
    """Set `fill_columns` from the `found` struct where it is non-null and the `gap` predicate holds."""
    should_fill = f"found IS NOT NULL AND ({gap})"
    expressions = (
        f"if({should_fill}, found.{c}, {c}) AS {c}" if c in fill_columns else c
        for c in columns
    )
    return project(joined, *expressions)


def _with_ip_num(rows: DataFrame) -> DataFrame:
    return with_columns(rows, ip_num=ip_to_int("ip"))


def locate_city_block(geolocated: DataFrame, city_blocks: DataFrame) -> DataFrame:
    """Add the `loc_id` of the block that contains each row's `ip_num`."""
    return range_lookup(geolocated, city_blocks, ["loc_id"])


def attach_city(rows: DataFrame, city_locations: DataFrame) -> DataFrame:
    """Add `city_name` and `region_code` by joining on `loc_id`."""
    cities = project(city_locations, "loc_id", "city_name", "region_code")
    return dimension_join(rows, cities, "loc_id", how="left")


def attach_region(rows: DataFrame, regions: DataFrame) -> DataFrame:
    """Add `region_name` by country and region code, using the first listed name for duplicates."""
    unique_regions = deduplicate_by_key(
        regions, ["country_code", "region_code"], ["line_no"]
    )
    region_names = project(
        unique_regions, "region_code", "region_name", region_country="country_code"
    )
    same_country = "country_code = region_country"
    return dimension_join(rows, region_names, "region_code", "left", same_country).drop(
        "region_country"
    )


def locate_city(
    geolocated: DataFrame,
    city_blocks: DataFrame,
    city_locations: DataFrame,
    regions: DataFrame,
) -> DataFrame:
    """Add location, city and region to the output of `locate_country`."""
    with_city = attach_city(locate_city_block(geolocated, city_blocks), city_locations)
    return attach_region(with_city, regions)


def attach_time_zone(rows: DataFrame, time_zones: DataFrame) -> DataFrame:
    """Add the `timezone` of each row's country: the valid zone with the lowest ID, or null."""
    valid_zones = time_zones.filter(_VALID_ZONE_CONDITION)
    country_zones = aggregate(
        valid_zones, ["country_code"], timezone="min_by(timezone, zone_id)"
    )
    return dimension_join(rows, country_zones, "country_code", how="left")


def with_local_time(tests: DataFrame) -> DataFrame:
    """Add `local_date_test`, the wall-clock time in each test's `timezone`."""
    return with_columns(
        tests, local_date_test="convert_timezone('UTC', timezone, date_test)"
    )


def attach_local_time(geolocated_tests: DataFrame, time_zones: DataFrame) -> DataFrame:
    """Add `timezone` and `local_date_test` to tests that have a `country_code`."""
    return with_local_time(attach_time_zone(geolocated_tests, time_zones))
