"""Data quality audits for maintainers of the test history and lookup tables."""

from pyspark.sql import DataFrame

from throttlescope.functions.syntax import explode_records, text
from throttlescope.operators.frames import (
    aggregate,
    with_columns,
    repartition_by_size,
    project,
)
from throttlescope.operators.geo import locate_city_block, locate_country
from throttlescope.operators.joins import dimension_join, lookup_join
from throttlescope.operators.networks import get_address_networks
from throttlescope.operators.quality import (
    DEFAULT_THRESHOLDS,
    QualityThresholds,
    build_grading_rules,
)
from throttlescope.schemas import TEST_FIELDS


def compute_address_activity(tests: DataFrame) -> DataFrame:
    """Return the test count and latest test timestamp for each IP address."""
    return aggregate(tests, ["ip"], n_tests="count(*)", last_test="max(date_test)")


def compute_source_agreement(
    addresses_df: DataFrame, left_col: str, right_col: str
) -> DataFrame:
    """Count addresses and tests per pair of values from two sources, and flag whether they agree."""
    return aggregate(
        addresses_df,
        [left_col, right_col],
        agreement=f"""CASE
            WHEN {left_col} = {right_col} THEN 'same'
            WHEN {left_col} != {right_col} THEN 'different'
            ELSE 'unknown' END""",
        n_ips="count(*)",
        n_tests="sum(n_tests)",
    )


def count_country_mismatches(
    tests: DataFrame, country_ranges: DataFrame, ip_as: DataFrame
) -> DataFrame:
    """Count matches and mismatches between each address's geolocation and registry countries."""
    geolocated_df = locate_country(compute_address_activity(tests), country_ranges)
    addresses_df = lookup_join(
        geolocated_df, get_address_networks(ip_as), "ip", how="left"
    )
    return compute_source_agreement(addresses_df, "country_code", "country_code_as")


def count_city_country_mismatches(
    tests: DataFrame,
    country_ranges: DataFrame,
    city_blocks: DataFrame,
    city_locations: DataFrame,
) -> DataFrame:
    """Count country matches and mismatches between the country ranges and the city tables.

    Region lookups use the country from the ranges, so region names are wrong where the two differ.
    """
    geolocated_df = locate_country(compute_address_activity(tests), country_ranges)
    with_city_block_df = locate_city_block(geolocated_df, city_blocks)
    cities_df = project(city_locations, "loc_id", country_code_city="country_code")
    addresses_df = dimension_join(with_city_block_df, cities_df, "loc_id", how="left")
    return compute_source_agreement(addresses_df, "country_code", "country_code_city")


def count_grading_rule_matches(
    tests: DataFrame, thresholds: QualityThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count the tests matching each grading rule. A test can match several rules of both grades."""
    counts_expr = explode_records(
        {
            "data_quality": grade,
            "rule": text(name),
            "n_tests": f"count_if({condition})",
            "share": f"try_divide(count_if({condition}), count(*))",
        }
        for grade, rules in build_grading_rules(thresholds).items()
        for name, condition in rules.items()
    )
    return project(tests, counts_expr)


def find_unmapped_networks(
    tests: DataFrame, ip_as: DataFrame, asn_map: DataFrame, isp_names: DataFrame
) -> DataFrame:
    """Summarize the tests with no ISP mapping, grouped by AS number and the lookup that failed."""
    networks_df = project(ip_as, "ip", "as_number", looked_up=True)
    isps_df = project(isp_names, "isp_id", listed=True)
    addresses_df = lookup_join(
        compute_address_activity(tests), networks_df, "ip", how="left"
    )
    addresses_df = dimension_join(addresses_df, asn_map, "as_number", how="left")
    addresses_df = dimension_join(addresses_df, isps_df, "isp_id", how="left")
    unmapped_df = with_columns(
        addresses_df.filter("listed IS NULL"),
        reason="""CASE
            WHEN looked_up IS NULL THEN 'no_lookup'
            WHEN as_number IS NULL THEN 'no_network'
            WHEN isp_id IS NULL THEN 'no_isp'
            ELSE 'no_isp_row' END""",
    )
    return aggregate(
        unmapped_df,
        ["reason", "as_number"],
        n_ips="count(*)",
        n_tests="sum(n_tests)",
        last_test="max(last_test)",
    )


def drop_duplicate_tests(tests: DataFrame) -> DataFrame:
    """Deduplicate tests, keeping the lowest `test_id` and counting how often each was loaded."""
    # Duplicates are rare, so map-side aggregation would only buffer entire input splits.
    repartitioned_df = repartition_by_size(tests, *TEST_FIELDS)
    deduplicated_df = aggregate(
        repartitioned_df, TEST_FIELDS, test_id="min(test_id)", n_copies="count(*)"
    )
    return project(deduplicated_df, "test_id", *TEST_FIELDS, "n_copies")
