"""Map IP addresses to their network (autonomous system) and ISP."""

from pyspark.sql import DataFrame

from throttlescope.operators.frames import aggregate, with_columns, project
from throttlescope.operators.joins import (
    dimension_join,
    lookup_join,
    anti_join_existing,
)


def get_address_networks(ip_as: DataFrame) -> DataFrame:
    """Select each address's registry record, aliasing `country_code` to `country_code_as`."""
    return project(
        ip_as, "ip", "as_number", "alloc_date", country_code_as="country_code"
    )


def attach_isp(df: DataFrame, asn_map: DataFrame, isp_names: DataFrame) -> DataFrame:
    """Look up `isp_id` and `isp_name` by `as_number`, dropping unmatched rows."""
    return dimension_join(dimension_join(df, asn_map, "as_number"), isp_names, "isp_id")


def address_isps(
    ip_as: DataFrame, asn_map: DataFrame, isp_names: DataFrame
) -> DataFrame:
    """Return the network and ISP of each address with a known ISP.

    Resolving these lookups per address means the much larger tests table needs only one join.
    """
    return attach_isp(get_address_networks(ip_as), asn_map, isp_names)


def attach_network(
    tests: DataFrame,
    addresses: DataFrame,
    how: str = "inner",
    day: str = "date(date_test)",
) -> DataFrame:
    """Join tests to the output of `get_address_networks` or `address_isps` and add `allocated`.

    The flag is true if the network is known to have existed on the `day` of the test. Before the
    allocation date, the address may have belonged to another ISP.
    """
    joined = lookup_join(tests, addresses, "ip", how)
    return with_columns(joined, allocated=f"coalesce({day} >= alloc_date, false)")


def find_new_addresses(tests: DataFrame, known_addresses: DataFrame) -> DataFrame:
    """Return the distinct addresses in `tests` that are missing from `known_addresses`."""
    return anti_join_existing(tests.select("ip").distinct(), known_addresses, ["ip"])


def find_pending_lookups(
    history: DataFrame, new_tests: DataFrame, ip_as: DataFrame
) -> DataFrame:
    """Return addresses that still need a registry lookup; `is_retry` marks those in `history`."""
    candidates = project(history, "ip", is_retry=True).union(
        project(new_tests, "ip", is_retry=False)
    )
    return anti_join_existing(
        aggregate(candidates, ["ip"], is_retry="max(is_retry)"), ip_as, ["ip"]
    )
