"""Build the denormalized table used by the open dataset and the reports."""

from pyspark.sql import DataFrame

from throttlescope.functions.measures import SHAPED_EITHER, burst_midpoint
from throttlescope.operators.frames import with_columns
from throttlescope.operators.geo import attach_time_zone, with_local_time
from throttlescope.operators.joins import lookup_join


def enrich_tests(
    tests: DataFrame, addresses: DataFrame, time_zones: DataFrame, how: str = "inner"
) -> DataFrame:
    """Enrich each test with its address attributes and local time.

    `addresses` has one geolocated row per address. Unmatched tests are dropped, or kept with null
    attributes if `how` is "left".
    """
    return with_local_time(
        lookup_join(tests, attach_time_zone(addresses, time_zones), "ip", how)
    )


def derive_measures(tests: DataFrame) -> DataFrame:
    """Add the either-direction shaping flag and the burst size midpoints."""
    return with_columns(
        tests,
        upordownshaper=SHAPED_EITHER,
        meanupburstsize=burst_midpoint("up"),
        meandownburstsize=burst_midpoint("down"),
    )
