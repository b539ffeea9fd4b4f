"""Shared input DataFrames and helpers for the named queries."""

import logging
import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from throttlescope.operators import enrich, geo, networks, quality
from throttlescope.operators.joins import lookup_join
from throttlescope.plans.adoption import import_lookup_tables
from throttlescope.plans.warehouse import Geography
from throttlescope.runtime import make_temp_path
from throttlescope.sources import feeds
from throttlescope.sources.store import Store
from throttlescope.sources.tables import Tables

log = logging.getLogger(__name__)

AS_OF_VARIABLE = "THROTTLESCOPE_AS_OF"


def resolve_as_of(as_of: datetime | None = None) -> datetime:
    """Return the reference time for trailing periods: `as_of`, else `AS_OF_VARIABLE`, else now."""
    env_value = os.environ.get(AS_OF_VARIABLE)
    return as_of or (
        datetime.fromisoformat(env_value) if env_value else datetime.now(UTC)
    )


def create_temp_store(spark: SparkSession) -> Store:
    """Create an empty store in the cluster's shared folder for a single query's output."""
    store = Store(spark, make_temp_path(spark, "store"))
    log.info("writing to the store %s", store.root)
    return store


class Inputs(Tables):
    """A folder of input tables, with helpers for commonly derived DataFrames."""

    def graded_tests(self) -> DataFrame:
        return quality.grade_quality(self["probe_tests"])

    def plausible_tests(self) -> DataFrame:
        """Return the tests that are not graded doubtful or absurd."""
        return quality.filter_plausible(self["probe_tests"])

    def isp_tables(self) -> tuple[DataFrame, DataFrame]:
        return self["asn_map"], self["isp_names"]

    def address_isps(self) -> DataFrame:
        return networks.address_isps(self["ip_as"], *self.isp_tables())

    def geography(self) -> Geography:
        return Geography(self["country_ranges"], self["time_zones"])

    def stored_geography(self, store: Store) -> Geography:
        """Load `geography` through a store, so it is prepared once and reused across ingests."""
        import_lookup_tables(store, self, [feeds.COUNTRY_RANGES, feeds.TIME_ZONES])
        return Geography.stored_in(store)

    def city_tables(self) -> tuple[DataFrame, ...]:
        """Load the downloaded city blocks, city locations and regions."""
        return tuple(
            map(self.edition, (feeds.CITY_BLOCKS, feeds.CITY_LOCATIONS, feeds.REGIONS))
        )

    def with_isp(self, df: DataFrame) -> DataFrame:
        """Join tests or IP addresses to their ISP, dropping unmatched rows."""
        return lookup_join(df, self.address_isps(), "ip")

    def with_country(self, df: DataFrame) -> DataFrame:
        return geo.locate_country(df, self["country_ranges"])

    def with_city(self, df: DataFrame) -> DataFrame:
        return geo.locate_city(self.with_country(df), *self.city_tables())

    def report_tests(self) -> DataFrame:
        """Return the tests used in reports: plausible tests with a known ISP.

        Spark still pushes the filter below the join. Writing the join first lets its hot key
        detection scan only one column.
        """
        return quality.filter_plausible(self.with_isp(self["probe_tests"]))

    def located_report_tests(self) -> DataFrame:
        """Return `report_tests` with their country, looked up once per IP address."""
        addresses = self.with_country(self.address_isps())
        return quality.filter_plausible(
            lookup_join(self["probe_tests"], addresses, "ip")
        )

    def enriched(self, tests: DataFrame, how: str = "inner") -> DataFrame:
        """Apply `enrich_tests` using the IP addresses with a known ISP."""
        addresses = self.with_country(self.address_isps())
        return enrich.enrich_tests(tests, addresses, self["time_zones"], how)

    def edition(self, feed: feeds.Feed) -> DataFrame:
        """Load the newly downloaded version of a lookup table."""
        return feeds.load_feed(self["feed_lines"], feed)
