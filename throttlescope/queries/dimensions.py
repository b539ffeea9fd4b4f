"""Queries that load downloaded lookup files and refresh the stored dimension tables."""

from pyspark.sql import DataFrame, SparkSession

from throttlescope.operators import editions
from throttlescope.plans import adoption, dimensions
from throttlescope.plans.warehouse import read_isp_tables
from throttlescope.queries.inputs import Inputs, create_temp_store
from throttlescope.sources import feeds


def init_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a store from the seven lookup files and return a load summary of all lines."""
    return dimensions.init_warehouse(
        create_temp_store(spark), Inputs(spark, data_dir)["feed_lines"]
    )


def refresh_geo_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the geolocation tables and return the changes to each country range."""
    inputs = Inputs(spark, data_dir)
    store = create_temp_store(spark)
    adoption.import_lookup_tables(store, inputs, [feeds.COUNTRY_RANGES])
    previous_ranges = store.read(feeds.COUNTRY_RANGES.table)
    dimensions.refresh_dimensions(store, inputs["feed_lines"], feeds.GEO_FEEDS)
    return editions.diff_country_ranges(
        previous_ranges, store.read(feeds.COUNTRY_RANGES.table)
    )


def refresh_isp_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the ISP tables and return the changes to each network."""
    inputs = Inputs(spark, data_dir)
    store = create_temp_store(spark)
    adoption.import_lookup_tables(store, inputs, feeds.ISP_FEEDS)
    previous_tables = read_isp_tables(store)
    dimensions.refresh_dimensions(store, inputs["feed_lines"], feeds.ISP_FEEDS)
    return editions.diff_isp_maps(previous_tables, read_isp_tables(store))


def read_country_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the downloaded IP ranges for each country."""
    return Inputs(spark, data_dir).edition(feeds.COUNTRY_RANGES)


def read_city_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the downloaded IP blocks and their location IDs."""
    return Inputs(spark, data_dir).edition(feeds.CITY_BLOCKS)


def read_city_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the downloaded city, region and coordinates for each location ID."""
    return Inputs(spark, data_dir).edition(feeds.CITY_LOCATIONS)


def read_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the downloaded region names for each country."""
    return Inputs(spark, data_dir).edition(feeds.REGIONS)


def read_asn_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the downloaded ASN-to-ISP mapping, keeping the lowest ISP ID for each ASN."""
    return Inputs(spark, data_dir).edition(feeds.ASN_MAP)


def read_isp_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the downloaded ISP names without normalizing them."""
    return Inputs(spark, data_dir).edition(feeds.ISP_NAMES)


def read_time_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the downloaded time zones for each country."""
    return Inputs(spark, data_dir).edition(feeds.TIME_ZONES)
