"""Country, city, local time, network and ISP lookups for IP addresses and tests."""

from pyspark.sql import DataFrame, SparkSession

from throttlescope.operators import geo, networks
from throttlescope.operators.frames import project
from throttlescope.plans import lookups
from throttlescope.plans.warehouse import Geography
from throttlescope.queries.inputs import Inputs, create_temp_store
from throttlescope.runtime import checkpoint, materialize
from throttlescope.sources import batches, feeds, whois


def locate_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric value and country of each tested IP address."""
    inputs = Inputs(spark, data_dir)
    return inputs.with_country(inputs["probe_tests"].select("ip").distinct())


def locate_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the country, city and region of each tested IP address."""
    inputs = Inputs(spark, data_dir)
    geolocated = inputs.with_city(inputs["probe_tests"].select("ip").distinct())
    return geolocated.drop("ip_num", "country_name")


def attach_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each test's timestamp to local time in the client's country."""
    inputs = Inputs(spark, data_dir)
    tests = geo.attach_local_time(
        inputs.with_country(inputs["probe_tests"]), inputs["time_zones"]
    )
    return project(tests, "test_id", "country_code", "timezone", "local_date_test")


def attach_isp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test's network and ISP, where known, and its allocation status at test time."""
    inputs = Inputs(spark, data_dir)
    tests = networks.attach_network(inputs["probe_tests"], inputs.address_isps())
    isp_columns = ("as_number", "country_code_as", "isp_id", "isp_name")
    return project(tests, "test_id", *isp_columns, "allocated")


def new_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP addresses in the CSV batches that are not in the history."""
    inputs = Inputs(spark, data_dir)
    known_ips = inputs["probe_tests"].select("ip").distinct()
    return networks.find_new_addresses(
        batches.parse_valid_tests(inputs["batch_lines"]), known_ips
    )


def update_ip_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geolocate the history, then new batches with new ranges, and return the stored countries."""
    addresses = _run_two_location_updates(Inputs(spark, data_dir), cities=())
    return project(
        addresses, "ip", "country_code", "country_name", "first_run", "located_run"
    )


def update_ip_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `update_ip_locations`, but also store and return cities and regions."""
    inputs = Inputs(spark, data_dir)
    cities = tuple(map(materialize, inputs.city_tables()))
    return _run_two_location_updates(inputs, cities).drop("located_run")


def parse_whois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the saved WHOIS responses into one network record per IP address."""
    return whois.parse_whois(Inputs(spark, data_dir)["whois_lines"])


def merge_whois_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert WHOIS records for IP addresses without a network, and return the stored networks."""
    inputs = Inputs(spark, data_dir)
    store = create_temp_store(spark)
    lookups.import_networks(store, inputs["ip_as"])
    return lookups.merge_whois_replies(store, inputs["whois_lines"])


def pending_as_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the new and historical IP addresses that need a WHOIS lookup."""
    inputs = Inputs(spark, data_dir)
    new_tests = batches.parse_valid_tests(inputs["batch_lines"])
    pending = networks.find_pending_lookups(
        inputs["probe_tests"], new_tests, inputs["ip_as"]
    )
    requested = checkpoint(pending)
    with create_temp_store(spark).run() as run:
        lookups.request_lookups(run, requested)
    return requested


def _run_two_location_updates(
    inputs: Inputs, cities: tuple[DataFrame, ...]
) -> DataFrame:
    store = create_temp_store(inputs.spark)
    time_zones = inputs["time_zones"]
    current_geo = Geography(inputs["country_ranges"], time_zones, cities)
    new_geo = Geography(inputs.edition(feeds.COUNTRY_RANGES), time_zones, cities)
    lookups.update_locations(store, inputs["probe_tests"], current_geo)
    return lookups.update_locations(
        store, batches.parse_valid_tests(inputs["batch_lines"]), new_geo
    )
