"""Fast approximate aggregations. Each task shuffles one small sketch per group, not raw values."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from throttlescope.functions.measures import CAPACITIES, MEASURES
from throttlescope.functions.syntax import explode_records, alias_expressions, text
from throttlescope.operators.frames import with_columns, project

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# HyperLogLog distinct counts use 2^14 registers, for a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def approx_deciles(
    tests: DataFrame, by: str, measures: Mapping[str, str] = MEASURES
) -> DataFrame:
    """Compute approximate deciles of each measure per group and overall (with a null group key).

    Each decile is an observed value. The count, minimum and maximum are exact.
    """
    percentiles = ", ".join(f"0.{decile}D" for decile in range(1, 10))
    aggs = {}
    for name in measures:
        percentile_expr = (
            f"percentile_approx({name}, array({percentiles}), {QUANTILE_ACCURACY})"
        )
        aggs[f"{name}_n"] = f"count({name})"
        aggs[f"{name}_deciles"] = (
            f"concat(array(min({name})), {percentile_expr}, array(max({name})))"
        )
    group_stats = (
        project(tests, by, **measures)
        .rollup(by)
        .agg(*map(expr, alias_expressions(aggs)))
    )
    measures_expr = explode_records(
        {"measure": text(name), "n": f"{name}_n", "deciles": f"{name}_deciles"}
        for name in measures
    )
    exploded_deciles = project(
        project(group_stats, by, measures_expr),
        "*",
        "posexplode(deciles) AS (decile, value)",
    )
    return project(exploded_deciles, by, "measure", "decile", "n", "value")


def approx_capacity_trend(geolocated_tests: DataFrame) -> DataFrame:
    """Count tests and estimate distinct addresses and median capacities per country and year.

    Rows with a null year cover all years.
    """
    median_aggs = {
        f"median_{side}capacity": f"""CAST(
            percentile_approx({capacity_expr}, 0.5D, {QUANTILE_ACCURACY}) AS decimal(10,2))"""
        for side, capacity_expr in CAPACITIES.items()
    }
    aggs = {
        "n_tests": "count(*)",
        "approx_ips": f"hll_sketch_estimate(hll_sketch_agg(ip, {DISTINCT_SKETCH_BITS}))",
        **median_aggs,
    }
    tests = with_columns(
        geolocated_tests.filter("country_code IS NOT NULL"), year="year(date_test)"
    )
    group_keys = ["country_code", "year"]
    return tests.groupingSets([group_keys, ["country_code"]], *group_keys).agg(
        *map(expr, alias_expressions(aggs))
    )
