"""Published rankings of countries and ISPs with sufficient samples, with rates as percentages."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from throttlescope.functions.syntax import explode_records, text
from throttlescope.operators.frames import with_columns, project


@dataclass(frozen=True)
class SupportThresholds:
    """Address and test counts a group must exceed to be published, and country codes to exclude."""

    addresses: int
    tests: int
    excluded_countries: tuple[str, ...]


# A1 stands for anonymous proxies and A2 for satellite providers.
COUNTRY_SUPPORT = SupportThresholds(addresses=50, tests=100, excluded_countries=("A1",))
ISP_SUPPORT = SupportThresholds(addresses=20, tests=50, excluded_countries=("A1",))
CAPACITY_SUPPORT = SupportThresholds(
    addresses=50, tests=100, excluded_countries=("A1", "A2")
)

# Shaping percentages above this threshold cannot be explained by detector errors alone.
LIKELY_SHAPING_PCT = 30

_PUBLISHED_COLUMNS = {
    "up_or_down_shape_pct": "100 * up_or_down_shape_rate",
    "up_shape_pct": "100 * up_shape_rate",
    "down_shape_pct": "100 * down_shape_rate",
    "up_speed_reduction_pct": "100 * up_speed_reduction_rate",
    "down_speed_reduction_pct": "100 * down_speed_reduction_rate",
    "number_ip": "number_ip",
    "number_tests": "number_tests",
}


def filter_support(groups: DataFrame, support: SupportThresholds) -> DataFrame:
    """Drop groups with too few samples or with a null or excluded country code."""
    conditions = [
        f"number_ip > {support.addresses}",
        f"number_tests > {support.tests}",
        "country_code IS NOT NULL",
        *(f"country_code != {text(code)}" for code in support.excluded_countries),
    ]
    return groups.filter(" AND ".join(conditions))


def build_country_ranking(
    country_rates: DataFrame, support: SupportThresholds = COUNTRY_SUPPORT
) -> DataFrame:
    """Return rates as percentages for each country with sufficient samples."""
    eligible_countries = filter_support(country_rates, support)
    return project(
        eligible_countries, "country_code", "country_name", **_PUBLISHED_COLUMNS
    )


def build_isp_ranking(
    isp_rates: DataFrame, support: SupportThresholds = ISP_SUPPORT
) -> DataFrame:
    """Rank the ISPs with sufficient samples in each country by ascending shaping rate."""
    eligible_isps = filter_support(isp_rates, support)
    # Round so that floating-point summation order cannot break ties between equal rates.
    score_expr = "round(up_or_down_shape_pct, 6)"
    return with_columns(
        project(
            eligible_isps, "country_code", "isp_id", "isp_name", **_PUBLISHED_COLUMNS
        ),
        position=f"""row_number() OVER (
            PARTITION BY country_code ORDER BY {score_expr}, isp_name, isp_id)""",
        likely_shaping=f"coalesce({score_expr} > {LIKELY_SHAPING_PCT}, false)",
    )


def apply_detector_correction(
    country_ranking: DataFrame, confusion_matrix: DataFrame
) -> DataFrame:
    """Add the detector's correction term to each shaping percentage in a country ranking."""
    pct_columns = {
        "up": "up_shape_pct",
        "down": "down_shape_pct",
        "either": "up_or_down_shape_pct",
    }
    flags_expr = explode_records(
        {"flag": text(flag), "measured_pct": pct} for flag, pct in pct_columns.items()
    )
    corrections = project(confusion_matrix, "flag", correction_pct="100 * correction")
    return project(
        project(country_ranking, "country_code", flags_expr).join(
            corrections, "flag", "left"
        ),
        "country_code",
        "flag",
        "measured_pct",
        "correction_pct",
        corrected_pct="measured_pct + correction_pct",
    )
