"""Model features per IP address, per ISP and per test."""

from pyspark.sql import DataFrame

from throttlescope.functions.measures import SHAPED_EITHER, to_hundredths
from throttlescope.functions.syntax import explode_records, text
from throttlescope.operators.enrich import derive_measures
from throttlescope.operators.frames import aggregate, with_columns, project
from throttlescope.operators.joins import filter_frequent_keys
from throttlescope.runtime import materialize
from throttlescope.schemas import CAPACITY_FIELDS, VERDICT_FIELDS

# An ISP is considered large if it has more tests than this.
LARGE_ISP_TEST_THRESHOLD = 1000

ADDRESS_MEANS = {
    f"mean_{column}": f"avg(double({column}))"
    for column in (*CAPACITY_FIELDS, "client_version", "sleeptime")
}

TEST_FEATURES = (*VERDICT_FIELDS, *CAPACITY_FIELDS)

PROFILE_FEATURES = (
    *TEST_FEATURES,
    "upshapingrate",
    "downshapingrate",
    "meanupburstsize",
    "meandownburstsize",
)


def build_address_features(tests: DataFrame) -> DataFrame:
    """Aggregate total, shaped and unshaped test counts and client feature means per IP address."""
    return aggregate(
        tests,
        ["ip"],
        n_tests="count(*)",
        n_shaped=f"count_if({SHAPED_EITHER})",
        n_unshaped=f"count_if(NOT {SHAPED_EITHER})",
        **ADDRESS_MEANS,
    )


def build_isp_profiles(tests: DataFrame) -> DataFrame:
    """Compute each ISP's feature means and their z-scores, excluding ISPs with any null mean."""
    # Integer sums are exact, so equal means are not made unequal by floating-point error.
    means = {
        feature: f"avg({to_hundredths(feature)}) / 100" for feature in PROFILE_FEATURES
    }
    isp_means_df = aggregate(derive_measures(tests), ["isp_name"], **means).dropna()
    unpivot_expr = explode_records(
        {"feature": text(feature), "mean": feature} for feature in PROFILE_FEATURES
    )
    window = "OVER (PARTITION BY feature)"
    return with_columns(
        project(isp_means_df, "isp_name", unpivot_expr),
        z_score=f"""CASE WHEN min(mean) {window} < max(mean) {window}
            THEN try_divide(mean - avg(mean) {window}, stddev_samp(mean) {window}) END""",
    )


def filter_large_isp_tests(
    tests: DataFrame, large_isp_threshold: int = LARGE_ISP_TEST_THRESHOLD
) -> DataFrame:
    """Return the tests of large ISPs with `TEST_FEATURES` cast to double, dropping rows with nulls.

    `tests` is scanned once and materialized, so the result is cheap to reuse.
    """
    features = {name: f"double({name})" for name in TEST_FEATURES}
    features_df = materialize(project(tests, "test_id", "isp_name", **features))
    return filter_frequent_keys(
        features_df, "isp_name", large_isp_threshold + 1
    ).dropna()
