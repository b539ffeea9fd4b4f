"""Incrementally update result tables from a stream of tests. Each batch writes only its changes."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from throttlescope.operators import grid, rates, reliability
from throttlescope.operators.frames import (
    aggregate,
    conform_to_schema,
    with_columns,
    deduplicate_by_key,
    project,
)
from throttlescope.operators.geo import locate_country
from throttlescope.operators.joins import lookup_join, narrowed
from throttlescope.operators.quality import (
    ABSURD,
    DOUBTFUL,
    grade_quality,
    filter_plausible,
)
from throttlescope.plans import quarantine
from throttlescope.runtime import run_concurrently, staged
from throttlescope.schemas import COUNTRY_RATES, DIRECTIONS
from throttlescope.sources import batches
from throttlescope.sources.store import Run, Store, Table
from throttlescope.streaming.triggers import make_idempotent_batch_handler, start_stream

LIVE_COUNTRY_RATES = Table("live_country_rates", COUNTRY_RATES)
LIVE_TOTALS = Table(
    "live_country_totals", {**grid.COUNTRY_SCHEMA, **grid.TOTALS_SCHEMA}
)

# Compact a table after this many batches to keep its file count bounded.
MERGE_EVERY = 64

# Changelog with one row per update to an IP address. Use `frequent_testers` for the latest state.
FREQUENT_TESTERS = Table(
    "frequent_testers",
    {
        "ip": "string",
        "n_tests": "bigint",
        "n_true": "bigint",
        "n_false": "bigint",
        "error_rate": "double",
        "label": "boolean",
        "last_test": "timestamp_ntz",
    },
    cumulative=True,
)

# Store counts rather than rates, since counts are additive across batches.
_DAILY_COUNTS = {
    "n_tests": "count(*)",
    "n_doubtful": f"count_if(data_quality = {DOUBTFUL})",
    "n_absurd": f"count_if(data_quality = {ABSURD})",
    "up_shaped": "count_if(data_quality IS NULL AND upshaper)",
    "up_unshaped": "count_if(data_quality IS NULL AND NOT upshaper)",
    "down_shaped": "count_if(data_quality IS NULL AND downshaper)",
    "down_unshaped": "count_if(data_quality IS NULL AND NOT downshaper)",
}
DAILY_COUNTS = Table(
    "daily_counts", {"test_date": "date", **dict.fromkeys(_DAILY_COUNTS, "bigint")}
)


def track_country_rates(
    store: Store, tests: DataFrame, country_ranges: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update `LIVE_COUNTRY_RATES` to match the batch result over all tests received so far.

    The streaming state is a few running sums per IP address. For each updated address, a
    micro-batch retracts the previous rates from the country totals and adds the new ones.
    """

    def apply_changelog(run: Run, changelog_df: DataFrame) -> None:
        sums_df = rates.merge_sums(changelog_df, ["ip", "sign"]).filter(
            "number_tests > 0"
        )
        geolocated_df = locate_country(
            rates.compute_rates_from_sums(sums_df), country_ranges
        )
        deltas_df = grid.sum_address_rates(geolocated_df, list(grid.COUNTRY_SCHEMA))
        totals_df = grid.merge_totals(
            store.read(LIVE_TOTALS), deltas_df, list(grid.COUNTRY_SCHEMA)
        )
        run.save(
            LIVE_COUNTRY_RATES,
            grid.country_results(run.write(LIVE_TOTALS, totals_df), by=()),
        )

    name = LIVE_COUNTRY_RATES.name
    process_batch = make_idempotent_batch_handler(store, name, apply_changelog)
    return start_stream(
        _build_sums_changelog(filter_plausible(tests)),
        store,
        name,
        process_batch,
        every,
        "update",
    )


def _build_sums_changelog(tests: DataFrame) -> DataFrame:
    """Build rows that aggregate to each updated IP's new (`sign` 1) and previous (`sign` -1) sums.

    Spark emits only the new sums, so the previous ones are derived by subtracting the batch's tests.
    """
    running_sums_df = with_columns(
        rates.sum_tests(tests, ["ip"]), sign="explode(array(-1, 1))"
    )
    negated_exprs = {name: f"-{expr}" for name, expr in rates.SINGLE_TEST_SUMS.items()}
    retractions_df = project(tests, "ip", **negated_exprs, sign=-1)
    return running_sums_df.unionByName(retractions_df, allowMissingColumns=True)


def track_frequent_testers(
    store: Store,
    tests: DataFrame,
    address_isps_df: DataFrame,
    every: str | None = None,
    min_tests: int = reliability.MIN_TESTS,
) -> StreamingQuery:
    """Maintain verdict counts for frequent testers with a known ISP, read by `frequent_testers`.

    Each micro-batch contains the new totals of the updated IP addresses, so replays are idempotent.
    """

    def process_batch(changed: DataFrame, _batch_id: int) -> None:
        counts_df = with_columns(changed, n_true="either_true", n_false="either_false")
        with (
            staged(
                with_columns(counts_df, **reliability.MAJORITY_VOTE_EXPRS)
            ) as labeled_df,
            narrowed(address_isps_df.select("ip"), labeled_df, "ip") as isp_ips_df,
            store.run() as run,
        ):
            _store_counts(run, lookup_join(labeled_df, isp_ips_df, "ip", "left_semi"))

    testers_df = reliability.find_frequent_testers(filter_plausible(tests), min_tests)
    return start_stream(
        testers_df, store, FREQUENT_TESTERS.name, process_batch, every, "update"
    )


def frequent_testers(store: Store) -> DataFrame:
    """Return the latest verdict counts for each frequent tester."""
    return _get_latest_counts(store.read(FREQUENT_TESTERS))


def _store_counts(run: Run, changed: DataFrame) -> None:
    if len(run.store.versions(FREQUENT_TESTERS.name)) < MERGE_EVERY:
        run.save(FREQUENT_TESTERS, changed)
    else:
        changelog_df = run.store.read(FREQUENT_TESTERS).union(
            conform_to_schema(changed, FREQUENT_TESTERS.columns)
        )
        run.replace(FREQUENT_TESTERS, _get_latest_counts(changelog_df))


def _get_latest_counts(changelog_df: DataFrame) -> DataFrame:
    return deduplicate_by_key(
        with_columns(changelog_df, age="-n_tests"), ["ip"], ["age"]
    ).drop("age")


def track_daily_shaping(
    store: Store, batch_lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Aggregate streaming CSV lines for `read_daily_shaping` and quarantine invalid lines."""

    def process_lines(run: Run, lines_df: DataFrame) -> None:
        rejects_df = quarantine.line_rejects(batches.parse_lines(lines_df))
        run_concurrently(
            store.spark,
            lambda: _add_daily_counts(run, batches.parse_valid_tests(lines_df)),
            lambda: quarantine.add_rejects(run, rejects_df),
        )

    name = DAILY_COUNTS.name
    return start_stream(
        batch_lines,
        store,
        name,
        make_idempotent_batch_handler(store, name, process_lines),
        every,
    )


def _add_daily_counts(run: Run, tests: DataFrame) -> None:
    graded_df = with_columns(grade_quality(tests), test_date="date(date_test)")
    batch_counts_df = aggregate(graded_df, ["test_date"], **_DAILY_COUNTS)
    combined_df = run.store.read(DAILY_COUNTS).unionByName(batch_counts_df)
    sum_exprs = {name: f"sum({name})" for name in _DAILY_COUNTS}
    run.write(DAILY_COUNTS, aggregate(combined_df, ["test_date"], **sum_exprs))


def read_daily_shaping(store: Store) -> DataFrame:
    """Return daily test counts by quality grade, with shaping rates for the plausible tests."""
    rate_exprs = {
        f"{direction}_shape_rate": f"try_divide({direction}_shaped, {direction}_shaped + {direction}_unshaped)"
        for direction in DIRECTIONS
    }
    daily_counts_df = store.read(DAILY_COUNTS)
    return project(
        daily_counts_df, "test_date", "n_tests", "n_doubtful", "n_absurd", **rate_exprs
    )
