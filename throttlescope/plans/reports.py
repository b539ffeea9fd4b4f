"""Build the output tables for the standard and extended reports.

Each report is written in a single store run, so its tables are replaced together and reflect the
same snapshot of the history. Visualization is left to other tools.
"""

from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame

from throttlescope.functions.syntax import explode_records, text
from throttlescope.operators import (
    association,
    comparison,
    densities,
    league,
    rates,
    reliability,
    summaries,
    timeline,
)
from throttlescope.operators.frames import with_columns, project
from throttlescope.operators.joins import lookup_join
from throttlescope.operators.networks import address_isps
from throttlescope.operators.quality import (
    PERIODS,
    REPORT_TIER,
    filter_period,
    filter_quality,
)
from throttlescope.plans import publish
from throttlescope.plans.warehouse import HISTORY, IP_AS, IP_LOCATIONS, read_isp_tables
from throttlescope.runtime import checkpoint, run_concurrently, staged
from throttlescope.schemas import BURST_FIELDS, CAPACITY_FIELDS, VERDICT_FIELDS
from throttlescope.sources.store import Run, Store, Table

REPORT = "report"
EXTENDED_REPORT = "extended_report"

# Test columns required by the reports.
_MEASUREMENT_COLUMNS = (
    "ip",
    "date_test",
    *VERDICT_FIELDS,
    *CAPACITY_FIELDS,
    *BURST_FIELDS,
)
_DESCRIPTIVE_COLUMNS = (
    "local_date_test",
    "server",
    "country_code",
    "country_name",
    "isp_name",
)


def read_report_table(store: Store, report_name: str, name: str) -> DataFrame:
    """Read a table from the latest version of a report."""
    return store.spark.read.parquet(store.current(f"{report_name}/{name}"))


def read_enriched_history(
    store: Store, history: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join tests to the ISP and country lookups.

    Tests without an ISP are dropped unless `how` is "left".
    """
    ip_isps = address_isps(store.read(IP_AS), *read_isp_tables(store))
    ip_lookup = lookup_join(ip_isps, _read_ip_countries(store), "ip")
    return lookup_join(history.drop("country_code"), ip_lookup, "ip", how)


def build_report_from_history(store: Store, period: str, as_of: datetime) -> DataFrame:
    """Run `build_report` on one period of the stored history."""
    enriched_tests = read_enriched_history(
        store, filter_period(store.read(HISTORY), period, as_of), "left"
    )
    add_country = partial(lookup_join, lookup=_read_ip_countries(store), key="ip")
    return build_report(store, enriched_tests, add_country, period)


def build_extended_report_from_history(store: Store) -> DataFrame:
    """Run `build_extended_report` on the full stored history."""
    ip_isps = address_isps(store.read(IP_AS), *read_isp_tables(store))
    tests = lookup_join(store.read(HISTORY), ip_isps, "ip", "left_semi")
    return build_extended_report(store, filter_quality(tests))


def build_report(
    store: Store,
    enriched_tests: DataFrame,
    add_country: Callable[[DataFrame], DataFrame],
    period: str = "all_data",
) -> DataFrame:
    """Export the enriched tests and the country and ISP rates, then build the report from them.

    Building from the exported files lets anyone who downloads them reproduce the report.
    `enriched_tests` contains all tests in the period, with null lookup columns for those without
    an ISP, and is read once. `add_country` adds country columns by IP. Returns the summary metrics.
    """
    report_name = REPORT if PERIODS[period] is None else f"{REPORT}_{period}"
    with store.run() as run:
        with staged(enriched_tests) as tests:
            exported_tests, country_rates, isp_rates = _write_exports(
                run, report_name, tests, add_country, period
            )
        with staged(
            project(
                filter_quality(exported_tests),
                *_MEASUREMENT_COLUMNS,
                *_DESCRIPTIVE_COLUMNS,
            )
        ) as tests:
            error_rates = _compute_error_rates(tests)
            table_builders = {
                "measure_summary": lambda: summaries.measure_summary(tests),
                "capacity_by_country": lambda: summaries.capacity_by_country(tests),
                "capacity_by_shaping": lambda: summaries.capacity_by_shaping(tests),
                "capacity_histogram": lambda: densities.capacity_histogram(tests),
                "calendar_grid": lambda: timeline.calendar_grid(tests),
                "dataset_summary": lambda: summaries.dataset_summary(tests),
                "hourly_shaping_rate": lambda: timeline.hourly_shaping_rate(tests),
                "shaping_crosstab": lambda: association.shaping_crosstab(tests),
                "pearson_residuals": lambda: association.pearson_residuals(tests),
                "capacity_correlation": lambda: association.correlation_test(tests),
                "error_rate_summary": lambda: reliability.error_rate_summary(
                    error_rates
                ),
                "error_rate_histogram": lambda: reliability.error_rate_histogram(
                    error_rates
                ),
                "confusion_matrix": lambda: reliability.confusion_matrix(error_rates),
                "country_league_table": lambda: league.build_country_ranking(
                    country_rates
                ),
                "isp_league_table": lambda: league.build_isp_ranking(isp_rates),
            }
            tables = _write_tables(run, report_name, table_builders)
        return _write_table(
            run,
            f"{report_name}/headline_figures",
            lambda: _compute_summary_metrics(tables),
        )


def build_extended_report(store: Store, report_tests: DataFrame) -> DataFrame:
    """Write the distribution and reliability tables and return all hypothesis test results."""
    with staged(
        project(report_tests, *_MEASUREMENT_COLUMNS)
    ) as tests, store.run() as run:
        error_rates = _compute_error_rates(tests)
        table_builders = {
            "hypothesis_tests": lambda: _run_hypothesis_tests(tests),
            "boxplot_stats": lambda: summaries.boxplot_stats(tests),
            "measure_summary": lambda: summaries.measure_summary(tests),
            "deciles": lambda: summaries.compute_deciles(tests),
            "tests_per_week": lambda: timeline.count_weekly_tests(tests),
            "error_rate_summary": lambda: reliability.error_rate_summary(error_rates),
            "confusion_matrix": lambda: reliability.confusion_matrix(error_rates),
        }
        return _write_tables(run, EXTENDED_REPORT, table_builders)["hypothesis_tests"]


def _read_ip_countries(store: Store) -> DataFrame:
    return project(store.read(IP_LOCATIONS), "ip", "country_code", "country_name")


def _write_exports(
    run: Run,
    report_name: str,
    tests: DataFrame,
    add_country: Callable[[DataFrame], DataFrame],
    period: str,
) -> list[DataFrame]:
    """Export the enriched tests, country rates and ISP rates, and read each export back."""

    def export_rates(
        spec: publish.ResultSpec, name: str, rates_df: DataFrame
    ) -> DataFrame:
        labeled_rates = with_columns(
            rates_df, period=text(period), tier=text(REPORT_TIER)
        )
        report_spec = replace(spec, export=f"{report_name}/{name}")
        return publish.export_results(
            run, report_spec, labeled_rates, [(period, REPORT_TIER)]
        )

    tests_with_isp = tests.filter("isp_id IS NOT NULL")
    tests_since_allocation = filter_quality(tests_with_isp).filter(
        "date(date_test) >= alloc_date"
    )
    isp_address_rates = rates.compute_address_rates(
        tests_since_allocation, ["isp_id", "isp_name", "country_code_as"]
    )
    country_address_rates = add_country(
        rates.compute_address_rates(filter_quality(tests))
    )
    return run_concurrently(
        run.store.spark,
        lambda: publish.export_enriched(
            run, tests_with_isp, f"{report_name}/enriched_tests"
        ),
        lambda: export_rates(
            publish.BY_COUNTRY,
            "by_country",
            rates.compute_country_rates(country_address_rates),
        ),
        lambda: export_rates(
            publish.BY_ISP, "by_isp", rates.compute_isp_rates(isp_address_rates)
        ),
    )


def _compute_error_rates(tests: DataFrame) -> DataFrame:
    return checkpoint(
        reliability.compute_error_rates(reliability.find_frequent_testers(tests))
    )


def _write_tables(
    run: Run, report_name: str, table_builders: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    write_tasks = (
        partial(_write_table, run, f"{report_name}/{name}", table_builders[name])
        for name in table_builders
    )
    return dict(
        zip(
            table_builders, run_concurrently(run.store.spark, *write_tasks), strict=True
        )
    )


def _write_table(run: Run, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
    df = compute()
    return run.write(Table.like(name, df), df)


def _compute_summary_metrics(tables: Mapping[str, DataFrame]) -> DataFrame:
    def unpivot_metrics(df: DataFrame, *columns: str, **aliases: str) -> DataFrame:
        source_columns = {**{column: column for column in columns}, **aliases}
        records = (
            {"figure": text(name), "value": f"double({source_columns[name]})"}
            for name in source_columns
        )
        return project(df, explode_records(records))

    error_summary = tables["error_rate_summary"].filter("flag = 'either'")
    count_columns = ("n_tests", "n_ips", "n_countries", "n_isps", "n_servers")
    metric_dfs = [
        unpivot_metrics(tables["dataset_summary"], *count_columns),
        project(
            tables["measure_summary"], figure="'median_' || measure", value="median"
        ),
        unpivot_metrics(tables["capacity_correlation"], capacity_correlation="r"),
        unpivot_metrics(
            error_summary, "n_frequent_ips", "mean_error_rate", "ci_low", "ci_high"
        ),
        unpivot_metrics(
            tables["confusion_matrix"].filter("flag = 'either'"), "correction"
        ),
    ]
    return reduce(DataFrame.union, metric_dfs).coalesce(1)


def _run_hypothesis_tests(tests: DataFrame) -> DataFrame:
    """Return the statistic and p-value of each hypothesis test over the whole dataset."""
    moments, ranks, contingency_tables = run_concurrently(
        tests.sparkSession,
        lambda: checkpoint(comparison.compute_sample_moments(tests)),
        lambda: checkpoint(comparison.sample_ranks(tests)),
        lambda: checkpoint(association.build_contingency_tables(tests)),
    )
    results = {
        "welch_t_test": (comparison.welch_t_test(moments), "t"),
        "pooled_t_test": (comparison.pooled_t_test(moments), "t"),
        "variance_f_test": (comparison.variance_f_test(moments), "f"),
        "rank_sum_test": (comparison.rank_sum_test(ranks), "w"),
        "ks_two_sample_test": (comparison.ks_two_sample_test(ranks), "d"),
        "chi_square_test": (
            association.chi_square_test(contingency_tables),
            "statistic",
        ),
        "fisher_exact_test": (
            association.fisher_exact_test(contingency_tables),
            "double(NULL)",
        ),
        "correlation_test": (association.correlation_test(tests), "t"),
    }
    result_dfs = (
        project(
            df,
            test_name=text(name),
            direction="direction" if "direction" in df.columns else "'both'",
            statistic=statistic_expr,
            p_value="p_value",
        )
        for name, (df, statistic_expr) in results.items()
    )
    return reduce(DataFrame.union, result_dfs)
