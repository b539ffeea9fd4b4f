"""Main weekly job: ingest new archives and publish country and ISP results."""

from datetime import datetime

from pyspark.sql import DataFrame

from throttlescope.operators import grid
from throttlescope.operators.frames import project
from throttlescope.operators.logs import DEFAULT_TOOL
from throttlescope.plans import lookups, publish
from throttlescope.plans.ingest import ingest_archives, ingest_folder
from throttlescope.plans.sums import update_totals
from throttlescope.plans.warehouse import Geography, read_isp_tables
from throttlescope.runtime import run_concurrently
from throttlescope.schemas import RESULT_MEASURES
from throttlescope.sources.store import Run, Store


def run_weekly(
    store: Store,
    archives: DataFrame | str,
    whois_lines: DataFrame,
    as_of: datetime,
    tool: str = DEFAULT_TOOL,
) -> DataFrame:
    """Ingest new archives (from a DataFrame or directory) and WHOIS responses, then publish.

    Test ingestion, the WHOIS merge and publishing are three separate store runs. Each is
    idempotent, so an interrupted job can be rerun. Returns the output of `read_all_results`.
    """
    ingest = ingest_folder if isinstance(archives, str) else ingest_archives
    run_concurrently(
        store.spark,
        lambda: ingest(store, archives, Geography.stored_in(store), tool),
        lambda: lookups.merge_whois_replies(store, whois_lines),
    )
    with store.run() as run:
        run_concurrently(
            store.spark,
            lambda: update_results(run, as_of),
            lambda: publish.update_open_csv(run),
        )
    return read_all_results(store)


def update_results(run: Run, as_of: datetime) -> None:
    """Overwrite the country and ISP results, their exports and the registry request list.

    Results cover the full history, so late-arriving tests and new lookups apply retroactively.
    """
    totals = update_totals(run, as_of)
    country_results = grid.country_results(totals.countries)
    isp_results = grid.isp_results(totals.networks, *read_isp_tables(run.store))
    run_concurrently(
        run.store.spark,
        lambda: publish.write_results(run, publish.BY_COUNTRY, country_results),
        lambda: publish.write_results(run, publish.BY_ISP, isp_results),
        lambda: lookups.request_lookups(run, totals.unanswered),
    )


def read_all_results(store: Store) -> DataFrame:
    """Return the union of the stored country and ISP results, labeled by `result_kind`."""

    def read_labeled_results(
        spec: publish.ResultSpec, kind: str, isp_id: str
    ) -> DataFrame:
        return project(
            store.read(spec.table),
            f"'{kind}' AS result_kind",
            "period",
            "tier",
            "country_code",
            f"{isp_id} AS isp_id",
            f"{kind}_name AS group_name",
            *RESULT_MEASURES,
        )

    country_results = read_labeled_results(
        publish.BY_COUNTRY, "country", isp_id="bigint(NULL)"
    )
    return country_results.union(
        read_labeled_results(publish.BY_ISP, "isp", isp_id="isp_id")
    )
