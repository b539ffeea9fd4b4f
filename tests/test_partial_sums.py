"""Test that incrementally updated totals match a full recomputation from the history."""

from datetime import date, datetime
from unittest import mock

from tests.support import (
    assert_same_rows,
    make_csv_line,
    collect_dicts,
    make_df,
    make_ranges,
    numbered,
    collect_tuples,
    without_broadcasts,
)
from throttlescope import schemas
from throttlescope.operators import grid
from throttlescope.plans import ingest, lookups, maintenance, sums
from throttlescope.plans.warehouse import HISTORY, IP_AS, IP_LOCATIONS, Geography


def test_incremental_update_aggregates_only_new_and_recent_tests(spark, store):
    asn_map = make_df(spark, schemas.ASN_MAP, [(7, 1)])
    isp_tables = asn_map, make_df(spark, schemas.ISP_NAMES, [(1, "One")])
    empty_time_zones = make_df(spark, schemas.TIME_ZONES, [])

    def ingest_batch(
        file_name: str, max_geolocated_ip: int, *tests: tuple[int, str]
    ) -> None:
        lines = [
            make_csv_line(
                ip=f'"0.0.0.{ip}"',
                date_test=f'"{day} 12:00:00"',
                upshapingrate=f"{n}70",
            )
            for n, (ip, day) in enumerate(tests)
        ]
        geography = Geography(
            make_ranges(spark, [(1, max_geolocated_ip, "XA")]), empty_time_zones
        )
        batch = make_df(spark, schemas.FILE_LINES, numbered(file_name, lines))
        ingest.append_batches(store, batch, geography)

    def import_asn_record(ip: int) -> None:
        record = (f"0.0.0.{ip}", 7, "XA", date(2011, 1, 1), None)
        lookups.import_networks(store, make_df(spark, schemas.IP_AS, [record]))

    def update_and_verify_totals(as_of: datetime, unresolved_ips: list[int]) -> int:
        with mock.patch.object(
            grid, "with_recency", wraps=grid.with_recency
        ) as recency_spy:
            with store.run() as run:
                totals = sums.update_totals(run, as_of)
        history = store.read(HISTORY)
        geolocated_sums = grid.compute_partial_sums(history, as_of).join(
            store.read(IP_LOCATIONS), "ip"
        )
        network_sums = grid.compute_partial_sums_by_network(
            history, store.read(IP_AS), as_of
        )
        for incremental, recomputed in (
            (
                grid.country_results(totals.countries),
                grid.build_country_grid(geolocated_sums),
            ),
            (
                grid.isp_results(totals.networks, *isp_tables),
                grid.build_isp_grid(network_sums, *isp_tables),
            ),
        ):
            assert_same_rows(collect_dicts(incremental), collect_dicts(recomputed))
        assert collect_tuples(totals.unanswered) == [
            (f"0.0.0.{ip}",) for ip in unresolved_ips
        ]
        return recency_spy.call_args.args[0].count()

    old_tests = [(ip, f"{year}-06-01") for ip in (1, 2, 3) for year in (2010, 2012)]
    ingest_batch("1.csv", 1, *old_tests, (2, "2009-06-01"), (1, "2015-02-28"))
    import_asn_record(1)
    assert update_and_verify_totals(datetime(2015, 3, 1), unresolved_ips=[2, 3]) == 8

    # Ingest a late-arriving test and a new one. The previously recent test ages out of the
    # three-month window, and the IP with the earliest test is geolocated for the first time.
    ingest_batch("2.csv", 2, (1, "2012-06-02"), (4, "2015-06-01"))
    assert maintenance.compact_history(store)
    with without_broadcasts(spark):
        assert (
            update_and_verify_totals(datetime(2015, 7, 1), unresolved_ips=[2, 3, 4])
            == 3
        )

    # Resolve the ASN of an IP that has tests both before and after the allocation date.
    import_asn_record(2)
    assert update_and_verify_totals(datetime(2016, 1, 1), unresolved_ips=[3, 4]) == 0

    maintenance.relocate_history(
        store, make_ranges(spark, [(3, 4, "XB")]), empty_time_zones
    )
    assert update_and_verify_totals(datetime(2015, 7, 1), unresolved_ips=[3, 4]) == 10
