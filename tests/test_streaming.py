"""Streams end with the batch result, whatever the batches, their order and the stops between."""

import random
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    collect_dicts,
    settings,
    stopped_after_writing,
    collect_tuples,
)
from throttlescope.plans.warehouse import HISTORY, QUARANTINE
from throttlescope.queries.inputs import Inputs
from throttlescope.sources.store import Store
from throttlescope.sources.tables import Tables
from throttlescope.streaming import monitors
from throttlescope.streaming.ingest import ingest_archive_stream


@contextmanager
def stopped_after_committing(table_name: str):
    """Expect a job to die after its run has finished, but before Spark has noted the batch."""
    run = Store.run

    @contextmanager
    def run_then_stop(store):
        with run(store) as started:
            yield started
        if table_name in started.kept_folders:
            raise RuntimeError("stopped by the test")

    with mock.patch.object(Store, "run", run_then_stop):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


@pytest.fixture
def inputs(spark, sample) -> Inputs:
    return Inputs(spark, str(sample.folder))


@pytest.fixture
def feed_unreliably(spark, sample, tmp_path):
    """Deliver a table in two shuffled parts. The second is interrupted twice."""

    def feed(source: str, target: str, start) -> None:
        table = pq.read_table(sample.folder / f"{source}.parquet")
        order = random.Random(0).sample(range(len(table)), len(table))
        landing = tmp_path / f"{source}.parquet"
        landing.mkdir()

        def catch_up() -> None:
            start(Tables(spark, str(tmp_path)).stream(source)).awaitTermination()

        pq.write_table(table.take(order[::3]), landing / "1.parquet")
        catch_up()
        pq.write_table(table.take(order[1::3] + order[2::3]), landing / "2.parquet")
        with stopped_after_writing(target):
            catch_up()
        with stopped_after_committing(target):
            catch_up()
        catch_up()

    return feed


def test_country_rates(sample, inputs, store, feed_unreliably):
    feed_unreliably(
        "probe_tests",
        monitors.LIVE_COUNTRY_RATES.name,
        lambda tests: monitors.track_country_rates(
            store, tests, inputs["country_ranges"]
        ),
    )
    found = collect_dicts(store.read(monitors.LIVE_COUNTRY_RATES))
    assert_same_rows(found, sample.plain("shaping_by_country"))


def test_frequent_testers(sample, inputs, store, feed_unreliably):
    feed_unreliably(
        "probe_tests",
        monitors.FREQUENT_TESTERS.name,
        lambda tests: monitors.track_frequent_testers(
            store, tests, inputs.address_isps()
        ),
    )
    found = collect_dicts(monitors.frequent_testers(store))
    assert_same_rows(found, sample.plain("stream_frequent_testers"))


def test_a_backlog_comes_in_batches_that_write_only_their_own_addresses(
    spark, sample, inputs, store, tmp_path
):
    table = pq.read_table(sample.folder / "probe_tests.parquet")
    landing = tmp_path / "probe_tests.parquet"
    landing.mkdir()
    last = table[:20]
    scratch = Path(spark.conf.get("spark.checkpoint.dir"))
    before = {*scratch.glob("staged-*"), *scratch.glob("table-*")}
    small_broadcasts = settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"})
    locate, located = monitors.locate_country, []

    def count_and_locate(changes, ranges):
        changes = changes.checkpoint()
        located.append(changes.count())
        return locate(changes, ranges)

    observed = mock.patch.multiple(
        monitors, MERGE_EVERY=2, locate_country=count_and_locate
    )
    with small_broadcasts, observed:
        for backlog in ([table[20:9000], table[9000:9900], table[9900:]], [last]):
            for part in backlog:
                pq.write_table(part, landing / f"{len(part)}.parquet")
            tests = Tables(spark, str(tmp_path)).stream("probe_tests", batch_bytes=1)
            countries = monitors.track_country_rates(
                store, tests, inputs["country_ranges"]
            )
            testers = monitors.track_frequent_testers(
                store, tests, inputs.address_isps()
            )
            for stream in (countries, testers):
                stream.awaitTermination()
                assert len(stream.recentProgress) == len(backlog)
    addresses = set(last["ip"].to_pylist())
    assert 0 < countries.lastProgress.stateOperators[0].numRowsUpdated <= len(addresses)
    assert 0 < located[-1] <= 2 * len(addresses)
    _, newest = store.versions(monitors.FREQUENT_TESTERS.name)
    written = collect_tuples(
        store.read_versions(monitors.FREQUENT_TESTERS, [newest]), "ip"
    )
    assert written and {ip for (ip,) in written} <= addresses
    found = collect_dicts(store.read(monitors.LIVE_COUNTRY_RATES))
    assert_same_rows(found, sample.plain("shaping_by_country"))
    found = collect_dicts(monitors.frequent_testers(store))
    assert_same_rows(found, sample.plain("stream_frequent_testers"))
    assert {*scratch.glob("staged-*"), *scratch.glob("table-*")} == before


def test_daily_shaping(sample, inputs, store, feed_unreliably):
    feed_unreliably(
        "batch_lines",
        monitors.DAILY_COUNTS.name,
        lambda lines: monitors.track_daily_shaping(store, lines),
    )
    days = collect_dicts(monitors.read_daily_shaping(store))
    assert_same_rows(days, sample.plain("stream_daily_shaping"))
    counted = sum(day["n_tests"] for day in days)
    assert counted + store.read(QUARANTINE).count() == inputs["batch_lines"].count()


def test_archive_ingest(sample, inputs, store, feed_unreliably):
    feed_unreliably(
        "probe_archives",
        HISTORY.name,
        lambda archives: ingest_archive_stream(store, archives, inputs.geography()),
    )
    found = collect_dicts(
        store.read(HISTORY).select(sample.table("stream_ingest_archives").column_names)
    )
    assert_same_rows(found, sample["stream_ingest_archives"])
