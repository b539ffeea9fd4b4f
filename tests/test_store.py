"""Store runs commit atomically."""

from pathlib import Path
from unittest import mock

import pytest

from tests.support import make_df, stopped_after_writing, collect_tuples
from throttlescope import runtime
from throttlescope.sources.store import Store, Table

COLUMNS = {"k": "int", "v": "string"}
SNAPSHOT = Table("snapshot", COLUMNS)
CUMULATIVE_TABLE = Table("journal", COLUMNS, cumulative=True, partition_by=("k",))


def write_both_tables(store, *rows, label=""):
    with store.run() as run:
        run.notes["label"] = label
        for table in (SNAPSHOT, CUMULATIVE_TABLE):
            run.write(table, make_df(store.spark, COLUMNS, rows).select("v", "k"))


def test_unwritten_table_is_empty_with_declared_schema(store):
    assert collect_tuples(store.read(CUMULATIVE_TABLE)) == []
    assert dict(store.read(CUMULATIVE_TABLE).dtypes) == COLUMNS
    with pytest.raises(FileNotFoundError):
        store.current(CUMULATIVE_TABLE.name)


def test_failed_run_is_invisible_to_readers(spark, store):
    write_both_tables(store, (1, "a"))
    old_snapshot_df = store.read(SNAPSHOT)
    with stopped_after_writing(CUMULATIVE_TABLE.name):
        write_both_tables(store, (2, "lost"), label="second")
    assert (
        collect_tuples(store.read(SNAPSHOT))
        == collect_tuples(store.read(CUMULATIVE_TABLE))
        == [(1, "a")]
    )
    assert store.note("label") == ""

    write_both_tables(Store(spark, store.root), (2, "b"), label="second")
    assert collect_tuples(store.read(SNAPSHOT)) == [(2, "b")]
    assert collect_tuples(store.read(CUMULATIVE_TABLE)) == [(1, "a"), (2, "b")]
    assert collect_tuples(old_snapshot_df) == [(1, "a")]
    assert store.note("label") == "second"


def test_only_latest_run_indexes_are_retained(spark, store):
    for number in range(20):
        with store.run() as run:
            run.notes["number"] = number
    assert len(list(Path(store.root).glob("_runs/[!.]*"))) == 3
    with Store(spark, store.root).run() as run:
        assert (run.number, run.store.note("number")) == (21, 19)


def test_replace_supersedes_earlier_runs_only(spark, store):
    write_both_tables(store, (1, "a"))
    with store.run() as run:
        run.replace(CUMULATIVE_TABLE, make_df(spark, COLUMNS, [(2, "b")]))
    write_both_tables(store, (3, "c"))
    assert collect_tuples(store.read(CUMULATIVE_TABLE)) == [(2, "b"), (3, "c")]


def test_staged_copy_uses_checkpoint_dir_and_is_removed_on_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with runtime.staged(spark.range(3)) as staged_df:
        assert staged_df.count() == 3
        assert len(list(checkpoint_dir.glob("staged-*"))) == 1
    assert not list(checkpoint_dir.glob("staged-*"))


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(session)
