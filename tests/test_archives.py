"""Tests for archive extraction. The corrupt archives are synthetic."""

import gzip
import os
from unittest import mock

import pyarrow.parquet as pq
import pytest

from tests.support import make_arrow_table, make_df, make_archive, collect_tuples
from throttlescope.schemas import ARCHIVE_LEDGER, ARCHIVES
from throttlescope.sources import archives, tarballs

MEMBERS = [(f"{n}.txt", f"log {n}\n" * 100) for n in range(20)]
VALID_ARCHIVE = make_archive(MEMBERS)
PLAIN_TAR = make_archive(MEMBERS, mode="w")

# One tar header block plus two data blocks.
FIRST_MEMBER_BYTES = 3 * 512

CORRUPT_ARCHIVES = {
    "empty": b"",
    "not compressed": PLAIN_TAR,
    "not a tar": gzip.compress(b"some text"),
    "nothing compressed": gzip.compress(b""),
    "cut in the middle": VALID_ARCHIVE[: len(VALID_ARCHIVE) // 2],
    "cut in the checksum": VALID_ARCHIVE[:-5],
    "wrong checksum": VALID_ARCHIVE[:-8] + bytes(8),
    "tar cut inside a member": gzip.compress(PLAIN_TAR[:700]),
    "tar cut between members": gzip.compress(PLAIN_TAR[:FIRST_MEMBER_BYTES]),
    "damaged second header": gzip.compress(
        PLAIN_TAR[:FIRST_MEMBER_BYTES] + b"?" * 2048
    ),
}


def unpack(content: bytes | None, **options) -> list[list[dict]]:
    batches = make_arrow_table(ARCHIVES, [("a.tgz", content)]).to_batches()
    return [batch.to_pylist() for batch in tarballs.unpack_batches(batches, **options)]


@pytest.mark.parametrize("buffer_size", [1000, tarballs.BUFFER_SIZE])
@pytest.mark.parametrize("name", CORRUPT_ARCHIVES)
def test_corrupt_archive_yields_no_logs(name, buffer_size):
    ((row,),) = unpack(CORRUPT_ARCHIVES[name], buffer_size=buffer_size)
    assert row["state"] == "corrupt_archive"


def test_missing_archives_and_archives_without_logs_are_not_corrupt():
    assert [row["state"] for row in unpack(None)[0]] == ["missing"]
    assert [row["state"] for row in unpack(make_archive([]))[0]] == ["done"]


def test_archive_larger_than_buffer_is_fully_extracted_in_batches():
    batches = unpack(VALID_ARCHIVE, buffer_size=3000)
    assert max(map(len, batches)) <= 4
    assert [row for batch in batches for row in batch] == unpack(VALID_ARCHIVE)[0]


def test_only_regular_txt_files_are_read_as_logs(spark):
    members = [
        ("folder.txt", None),
        ("a/b/x.txt", b"one\0\r\n"),
        ("notes.TXT", "other"),
        ("a/b/x.txt", b"caf\xc3\0\xa9 \xff"),
        ("long/" * 40 + "é.txt", ""),
    ]
    archives_df = make_df(
        spark, ARCHIVES, [("a", make_archive(members)), ("b", None), ("c", b"?")]
    )
    assert collect_tuples(archives.read_archives(archives_df)) == [
        ("a", 1, "a/b/x.txt", "one\r\n"),
        ("a", 2, "a/b/x.txt", "café \ufffd"),
        ("a", 3, "long/" * 40 + "é.txt", ""),
    ]


def test_read_archive_folder_returns_pending_files_with_relative_paths(spark, tmp_path):
    paths = [
        "2013/old.tgz",
        "2014/a b/done.tgz",
        "X.TGZ",
        "_x.tgz",
        "new.tar.gz",
        "é {1}.gz",
    ]
    for mtime_offset, path in enumerate([*paths, "empty.tgz"]):
        file = tmp_path / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(VALID_ARCHIVE if path in paths else b"")
        os.utime(file, (10**9 + mtime_offset, 10**9 + mtime_offset))

    def read_pending(*processed_paths: str) -> tuple[list[tuple], list[str]]:
        ledger_df = make_df(
            spark, ARCHIVE_LEDGER, [(path,) for path in processed_paths]
        )
        pending_df = archives.read_archive_folder(spark, f"{tmp_path}/", ledger_df)
        states_df = archives.unpack_archives(pending_df).filter("state IS NOT NULL")
        return (
            collect_tuples(states_df, "archive_path", "state"),
            pending_df.inputFiles(),
        )

    expected_all = [
        *((path, "done") for path in paths),
        ("empty.tgz", "corrupt_archive"),
    ]
    assert read_pending()[0] == sorted(expected_all)
    expected_oldest = [(paths[0], "done")], [(tmp_path / paths[0]).as_uri()]
    assert read_pending(*paths[1:], "empty.tgz") == expected_oldest
    assert read_pending(*paths, "empty.tgz") == ([], [])


def test_read_archive_folder_supports_hadoop_viewfs(spark, tmp_path):
    (tmp_path / "2013").mkdir()
    (tmp_path / "2013" / "a.tgz").write_bytes(VALID_ARCHIVE)
    mount_key = "fs.viewfs.mounttable.archives.link./landing"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    archives_df = archives.read_archive_folder(spark, "viewfs://archives/landing")
    assert collect_tuples(archives_df, "archive_path", "content") == [
        ("2013/a.tgz", VALID_ARCHIVE)
    ]


def test_archive_over_in_memory_limit_is_streamed(spark, tmp_path):
    (tmp_path / "large.tgz").write_bytes(VALID_ARCHIVE)
    (tmp_path / "cut.tgz").write_bytes(VALID_ARCHIVE[:-5])
    with mock.patch.object(archives, "MAX_HELD_BYTES", 100):
        archives_df = archives.read_archive_folder(spark, str(tmp_path))
    assert collect_tuples(archives_df, "content") == [(None,), (None,)]
    logs = collect_tuples(archives.read_archives(archives_df))
    assert logs == [
        ("large.tgz", n, *member) for n, member in enumerate(MEMBERS, start=1)
    ]


def test_missing_file_raises_instead_of_being_marked_corrupt(tmp_path):
    table = make_arrow_table(
        {**ARCHIVES, "uri": "string"}, [("a", None, f"file:{tmp_path}/lost.tgz")]
    )
    with pytest.raises(FileNotFoundError):
        list(tarballs.unpack_batches(table.to_batches()))


def test_parquet_files_without_pending_archives_are_skipped(spark, tmp_path):
    for name, paths in {"done": "ab", "mixed": "cd", "new": "ef"}.items():
        table = make_arrow_table(ARCHIVES, [(path, path.encode()) for path in paths])
        pq.write_table(table, tmp_path / f"{name}.parquet")
    ledger_df = make_df(spark, ARCHIVE_LEDGER, [(path,) for path in "abc"])
    with archives.pending_contents(
        spark.read.parquet(str(tmp_path)), ledger_df
    ) as pending_df:
        (tmp_path / "done.parquet").write_bytes(b"unreadable from now on")
        assert collect_tuples(pending_df) == [("d", b"d"), ("e", b"e"), ("f", b"f")]
