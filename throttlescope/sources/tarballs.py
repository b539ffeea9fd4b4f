"""Unpacking compressed archives: the only step that needs Python on the executors.

An archive comes as its `content`, or as the `uri` of a file, which is then read as a stream.
"""

import gzip
import hashlib
import io
import logging
import tarfile
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

ROW_SCHEMA = pa.schema(
    [
        ("archive_path", pa.string()),
        ("state", pa.string()),
        ("member_no", pa.int32()),
        ("member_path", pa.string()),
        ("log_text", pa.string()),
    ]
)

# Roughly how much unpacked text a task holds at once.
BUFFER_SIZE = 32 * 2**20

# Other errors, such as a lost connection, fail the task, so that it is tried again.
_CORRUPT_ARCHIVE_ERRORS = (
    tarfile.TarError,
    zlib.error,
    gzip.BadGzipFile,
    EOFError,
    ValueError,
)

Source = bytes | str


def unpack_batches(
    batches: Iterable[pa.RecordBatch], buffer_size: int = BUFFER_SIZE
) -> Iterator[pa.RecordBatch]:
    """Turn batches of archives into batches of their rows, each of limited size."""
    rows, size = [], 0
    for path, source in _iter_sources(batches):
        for row in _iter_archive_rows(path, source, buffer_size):
            rows.append(row)
            size += _size(row.get("log_text", ""))
            if size >= buffer_size:
                yield pa.RecordBatch.from_pylist(rows, ROW_SCHEMA)
                rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, ROW_SCHEMA)


def digest_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 `digest` of each archive."""
    for path, source in _iter_sources(batches):
        digest = hashlib.sha256()
        with _open(source) as stream:
            while block := stream.read(BUFFER_SIZE):
                digest.update(block)
        yield pa.record_batch({"archive_path": [path], "digest": [digest.hexdigest()]})


def _iter_sources(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, Source | None]]:
    for batch in batches:
        for position in range(batch.num_rows):
            (archive,) = batch.slice(position, 1).to_pylist()
            yield archive["archive_path"], archive.get("uri") or archive["content"]


def _open(source: Source) -> BinaryIO:
    if isinstance(source, bytes):
        return io.BytesIO(source)
    files, path = FileSystem.from_uri(
        quote(source.replace("s3a://", "s3://", 1), safe="/:@")
    )
    return files.open_input_stream(path, compression=None, buffer_size=2**20)


def _iter_archive_rows(
    path: str, source: Source | None, buffer_size: int
) -> Iterator[dict]:
    """A row with the archive's state, then one for each of its logs."""
    state, logs = "missing", ()
    if source is not None:
        try:
            state, logs = "done", _read_verified_logs(source, buffer_size)
        except _CORRUPT_ARCHIVE_ERRORS as damage:
            logging.getLogger(__name__).warning("corrupt archive %s: %s", path, damage)
            state = "corrupt_archive"
    yield {"archive_path": path, "state": state}
    for number, (name, text) in enumerate(logs, start=1):
        yield {
            "archive_path": path,
            "member_no": number,
            "member_path": name,
            "log_text": text,
        }


def _read_verified_logs(source: Source, buffer_size: int) -> Iterable[tuple[str, str]]:
    """The logs of an archive that has been read to its end without damage.

    An archive that unpacks to more than the buffer is read twice instead of being held.
    """
    held, size = [], 0
    for name, text in _read_logs(source):
        size += _size(text)
        if size <= buffer_size:
            held.append((name, text))
    return held if size <= buffer_size else _read_logs(source)


def _read_logs(source: Source) -> Iterator[tuple[str, str]]:
    with _open(source) as packed, gzip.GzipFile(fileobj=packed, mode="rb") as stream:
        options = {"tarinfo": _StrictHeader, "encoding": "utf-8", "errors": "replace"}
        with tarfile.open(fileobj=stream, mode="r:", **options) as archive:
            while member := archive.next():
                if member.isreg() and member.name.endswith(".txt"):
                    data = archive.extractfile(member).read()
                    yield member.name, data.replace(b"\0", b"").decode(
                        "utf-8", "replace"
                    )
                archive.members.clear()
        # The checksum stands at the very end of the stream.
        while stream.read(io.DEFAULT_BUFFER_SIZE):
            pass


def _size(text: str) -> int:
    return len(text) + tarfile.BLOCKSIZE


class _StrictHeader(tarfile.TarInfo):
    """Makes a damaged or missing header an error, where `tarfile` would take it for the end."""

    @classmethod
    def fromtarfile(cls, archive: tarfile.TarFile) -> tarfile.TarInfo:
        try:
            return super().fromtarfile(archive)
        except tarfile.EOFHeaderError:
            raise
        except tarfile.HeaderError as error:
            raise tarfile.ReadError(str(error)) from error
