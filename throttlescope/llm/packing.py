"""Pack documents into training sequences with online Sum-of-Squares bin packing.

The algorithm (Csirik et al., 2006) counts the partially filled sequences at each fill level and
places each document so as to minimise the sum of the squared counts. This keeps gaps of all sizes
available, so most documents soon find an exact fit. Each task tokenizes and packs its own
partition in one pass, so tokens are never shuffled.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from throttlescope.llm.corpus import select_texts
from throttlescope.llm.tokenizing import TOKEN_ID_BYTES, pack, broadcast_encoder
from throttlescope.operators.frames import aggregate, project

CONTEXT_LENGTH = 2048

# Smaller gaps are left as padding, since they are not worth splitting a document for.
MIN_FILLED_GAP = 16

# Maximum number of tokens a task buffers for gap filling, and emits per output batch.
_MAX_BUFFERED_TOKENS = 2**21
_TASK_BITS = 36

_PIECE_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("sequence_id", "offset", "doc_id", "doc_tokens", "start")
    ]
    + [("ids", pa.binary())]
)
_PIECE_DDL = (
    ", ".join(f"{name} bigint" for name in _PIECE_SCHEMA.names[:-1]) + ", ids binary"
)


class Piece(NamedTuple):
    """A slice of a document's packed token `ids`, beginning at token offset `start`."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // TOKEN_ID_BYTES

    def part(self, offset: int, count: int) -> "Piece":
        ids = self.ids[offset * TOKEN_ID_BYTES : (offset + count) * TOKEN_ID_BYTES]
        return self._replace(start=self.start + offset, ids=ids)


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    end_id: int,
    context_length: int = CONTEXT_LENGTH,
    min_filled_gap: int = MIN_FILLED_GAP,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its `sequence_id` and `offset`.

    Each document is terminated with `end_id`, which counts towards `doc_tokens`, so an empty
    document has one token. A piece holds `length` tokens from `start` as packed `ids`. Duplicate
    rows and rows with a null id are packed too. Sequence ids are unique but not consecutive.

    Documents are not split, except for those longer than a sequence and the last few in a task,
    which are split to fill any remaining gaps of at least `min_filled_gap` tokens.

    Null text is treated as empty and long text is not truncated. Extra columns are ignored, and
    empty input produces no rows.
    """
    encoder = broadcast_encoder(documents.sparkSession, tokenizer)
    end_token = pack([end_id])

    def encode_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(), batch["text"], strict=True
            ):
                ids = encoder.get()(text.as_py()) + end_token
                yield Piece(doc_id, len(ids) // TOKEN_ID_BYTES, 0, ids)

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_id = TaskContext.get().partitionId() << _TASK_BITS
        placements = Packer(context_length, min_filled_gap).pack(
            encode_documents(batches)
        )
        rows = (
            (base_id + sequence, offset, *piece)
            for sequence, offset, piece in placements
        )
        while chunk := list(islice(rows, 1 + _MAX_BUFFERED_TOKENS // context_length)):
            yield pa.record_batch(
                list(map(list, zip(*chunk, strict=True))), schema=_PIECE_SCHEMA
            )

    # Sort each partition so that a retried task produces the same sequences.
    sorted_docs = select_texts(documents).sortWithinPartitions("doc_id", "text")
    return project(
        sorted_docs.withColumn("text", col("text").cast("binary")).mapInArrow(
            pack_batches, _PIECE_DDL
        ),
        *_PIECE_SCHEMA.names,
        length=f"length(ids) DIV {TOKEN_ID_BYTES}",
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, context_length: int = CONTEXT_LENGTH
) -> DataFrame:
    """Return `n_tokens`, piece `offsets` and padded, packed `ids` for each `sequence_id`."""
    grouped = aggregate(
        pieces,
        ["sequence_id"],
        n_tokens="sum(length)",
        pieces="sort_array(collect_list(struct(offset, ids)))",
    )
    concat_expr = "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids))"
    padded_expr = f"rpad({concat_expr}, {context_length * TOKEN_ID_BYTES}, X'{pack([pad_id]).hex()}')"
    return project(
        grouped, "sequence_id", "n_tokens", offsets="pieces.offset", ids=padded_expr
    )


class Packer:
    """Bin packer that tracks one task's partially filled sequences by fill level."""

    def __init__(self, capacity: int, min_filled_gap: int):
        self._capacity = capacity
        self._fullest_to_fill = capacity - max(min_filled_gap, 1)
        self._counts = np.zeros(capacity + 1, np.int64)
        self._sequences = [[] for _ in range(capacity + 1)]
        self._opened = 0
        self._gap_tokens = 0

    def pack(self, documents: Iterable[Piece]) -> Iterator[tuple[int, int, Piece]]:
        """Yield (sequence number, offset, piece) for every piece of the documents.

        Each piece is buffered until the pieces queued after it have enough tokens to fill all gaps.
        """
        buffer, buffered_tokens = deque(), 0
        for document in documents:
            for start in range(0, document.length, self._capacity):
                buffer.append(document.part(start, self._capacity))
            buffered_tokens += document.length
            while buffer and buffered_tokens >= self._gap_tokens + self._capacity:
                piece = buffer.popleft()
                buffered_tokens -= piece.length
                yield self._put(piece, self.best_level(piece.length))
            if buffered_tokens > _MAX_BUFFERED_TOKENS:
                yield from self._fill_gaps(buffer)
                buffered_tokens = 0
        yield from self._fill_gaps(buffer)

    def best_level(self, length: int) -> int:
        """Return the highest fill level that minimises the sum of squares; 0 is a new sequence."""
        counts = self._counts[: self._capacity - length + 1]
        removal_cost = np.where(counts > 0, 1 - 2 * counts, np.iinfo(np.int32).max)
        insertion_cost = 2 * self._counts[length:] + 1
        # Empty and full sequences are not counted.
        removal_cost[0] = insertion_cost[-1] = 0
        return len(counts) - 1 - int((removal_cost + insertion_cost)[::-1].argmin())

    def _fill_gaps(self, buffer: deque[Piece]) -> Iterator[tuple[int, int, Piece]]:
        """Flush the buffer, splitting pieces to fill the smallest gaps first."""
        while buffer:
            piece = buffer.popleft()
            levels = np.flatnonzero(self._counts[: max(self._fullest_to_fill + 1, 0)])
            level = int(levels[-1]) if len(levels) else self.best_level(piece.length)
            if (gap := self._capacity - level) < piece.length:
                buffer.appendleft(piece.part(gap, piece.length))
            yield self._put(piece.part(0, gap), level)

    def _put(self, piece: Piece, level: int) -> tuple[int, int, Piece]:
        if level:
            sequence = self._sequences[level].pop()
            self._count(level, -1)
        else:
            sequence = self._opened
            self._opened += 1
        if level + piece.length < self._capacity:
            self._sequences[level + piece.length].append(sequence)
            self._count(level + piece.length, 1)
        return sequence, level, piece

    def _count(self, level: int, delta: int) -> None:
        self._counts[level] += delta
        if level <= self._fullest_to_fill:
            self._gap_tokens += delta * (self._capacity - level)
