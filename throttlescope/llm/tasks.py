"""Helpers for processing record batches in Python inside Spark tasks, with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

T = TypeVar("T")

# Bytes of text that a task processes at a time. Arrays of this size fit in the CPU cache.
TARGET_BATCH_BYTES = 2**19


class WorkerSingleton(Generic[T]):
    """An object that is lazily built once per Python worker and reused across a job's tasks.

    `definition` is broadcast, so the caller must check its size.
    """

    def __init__(
        self, spark: SparkSession, factory: Callable[[str], T], definition: str
    ):
        self._build = factory
        self._state = spark.sparkContext.broadcast({"definition": definition})

    def get(self) -> T:
        state = self._state.value
        if "built" not in state:
            state["built"] = self._build(state["definition"])
        return state["built"]


def map_text_bytes(func: Callable[[bytes], object], result_type: str) -> Column:
    """Apply `func` to the UTF-8 bytes of each `text` in an Arrow UDF, treating null as empty."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py() or b"") for text in texts], arrow_type)

    return arrow_udf(process_batch, result_type)(col("text").cast("binary"))


def split_batches(
    batches: Iterable[pa.RecordBatch], *columns: str
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `TARGET_BATCH_BYTES` in `columns`."""
    for batch in batches:
        row_sizes = sum(
            pc.binary_length(batch[name]).to_numpy().astype(np.int64)
            for name in columns
        )
        _, starts, counts = np.unique(
            (np.cumsum(row_sizes) - row_sizes) // TARGET_BATCH_BYTES,
            return_index=True,
            return_counts=True,
        )
        for start, count in zip(starts, counts, strict=True):
            yield batch.slice(start, count)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by `key` so that rows with the same key share a batch."""
    buffered = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        if last_key_start := np.searchsorted(keys, keys[-1]):
            yield pa.concat_batches([*buffered, batch.slice(0, last_key_start)])
            buffered = []
        buffered.append(batch.slice(last_key_start))
    if buffered:
        yield pa.concat_batches(buffered)


def stable_argsort(hashes: np.ndarray) -> np.ndarray:
    """Return a stable `argsort` of 64-bit hashes, sped up by packing indices into the low bits."""
    index_bits = len(hashes).bit_length()
    packed = np.sort(
        hashes >> index_bits << index_bits | np.arange(len(hashes), dtype=hashes.dtype)
    )
    order = packed.view(np.int64) & (2**index_bits - 1)
    # Hashes can now be out of order only if they differ solely in the low bits.
    return order[hashes[order].argsort(kind="stable")]


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each pair of `starts` and `counts`."""
    offsets = np.cumsum(counts) - counts
    return np.repeat(starts - offsets, counts) + np.arange(counts.sum())
