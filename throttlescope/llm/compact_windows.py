"""Generate compact windows, which group all passages of a document by MinHash value.

In the Cartesian tree over a document's shingle hashes, each node is the minimum of an interval.
Every passage that lies within that interval and contains the node has the node's hash as its
MinHash. One row per node therefore represents quadratically many passages, and only about
2n / (t + 1) of the n nodes have an interval wide enough for a passage of t shingles (Peng, Wang and
Deng, 2023).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from throttlescope.llm.shingles import Words, mix, sequence_hashes
from throttlescope.llm.tasks import split_batches

# An odd multiplier that permutes word positions within a document, and its modular inverse.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_HASH_MULTIPLIER_INVERSE = np.uint32(pow(int(_HASH_MULTIPLIER), -1, 2**32))


@dataclass(frozen=True)
class PassageRule:
    """Thresholds and search parameters for near-duplicate passage detection.

    A duplicate passage has at least `min_words` words and a Jaccard similarity of at least
    `min_similarity` with its source, measured over shingles of `shingle_words` words. A passage is
    a candidate if at least `min_votes` of its `hash_functions` MinHash values match the source's.
    """

    min_words: int = 50
    shingle_words: int = 5
    min_similarity: float = 0.8
    hash_functions: int = 4
    min_votes: int = 2

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words <= self.min_words:
            raise ValueError("a passage must hold at least one shingle")
        if not 1 <= self.min_votes <= self.hash_functions:
            raise ValueError(
                "min_votes must lie between 1 and the number of hash functions"
            )

    @property
    def min_shingles(self) -> int:
        return self.min_words - self.shingle_words + 1

    @property
    def reach(self) -> int:
        """The minimum offset, in words, between two shingles separated by half a passage."""
        return self.shingle_words + (self.min_words + 1) // 2


def compact_windows(encoded_df: DataFrame, rule: PassageRule) -> DataFrame:
    """Generate windows from the UTF-8 `text` of each `doc_id`, for each hash `function`.

    The minimum-length passages with MinHash `signature` begin at byte offset `start` or at a word
    up to `slack` bytes later, and together span `length` bytes. For a given hash function, every
    passage of `min_words` words belongs to exactly one window.
    """

    def generate_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            yield from _generate_window_batches(
                batch["doc_id"].to_numpy(), Words.of(batch["text"]), rule
            )

    schema = "signature bigint, doc_id bigint, function tinyint, start int, slack int, length int"
    return encoded_df.mapInArrow(generate_windows, schema)


def _generate_window_batches(
    doc_ids: np.ndarray, words: Words, rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    shingles = sequence_hashes(words.hashes, rule.shingle_words)
    doc_starts = words.bounds[:-1]
    doc_ends = words.bounds[1:] - rule.shingle_words + 1
    positions = np.arange(len(words.hashes)) - np.repeat(
        doc_starts, np.diff(words.bounds)
    )
    # Break ties between equal shingles pseudorandomly to keep the tree shallow on repetitive text.
    tie_breakers = positions[: len(shingles)].astype(np.uint32) * _HASH_MULTIPLIER
    for hash_index in range(rule.hash_functions):
        hashes = mix(shingles, hash_index)
        keys = hashes >> 32 << 32 | tie_breakers
        doc_index, low, node, high = _find_wide_nodes(
            keys, doc_starts, doc_ends, rule.min_shingles
        )
        first_start = np.maximum(low, node - rule.min_shingles + 1)
        last_start = np.minimum(node, high - rule.min_shingles)
        offset = words.starts[first_start]
        yield pa.record_batch(
            {
                "signature": hashes[node].view(np.int64),
                "doc_id": doc_ids[doc_index],
                "function": np.full(len(node), hash_index, np.int8),
                "start": offset.astype(np.int32),
                "slack": (words.starts[last_start] - offset).astype(np.int32),
                "length": (words.ends[last_start + rule.min_words - 1] - offset).astype(
                    np.int32
                ),
            }
        )


def _find_wide_nodes(
    keys: np.ndarray, doc_starts: np.ndarray, doc_ends: np.ndarray, min_width: int
) -> np.ndarray:
    """Find the Cartesian tree nodes whose interval spans at least `min_width` keys.

    Builds the trees of all documents level by level. The result has one column per node and four
    rows: document index, interval start, node position and exclusive interval end.
    """
    keys = np.append(keys, np.uint64(0))
    intervals = np.array([np.arange(len(doc_starts)), doc_starts, doc_ends])
    levels = [np.empty((4, 0), np.int64)]
    while (intervals := intervals[:, intervals[2] - intervals[1] >= min_width]).size:
        doc_index, low, high = intervals
        min_keys = np.minimum.reduceat(keys, intervals[1:].ravel("F"))[::2]
        node = (
            doc_starts[doc_index]
            + min_keys.astype(np.uint32) * _HASH_MULTIPLIER_INVERSE
        )
        levels.append(np.array([doc_index, low, node, high]))
        intervals = np.repeat(intervals, 2, axis=1)
        intervals[2, ::2], intervals[1, 1::2] = node, node + 1
    return np.hstack(levels)
