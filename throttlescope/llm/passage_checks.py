"""Verify candidate passages against their source text in vectorised batches."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from throttlescope.llm.compact_windows import PassageRule
from throttlescope.llm.shingles import Words, sequence_hashes
from throttlescope.llm.tasks import concat_ranges, split_batches, stable_argsort

_BIGINT_COLUMNS = (
    "doc_id",
    "start",
    "end",
    "source_id",
    "source_start",
    "source_end",
    "signature",
)
_RESULT_SCHEMA = (
    ", ".join(f"{name} bigint" for name in _BIGINT_COLUMNS) + ", similarity double"
)
_COLUMN_PAIRS = (
    ("doc_id", "source_id"),
    ("start", "source_start"),
    ("excerpt", "source_excerpt"),
)


class Excerpts(NamedTuple):
    """A batch of excerpts in flat arrays. Excerpt n is `shingles[bounds[n] : bounds[n + 1]]`.

    Each shingle has its hash, the hash of the minimum-length passage starting at it (if one fits),
    and its byte offsets in the document. Two batches are compared pairwise, excerpt by excerpt.
    """

    doc_ids: np.ndarray
    bounds: np.ndarray
    shingles: np.ndarray
    passages: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(
        cls, ids: pa.Array, offsets: pa.Array, texts: pa.Array, rule: PassageRule
    ) -> "Excerpts":
        words = Words.of(texts)
        shingles = sequence_hashes(words.hashes, rule.shingle_words)
        counts = np.diff(words.bounds) - rule.shingle_words + 1
        positions = concat_ranges(words.bounds[:-1], counts)
        base_offsets = np.repeat(offsets.to_numpy(), counts)
        return cls(
            ids.to_numpy(),
            np.append(0, np.cumsum(counts)),
            shingles[positions],
            sequence_hashes(shingles, rule.min_shingles).take(positions, mode="clip"),
            words.starts[positions] + base_offsets,
            words.ends[rule.shingle_words - 1 :][positions] + base_offsets,
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The excerpt index of each shingle."""
        return np.repeat(np.arange(len(self.doc_ids)), self.sizes)

    def places(self, indices: np.ndarray, width: int = 1) -> np.ndarray:
        """Return the start position of every window of `width` shingles in the given excerpts."""
        return concat_ranges(self.bounds[indices], self.sizes[indices] - width + 1)

    def take(self, indices: np.ndarray) -> "Excerpts":
        positions = self.places(indices)
        bounds = np.append(0, np.cumsum(self.sizes[indices]))
        return Excerpts(
            self.doc_ids[indices], bounds, *(values[positions] for values in self[2:])
        )


class Comparison(NamedTuple):
    """The matches between two batches of excerpts.

    `spans` has one column per match: pair index, start, end, source start and source end. `copied`
    flags each shingle that starts a passage found verbatim in the source.
    """

    spans: np.ndarray
    similarity: np.ndarray
    copied: np.ndarray


def verify_candidates(candidates: DataFrame, rule: PassageRule) -> DataFrame:
    """Compare each candidate's `excerpt` with its `source_excerpt`, and return two kinds of rows.

    A row with a positive `similarity` is a verified match. A row with similarity 0 is a
    minimum-length passage that starts in one of the `open_ranges` and has no verbatim match in the
    source; its `signature` hashes all its words and is the key for finding its other copies.
    """

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "excerpt", "source_excerpt"):
            query, source = _build_excerpts(
                *(pa.concat_arrays([batch[a], batch[b]]) for a, b in _COLUMN_PAIRS),
                rule,
            )
            comparison = compare_excerpts(
                query, source, batch["voted"].to_numpy(zero_copy_only=False), rule
            )
            pair_ids, start, end, *source_span = comparison.spans
            matched = (
                query.doc_ids[pair_ids],
                start,
                end,
                source.doc_ids[pair_ids],
                *source_span,
                np.zeros_like(pair_ids),
            )
            unmatched = _find_unmatched_passages(
                query, comparison.copied, batch["open_ranges"], rule
            )
            similarity = np.append(comparison.similarity, np.zeros(unmatched.shape[1]))
            bigint_columns = np.hstack([matched, unmatched])
            yield pa.record_batch(
                [*bigint_columns, similarity], [*_BIGINT_COLUMNS, "similarity"]
            )

    return candidates.mapInArrow(verify_batches, _RESULT_SCHEMA)


def compare_excerpts(
    query: Excerpts, source: Excerpts, voted: np.ndarray, rule: PassageRule
) -> Comparison:
    """Match each pair in full, falling back to similar spans (if `voted`) and verbatim runs."""
    is_cross_doc = query.doc_ids != source.doc_ids
    is_equal = is_cross_doc & _excerpts_equal(query, source)
    equal_pairs = np.flatnonzero(is_equal)
    unequal_pairs = np.flatnonzero(is_cross_doc & ~is_equal)
    full_spans = np.array(
        [side.bounds[equal_pairs + n] - n for side in (query, source) for n in (0, 1)]
    )

    near_matches = list(
        _find_similar_spans(query, source, rule, unequal_pairs[voted[unequal_pairs]])
    )
    similar_spans = (
        np.array([span for span, _ in near_matches], np.int64).reshape(-1, 4).T
    )
    similar_spans[1::2] -= rule.shingle_words

    last_offset = rule.min_shingles - 1
    query_index, source_index = (
        _Index(x, x.passages, x.places(unequal_pairs, rule.min_shingles))
        for x in (query, source)
    )
    query_pos, source_pos = query_index.shared_with(source_index)
    is_uncovered = ~coverage_mask(
        similar_spans[0], similar_spans[1] - last_offset + 1, len(query.shingles)
    )[query_pos]
    excerpt_ids = query.owners
    runs = _find_diagonal_runs(
        query_pos[is_uncovered], source_pos[is_uncovered], excerpt_ids
    )
    runs[1::2] += last_offset

    first, last, source_first, source_last = np.hstack(
        [similar_spans, full_spans, runs]
    )
    similarity = np.ones(len(first))
    similarity[: len(near_matches)] = [score for _, score in near_matches]
    is_copied = is_equal[excerpt_ids]
    is_copied[query_pos] = True
    spans = (
        query.starts[first],
        query.ends[last],
        source.starts[source_first],
        source.ends[source_last],
    )
    return Comparison(np.array([excerpt_ids[first], *spans]), similarity, is_copied)


def _build_excerpts(
    ids: pa.Array, offsets: pa.Array, texts: pa.Array, rule: PassageRule
) -> Iterator[Excerpts]:
    """Yield the query and source excerpts, built from the first and second half of the inputs."""
    num_pairs = len(ids) // 2
    for side in (slice(num_pairs), slice(num_pairs, None)):
        yield Excerpts.of(ids[side], offsets[side], texts[side], rule)


def _excerpts_equal(query: Excerpts, source: Excerpts) -> np.ndarray:
    is_equal = query.sizes == source.sizes
    query_pos, source_pos = (
        side.places(np.flatnonzero(is_equal)) for side in (query, source)
    )
    is_equal[
        query.owners[
            query_pos[query.shingles[query_pos] != source.shingles[source_pos]]
        ]
    ] = False
    return is_equal


def _find_unmatched_passages(
    query: Excerpts, is_copied: np.ndarray, open_ranges: pa.Array, rule: PassageRule
) -> np.ndarray:
    """Return result columns for passages that start in `open_ranges` and have no verbatim match."""
    counts = open_ranges.value_lengths().to_numpy()
    excerpt_ids = query.owners
    bounds = (
        np.repeat(np.arange(len(counts)) << 32, counts)
        + open_ranges.flatten().to_numpy()
    )
    positions = query.places(np.flatnonzero(counts), rule.min_shingles)
    positions = positions[~is_copied[positions]]
    positions = positions[
        np.searchsorted(
            bounds, (excerpt_ids[positions] << 32) + query.starts[positions], "right"
        )
        % 2
        == 1
    ]
    columns = np.zeros((len(_BIGINT_COLUMNS), positions.size), np.int64)
    columns[0], columns[-1] = query.doc_ids[excerpt_ids[positions]], query.passages[
        positions
    ].view(np.int64)
    columns[1], columns[2] = (
        query.starts[positions],
        query.ends[positions + rule.min_shingles - 1],
    )
    return columns


class _Index:
    """Index of the hashes at the given positions (`places`), sorted within each excerpt."""

    def __init__(self, side: Excerpts, hashes: np.ndarray, places: np.ndarray):
        # Prefix each key with its excerpt index, so each lookup stays within a small key range.
        prefix_bits = len(side.doc_ids).bit_length()
        keys = (
            side.owners[places].view(np.uint64) << (64 - prefix_bits)
            | hashes[places] >> prefix_bits
        )
        order = stable_argsort(keys)
        self._keys = keys[order]
        self._places = places[order]
        self._size = len(hashes)

    def shared_with(self, other: "_Index") -> tuple[np.ndarray, np.ndarray]:
        """Return positions whose hash is in the paired excerpt, and the first match in `other`."""
        indices = np.searchsorted(other._keys, self._keys)
        is_match = other._keys.take(indices, mode="clip") == self._keys
        other_pos = np.full(self._size, -1)
        other_pos[self._places[is_match]] = other._places[indices[is_match]]
        shared_pos = np.flatnonzero(other_pos >= 0)
        return shared_pos, other_pos[shared_pos]

    def previous(self) -> np.ndarray:
        """Return the position of each hash's previous occurrence in its excerpt, or -1."""
        duplicates = np.flatnonzero(self._keys[1:] == self._keys[:-1])
        prev_pos = np.full(self._size, -1)
        prev_pos[self._places[duplicates + 1]] = self._places[duplicates]
        return prev_pos


def _find_similar_spans(
    query: Excerpts,
    source: Excerpts,
    rule: PassageRule,
    pairs: np.ndarray | None = None,
) -> Iterator[tuple[list[int], float]]:
    """Yield query and source word ranges that satisfy `rule`, with their exact Jaccard similarity.

    A span starts and ends on a shared shingle. If it is below the similarity threshold, or would
    include half a passage of original text, it is split at the largest gap between shared shingles.
    All `pairs` are processed together, and word positions start at their excerpt's `bounds` entry.
    """
    pairs = np.arange(len(query.doc_ids)) if pairs is None else pairs
    query_index, source_index = (
        _Index(side, side.shingles, side.places(pairs)) for side in (query, source)
    )
    query_pos, source_pos = query_index.shared_with(source_index)
    if not query_pos.size:
        return
    query_prev = query_index.previous()
    source_prev = source_index.previous()
    gaps = np.diff(query_pos, prepend=0)
    shared_prev = query_prev[query_pos]
    is_boundary = (gaps >= rule.reach) | (
        np.diff(query.owners[query_pos], prepend=-1) != 0
    )
    starts = np.flatnonzero(is_boundary)
    pending = np.array([starts, np.append(starts[1:], len(query_pos))])
    last_offset = rule.min_shingles - 1
    shingle_words = rule.shingle_words
    while (
        pending := pending[
            :, query_pos[pending[1] - 1] - query_pos[pending[0]] >= last_offset
        ]
    ).size:
        starts, stops = pending
        counts = stops - starts
        first = query_pos[starts]
        last = query_pos[stops - 1]
        indices, offsets = concat_ranges(starts, counts), np.cumsum(counts) - counts
        source_first, source_last = (
            ufunc.reduceat(source_pos[indices], offsets)
            for ufunc in (np.minimum, np.maximum)
        )
        intersection_sizes = np.add.reduceat(
            shared_prev[indices] < np.repeat(first, counts), offsets
        )
        total_sizes = _count_distinct_shingles(
            query_prev, first, last
        ) + _count_distinct_shingles(source_prev, source_first, source_last)
        similarity = intersection_sizes / (total_sizes - intersection_sizes)
        is_similar = similarity >= rule.min_similarity
        spans = np.array(
            [first, last + shingle_words, source_first, source_last + shingle_words]
        ).T
        yield from zip(
            spans[is_similar].tolist(), similarity[is_similar].tolist(), strict=True
        )

        inner_gaps = gaps[indices]
        inner_gaps[offsets] = 0
        max_gaps = np.maximum.reduceat(inner_gaps, offsets)
        ties = np.flatnonzero(inner_gaps == np.repeat(max_gaps, counts))
        middle = (
            np.searchsorted(ties, offsets) + np.searchsorted(ties, offsets + counts)
        ) // 2
        split_bounds = np.array([starts, indices[ties[middle]], stops])[
            :, ~is_similar & (max_gaps > 1)
        ]
        pending = np.hstack([split_bounds[:2], split_bounds[1:]])


def _count_distinct_shingles(
    prev_pos: np.ndarray, first_pos: np.ndarray, last_pos: np.ndarray
) -> np.ndarray:
    """Count the distinct shingles in each inclusive range, using their previous occurrences."""
    counts = last_pos - first_pos + 1
    is_first = prev_pos[concat_ranges(first_pos, counts)] < np.repeat(first_pos, counts)
    return np.add.reduceat(is_first, np.cumsum(counts) - counts)


def first_indices(values: np.ndarray, array: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence in `array`, or -1 if absent."""
    order = stable_argsort(array)
    indices = order.take(np.searchsorted(array[order], values), mode="clip")
    return np.where(array[indices] == values, indices, -1)


def coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by any range."""
    start_counts, stop_counts = (
        np.bincount(bounds.clip(0, size), minlength=size + 1)
        for bounds in (starts, stops)
    )
    return np.cumsum(start_counts - stop_counts)[:size] > 0


def _find_diagonal_runs(
    places: np.ndarray, source_pos: np.ndarray, excerpt_ids: np.ndarray
) -> np.ndarray:
    """Return the first and last query and source positions of each run of consecutive matches."""
    sides = (places, source_pos)
    is_boundary = np.ones(len(places) + 1, bool)
    is_boundary[1:-1] = (np.diff(sides) != 1).any(axis=0) | (
        np.diff(excerpt_ids[places]) != 0
    )
    return np.array(
        [side[mask] for side in sides for mask in (is_boundary[:-1], is_boundary[1:])]
    )
