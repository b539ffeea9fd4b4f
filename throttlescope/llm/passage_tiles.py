"""Prune variant pairs that cannot contribute to the result, in vectorised batches.

The queries (`seekers`) and sources in a bucket (`circle`) form a grid of pairs, partitioned into
tiles of bounded size. A pair that shares several buckets is assigned to one of the largest, so the
others have little work. Assignment uses only ids, and a text is then shuffled only to the tiles
where it has a pair. Each pair gets an upper bound on its similarity, and is compared exactly only
if that allows a match. Work per bucket therefore still grows with its pair count, but slowly, and
a tile emits only the best source for each of a query's outermost passages.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from throttlescope.llm.compact_windows import PassageRule
from throttlescope.llm.passage_checks import Excerpts, compare_excerpts
from throttlescope.llm.shingles import mix
from throttlescope.llm.tasks import TARGET_BATCH_BYTES, stable_argsort
from throttlescope.operators.frames import (
    aggregate,
    with_columns,
    deduplicate_by_key,
    project,
)
from throttlescope.operators.joins import broadcast_if_small, lookup_join
from throttlescope.runtime import staged
from throttlescope.schemas import to_ddl

# Bytes of text per side of a tile, and the maximum shingles x sources a task holds in memory.
_TILE_BYTES = 2**18
_MAX_CELLS = 2**20

# Batch size, in shingles, for comparing the pairs that remain after pruning.
_SHINGLES_PER_BATCH = 2**16

# Bounds use fixed-point shingle counts, so sums have no rounding error.
_FIXED_POINT_SCALE = 2**10
_MAX_GAP_PENALTY = -(2**31)

_TEXT_SCHEMA = {"doc_id": "bigint", "start": "int", "excerpt": "binary"}
_SOURCE_SCHEMA = {
    "source_id": "bigint",
    "source_start": "int",
    "source_excerpt": "binary",
}
_ASSIGNMENT_SCHEMA = {
    "circle": "bigint",
    "tile": "bigint",
    "position": "int",
    "due": "binary",
}
_ID_BOUNDS_AGGS = {
    "first_id": "min(if(seeks, NULL, doc_id))",
    "last_id": "max(if(seeks, doc_id, NULL))",
}


@contextmanager
def promising_pairs(
    seekers: DataFrame, sources: DataFrame, variants: DataFrame, rule: PassageRule
) -> Iterator[DataFrame]:
    """Pair each query with the earlier sources in its `probes` that could match a `sought` word.

    A source is dropped if other sources provide all its matches or longer ones. `sources` lists the
    `variant`, `doc_id` and `size` of the candidate sources in each bucket (`circle`).
    """

    def prune_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in _batch_tiles(batches):
            members = pa.concat_batches([tile.members for tile in tiles]).select(
                [*_TEXT_SCHEMA]
            )
            excerpts = Excerpts.of(*members.columns, rule)
            pairs = _filter_outermost_pairs(
                excerpts, _filter_candidate_pairs(tiles, excerpts, rule), rule
            )
            for chunk in _batch_pairs(excerpts, pairs):
                query_columns, source_columns = (
                    members.take(side).columns for side in pairs[:, chunk]
                )
                yield pa.record_batch(
                    [*query_columns, *source_columns], [*_TEXT_SCHEMA, *_SOURCE_SCHEMA]
                )

    probes = project(
        seekers, "variant", "doc_id", "size", circle="explode(probes)", seeks=True
    )
    bucket_members = probes.unionByName(with_columns(sources, seeks=False))
    grids = aggregate(
        with_columns(bucket_members, load=f"least(size, {_TILE_BYTES})"),
        ["circle"],
        height=f"ceil(sum(load) FILTER (WHERE seeks) / {_TILE_BYTES})",
        width=f"ceil(sum(load) FILTER (WHERE NOT seeks) / {_TILE_BYTES})",
        magnitude="length(bin(count_if(seeks) * count_if(NOT seeks)))",
        roster="bit_xor(xxhash64(variant, seeks))",
        **_ID_BOUNDS_AGGS,
    )
    distinct_grids = deduplicate_by_key(
        grids.filter("first_id < last_id"), ["roster"], ["circle"]
    )
    with staged(distinct_grids.drop("roster")) as grids:
        tiled_members = with_columns(
            lookup_join(bucket_members, grids, "circle", identity="variant"),
            line="pmod(xxhash64(variant), if(seeks, height, width))",
            tiles="""if(seeks, sequence(line * width, line * width + width - 1),
                sequence(line, height * width - 1, width))""",
        ).filter("if(seeks, doc_id > first_id, doc_id < last_id)")
        assignments = _assign_to_tiles(tiled_members).join(
            seekers.select("variant", "sought"), "variant", "left"
        )
        with staged(assignments) as assignments:
            replicated = _copies(variants, assignments)
            tiles = aggregate(
                replicated, ["circle", "tile"], members="collect_list(member)"
            )
            yield tiles.select("members").mapInArrow(
                prune_pairs, to_ddl(_TEXT_SCHEMA | _SOURCE_SCHEMA)
            )


def _assign_to_tiles(tiled_members: DataFrame) -> DataFrame:
    """Return each variant's assignments (`seats`) to the `tiles` where it has a pending pair.

    A source gets a `position` in the tile, and a query a bitmask (`due`) of positions to compare.
    """

    def assign_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
        schema = pa.schema(zip(["variant", *_ASSIGNMENT_SCHEMA], types, strict=True))
        for batch in batches:
            if rows := [
                row
                for tile in zip(*batch.columns)
                for row in _generate_tile_assignments(*tile)
            ]:
                yield pa.record_batch(list(zip(*rows)), schema=schema)

    entry_expr = "struct(struct(-magnitude AS rank, circle) AS turn, tiles)"
    variant_entries = aggregate(
        tiled_members,
        ["variant", "doc_id", "seeks"],
        entries=f"collect_list({entry_expr})",
    )
    members = project(
        with_columns(variant_entries, turns="entries.turn").selectExpr(
            "*", "inline(entries)"
        ),
        "turn.circle",
        "doc_id",
        "seeks",
        tile="explode(tiles)",
        member="struct(variant, doc_id, seeks, filter(turns, t -> t < turn).circle AS prior)",
    )
    tiles = aggregate(
        members, ["circle", "tile"], members="collect_list(member)", **_ID_BOUNDS_AGGS
    )
    active_tiles = tiles.filter("first_id < last_id").select(
        "circle", "tile", "members"
    )
    assignments = active_tiles.mapInArrow(
        assign_batches, to_ddl({"variant": "bigint"} | _ASSIGNMENT_SCHEMA)
    )
    return aggregate(
        assignments,
        ["variant"],
        seats=f"collect_list(struct({', '.join(_ASSIGNMENT_SCHEMA)}))",
    )


def _generate_tile_assignments(
    circle: pa.Scalar, tile: pa.Scalar, listed: pa.ListScalar
) -> Iterator[tuple]:
    """Yield one assignment per variant with a pending pair in the tile (query, source or both)."""
    members = pa.RecordBatch.from_struct_array(listed.values)
    is_query = members["seeks"].to_numpy(zero_copy_only=False)
    variants = members["variant"].to_numpy()
    queries = np.flatnonzero(is_query)
    sources = np.flatnonzero(~is_query)
    is_pending = _pending_pair_mask(members, queries, sources)
    query_mask = is_pending.any(axis=1)
    source_mask = is_pending.any(axis=0)
    packed = (
        row.tobytes()
        for row in np.packbits(is_pending[query_mask][:, source_mask], axis=1)
    )
    bitmasks = dict(zip(variants[queries[query_mask]].tolist(), packed, strict=True))
    positions = {
        variant: i for i, variant in enumerate(variants[sources[source_mask]].tolist())
    }
    for variant in bitmasks | positions:
        yield variant, circle.as_py(), tile.as_py(), positions.get(
            variant
        ), bitmasks.get(variant)


def _copies(variants: DataFrame, seats: DataFrame) -> DataFrame:
    """Replicate each variant's text into one `member` row per tile assignment."""
    joined = variants.select("variant", *_TEXT_SCHEMA).join(
        broadcast_if_small(seats), "variant"
    )
    sought_expr = "if(due IS NULL, NULL, sought) AS sought"
    return project(
        project(joined, *_TEXT_SCHEMA, "sought", "inline(seats)"),
        "circle",
        "tile",
        member=f"struct({', '.join(_TEXT_SCHEMA)}, {sought_expr}, position, due)",
    )


def shingle_repetition_stats(
    shingles: np.ndarray, rule: PassageRule
) -> tuple[np.ndarray, ...]:
    """Return arrays that bound the distinct shingle count of any span of at least passage length.

    The lower bound counts the span's `is_first` positions. The upper bound counts those with no
    duplicate in the preceding passage (`is_new_in_window`), plus the `carryover` at its start.
    """
    order = stable_argsort(shingles)
    duplicates = np.flatnonzero(shingles[order[1:]] == shingles[order[:-1]])
    prev_pos = order[duplicates]
    next_pos = order[duplicates + 1]
    in_window = next_pos - prev_pos <= rule.min_shingles
    is_first, is_new_in_window = np.ones((2, len(shingles)), bool)
    is_first[next_pos], is_new_in_window[next_pos[in_window]] = False, False
    carryover = np.zeros(len(shingles) + 1, np.int64)
    carryover[prev_pos[in_window] + 1] += 1
    carryover[next_pos[in_window] + 1] -= 1
    return is_first, is_new_in_window, np.cumsum(carryover[:-1])


class QueryVariant:
    """Similarity bounds for the spans of a query variant that cover one of the `sought` words."""

    def __init__(self, shingles: np.ndarray, sought: np.ndarray, rule: PassageRule):
        is_first, is_new_in_window, carryover = shingle_repetition_stats(shingles, rule)
        self._gap = rule.reach - 1
        self._cost = int(rule.min_similarity * _FIXED_POINT_SCALE)
        self._gains, self._losses = (
            _FIXED_POINT_SCALE * is_new_in_window[:, None],
            -self._cost * is_first[:, None],
        )
        starts = np.arange(min(sought[-1], len(shingles) - rule.min_shingles) + 1)
        first_covering_pos = (
            sought[np.searchsorted(sought, starts)] - rule.shingle_words + 1
        )
        self._earliest_ends = np.maximum(
            first_covering_pos, starts + rule.min_shingles - 1
        )
        self._openings = (
            _FIXED_POINT_SCALE * (is_new_in_window + carryover) - self._cost
        )[starts, None]

    def could_match(self, ranks: np.ndarray) -> np.ndarray:
        """Return a mask of the sources that may contain a similar span.

        `ranks[shingle, source]` is the number of distinct shingles before it in that source, or -1
        if absent. A source span contains at least the shingles ranked between its two endpoints.
        """
        is_shared = ranks >= 0
        counts = np.cumsum(is_shared, axis=0, dtype=np.int32)
        deltas = np.where(is_shared, self._gains, self._losses)
        deltas[self._gap :][
            counts[self._gap :] == counts[: -self._gap]
        ] = _MAX_GAP_PENALTY
        scores = np.cumsum(deltas, axis=0) - self._cost * ranks
        end_scores = np.where(is_shared, scores, np.iinfo(np.int64).min)
        max_scores = np.maximum.accumulate(end_scores[::-1], axis=0)[::-1][
            self._earliest_ends
        ]
        return (
            is_shared[: len(max_scores)]
            & (max_scores >= scores[: len(max_scores)] - self._openings)
        ).any(axis=0)


class Tile(NamedTuple):
    """A tile's `members` (queries, then sources) and its mask of pending pairs (`due`)."""

    members: pa.RecordBatch
    due: np.ndarray


def _batch_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[list[Tile]]:
    """Decode rows into tiles, batching small tiles so they can be hashed together."""
    tiles, num_bytes = [], 0
    for row in (row for batch in batches for row in batch["members"]):
        members = pa.RecordBatch.from_struct_array(row.values)
        queries, sources = (
            members.filter(members[name].is_valid()) for name in ("due", "position")
        )
        bitmasks = np.frombuffer(
            b"".join(queries["due"].to_pylist()), np.uint8
        ).reshape(len(queries), -1)
        is_pending = np.unpackbits(bitmasks, axis=1).view(bool)[
            :, sources["position"].to_numpy()
        ]
        tiles.append(Tile(pa.concat_batches([queries, sources]), is_pending))
        num_bytes += tiles[-1].members["excerpt"].nbytes
        if num_bytes >= TARGET_BATCH_BYTES:
            yield tiles
            tiles, num_bytes = [], 0
    if tiles:
        yield tiles


def _pending_pair_mask(
    tile: pa.RecordBatch, queries: np.ndarray, sources: np.ndarray
) -> np.ndarray:
    """Return a mask, per query, of the earlier sources that share no higher-priority bucket."""
    doc_ids = tile["doc_id"].to_numpy()
    prior_buckets = tile["prior"]
    is_pending = doc_ids[queries, None] > doc_ids[sources]
    source_buckets = prior_buckets.take(sources)
    buckets, bucket_indices = np.unique(
        source_buckets.flatten().to_numpy(), return_inverse=True
    )
    source_indices = source_buckets.value_parent_indices().to_numpy()
    for row, i in zip(is_pending, queries if buckets.size else ()):
        is_shared = np.isin(
            buckets, prior_buckets[i].values.to_numpy(), assume_unique=True
        )
        row[source_indices[is_shared[bucket_indices]]] = False
    return is_pending


def _filter_candidate_pairs(
    tiles: list[Tile], excerpts: Excerpts, rule: PassageRule
) -> np.ndarray:
    """Return the pending pairs that could match, as query and source rows of `excerpts` indices."""
    shingles, offset, pairs = np.split(excerpts.shingles, excerpts.bounds[1:-1]), 0, []
    for tile in tiles:
        stop = offset + len(tile.members)
        pairs += [
            offset + tile_pairs
            for tile_pairs in _find_pairs_within_bounds(
                tile, shingles[offset:stop], rule
            )
        ]
        offset = stop
    return np.hstack(pairs)


def _find_pairs_within_bounds(
    tile: Tile, shingles: list[np.ndarray], rule: PassageRule
) -> Iterator[np.ndarray]:
    (num_queries, num_sources), target_words = tile.due.shape, tile.members["sought"]
    queries = [
        QueryVariant(shingles[i], target_words[i].values.to_numpy(), rule)
        for i in range(num_queries)
    ]
    factorized = [
        np.unique(hashes, return_inverse=True) for hashes in shingles[:num_queries]
    ]
    vocab, vocab_indices = np.unique(
        np.concatenate([hashes for hashes, _ in factorized]), return_inverse=True
    )
    vocab_indices = np.split(
        vocab_indices, np.cumsum([len(hashes) for hashes, _ in factorized])
    )
    chunk_size = max(
        _MAX_CELLS // max(len(vocab), *map(len, shingles[:num_queries])), 1
    )
    for chunk in np.split(
        np.arange(num_sources), range(chunk_size, num_sources, chunk_size)
    ):
        ranks = np.stack([_ranks(vocab, shingles[num_queries + i]) for i in chunk])
        for i, (query, (_, inverse)) in enumerate(
            zip(queries, factorized, strict=True)
        ):
            if (pending := np.flatnonzero(tile.due[i, chunk])).size:
                patterns, pattern_ids = _patterns(
                    ranks[pending[:, None], vocab_indices[i]]
                )
                candidates = chunk[
                    pending[query.could_match(patterns.T[inverse])[pattern_ids]]
                ]
                yield np.array([np.full_like(candidates, i), num_queries + candidates])


def _patterns(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate rows of `ranks` up to an offset, returning the unique rows and inverse indices.

    Sources that contain the same query shingles in the same order need only one bound.
    """
    if len(ranks) == 1:
        return ranks, np.zeros(1, np.int64)
    relative_ranks = np.where(ranks >= 0, ranks.max(axis=1, keepdims=True) - ranks, -1)
    weights = mix(np.arange(ranks.shape[1], dtype=np.uint64)).view(np.int64)
    _, unique_indices, pattern_ids = np.unique(
        relative_ranks @ weights, return_index=True, return_inverse=True
    )
    return ranks[unique_indices], pattern_ids


def _batch_pairs(excerpts: Excerpts, pairs: np.ndarray) -> list[np.ndarray]:
    """Split the pair indices into batches of about `_SHINGLES_PER_BATCH` shingles."""
    batch_ids = np.cumsum(excerpts.sizes[pairs].sum(axis=0)) // _SHINGLES_PER_BATCH
    return np.split(
        np.arange(len(batch_ids)), np.flatnonzero(np.diff(batch_ids, prepend=-1))
    )[1:]


def _filter_outermost_pairs(
    excerpts: Excerpts, pairs: np.ndarray, rule: PassageRule
) -> np.ndarray:
    """Keep pairs with a match not contained in another, breaking ties by highest similarity."""
    if not pairs.size:
        return pairs
    matches = []
    for chunk in _batch_pairs(excerpts, pairs):
        comparison = compare_excerpts(
            *map(excerpts.take, pairs[:, chunk]), np.ones(len(chunk), bool), rule
        )
        matches.append(
            (chunk[comparison.spans[0]], *comparison.spans[1:4], comparison.similarity)
        )
    pair_ids, start, end, source_start, similarity = map(
        np.concatenate, zip(*matches, strict=True)
    )
    queries, sources = pairs[:, pair_ids]
    order = np.lexsort(
        (source_start, excerpts.doc_ids[sources], -similarity, -end, start, queries)
    )
    running_max_end = np.maximum.accumulate(((queries << 32) + end)[order])
    return pairs[:, np.unique(pair_ids[order[np.diff(running_max_end, prepend=0) > 0]])]


def _ranks(vocab: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Return the first-occurrence rank in `source` of each shingle in the sorted `vocab`, or -1."""
    order = stable_argsort(source)
    sorted_shingles = source[order]
    is_run_start, is_first = np.ones((2, len(source)), bool)
    is_run_start[1:] = sorted_shingles[1:] != sorted_shingles[:-1]
    is_first[order] = is_run_start
    vocab_indices = np.searchsorted(vocab, sorted_shingles)
    matches = np.flatnonzero(
        is_run_start & (vocab.take(vocab_indices, mode="clip") == sorted_shingles)
    )
    ranks = np.full(len(vocab), -1)
    ranks[vocab_indices[matches]] = is_first.cumsum()[order[matches]] - 1
    return ranks
