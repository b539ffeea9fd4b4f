"""Vantage-point trees for finding all pairs of 64-bit fingerprints within a Hamming distance.

A node splits fingerprints by their Hamming distance to a vantage point. Those beyond its radius
go to the outer branch, and those within the radius plus `max_distance` go to the inner branch. By
the triangle inequality, two fingerprints at most `max_distance` bits apart share a branch, so no
cross-branch comparisons are needed. The upper levels partition the corpus into shards; the lower
levels run locally in each shard's task.

Near-duplicates of one text form a cluster barely wider than `max_distance`, so most of them fall in
both branches of any vantage point. Such a node instead partitions the bits into `max_distance + 1`
blocks and branches on each block's value. By the pigeonhole principle, two fingerprints within
`max_distance` match on at least one block.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from throttlescope.operators.frames import aggregate, with_columns, project
from throttlescope.operators.joins import lookup_join
from throttlescope.runtime import materialize

MAX_SHARD_SIZE = 1_000_000

# Smaller shards do not justify the task overhead, and smaller leaves are not worth splitting.
_MIN_SHARD_SIZE = 20_000
_LEAF_SIZE = 256

# Each pass over the fingerprints adds up to this many levels, fitted to a sample of each shard.
_LEVELS_PER_PASS = 6
_SAMPLE_PER_SHARD = 4096
_VANTAGE_TRIALS = 3
_SHARDS_PER_BLOCK = 64

# Fraction of a node's fingerprints in its larger branch: the typical value, and the maximum at
# which a split still saves comparisons.
_TYPICAL_BRANCH_FRACTION = 0.6
_MAX_BRANCH_FRACTION = 0.7


def assign_shards(
    df: DataFrame, max_distance: int, max_size: int = MAX_SHARD_SIZE
) -> DataFrame:
    """Replicate each row to every `shard` that its `fingerprint` belongs to.

    Fingerprints must be distinct. Any two within `max_distance` bits share a shard. Shards are
    split until they hold at most `max_size` rows, which must exceed 2 ** `max_distance`.
    """
    # Materialize, or Spark would plan the joins on a constant key as nested loop joins.
    sharded = materialize(with_columns(df, shard="0L"))
    largest_size = sharded.count()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    target_size = min(max_size, max(largest_size // parallelism, _MIN_SHARD_SIZE))
    shard_sizes = aggregate(sharded, ["shard"], members="count(*)")
    while largest_size > target_size:
        levels = min(
            _LEVELS_PER_PASS,
            math.ceil(math.log(target_size / largest_size, _TYPICAL_BRANCH_FRACTION)),
        )
        sharded = materialize(
            _split_shards(
                sharded,
                shard_sizes.filter(f"members > {target_size}"),
                levels,
                max_distance,
            )
        )
        shard_sizes = materialize(aggregate(sharded, ["shard"], members="count(*)"))
        previous_size = largest_size
        largest_size = aggregate(shard_sizes, [], most="max(members)").first().most
        if largest_size == previous_size:
            break
    return sharded


def find_pairs_within_distance(
    fingerprints: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield the indices of all pairs at most `max_distance` bits apart, in arrays of shape (2, n).

    The smaller index comes first. A pair is yielded once for each leaf that contains it.
    """
    fingerprints = fingerprints.view(np.uint64)
    for indices in iter_leaves(fingerprints, max_distance):
        points = fingerprints[indices]
        for start in range(0, len(points), _LEAF_SIZE):
            distances = np.bitwise_count(
                points[start : start + _LEAF_SIZE, None] ^ points[start:]
            )
            pairs = np.array(
                np.divmod(np.flatnonzero(distances <= max_distance), distances.shape[1])
            )
            yield indices[start + pairs[:, pairs[0] < pairs[1]]]


def iter_leaves(fingerprints: np.ndarray, max_distance: int) -> Iterator[np.ndarray]:
    """Yield the sorted indices in each leaf, splitting nodes as long as that saves comparisons."""
    stack = [np.arange(len(fingerprints))]
    while stack:
        indices = stack.pop()
        points = fingerprints[indices]
        if len(points) <= _LEAF_SIZE:
            branches = ()
        elif split := _find_best_split(points, max_distance):
            branches = _get_branch_masks(points, *split, max_distance)
        else:
            branches = _split_by_bit_blocks(points, max_distance)
        stack += [indices[branch] for branch in branches]
        if not branches:
            yield indices


def _split_shards(
    sharded: DataFrame, oversized_shards: DataFrame, levels: int, max_distance: int
) -> DataFrame:
    """Fit a subtree to each oversized shard and route its rows to the leaves."""

    def fit_shard(sample: pa.Table) -> pa.Table:
        points = np.sort(sample["fingerprint"].to_numpy()).view(np.uint64)
        vantages, radii = _fit_subtree(points, levels, max_distance)
        block_masks = (
            _build_block_masks(points, max_distance).view(np.int64)
            if radii[1] < 0
            else None
        )
        return pa.table(
            {
                "shard": sample["shard"][:1],
                "vantages": [vantages],
                "radii": [radii],
                "blocks": pa.array([block_masks], pa.list_(pa.int64())),
            }
        )

    with_sizes = lookup_join(
        sharded, materialize(oversized_shards), "shard", identity="fingerprint"
    )
    sample = with_sizes.filter(
        f"pmod(xxhash64(fingerprint), members) < {_SAMPLE_PER_SHARD}"
    )
    trees = sample.groupBy("shard").applyInArrow(
        fit_shard,
        "shard bigint, vantages array<bigint>, radii array<tinyint>, blocks array<bigint>",
    )
    distance_expr = "bit_count(fingerprint ^ vantages[node])"
    children_expr = f"""CASE WHEN coalesce(radii[node], -1) < 0 THEN array(node)
        WHEN {distance_expr} <= radii[node] THEN array(2 * node)
        WHEN {distance_expr} <= radii[node] + {max_distance} THEN array(2 * node, 2 * node + 1)
        ELSE array(2 * node + 1) END"""
    tree_leaves_expr = f"""aggregate(sequence(1, {levels}), array(1),
        (nodes, level) -> flatten(transform(nodes, node -> {children_expr})))"""
    block_leaves_expr = f"""transform(blocks,
        block -> xxhash64(block, pmod(xxhash64(fingerprint & block), {_SHARDS_PER_BLOCK})))"""
    with_trees = lookup_join(
        sharded, materialize(trees), "shard", "left", identity="fingerprint"
    )
    routed = project(
        with_trees,
        *sharded.columns,
        leaf=f"explode(coalesce({block_leaves_expr}, {tree_leaves_expr}))",
    )
    return project(
        routed, *sharded.drop("shard").columns, shard="xxhash64(shard, leaf)"
    )


def _fit_subtree(
    points: np.ndarray, levels: int, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit vantage points and radii. Node n has children 2n and 2n + 1; leaves have radius -1."""
    vantages = np.zeros(2**levels, np.uint64)
    radii = np.full(2**levels, -1, np.int8)
    stack = [(1, points)]
    while stack:
        node, points = stack.pop()
        if node < len(radii) and (split := _find_best_split(points, max_distance)):
            vantages[node], radii[node] = split
            inner, outer = _get_branch_masks(points, *split, max_distance)
            stack += [(2 * node, points[inner]), (2 * node + 1, points[outer])]
    return vantages.view(np.int64), radii


def _find_best_split(
    points: np.ndarray, max_distance: int
) -> tuple[np.uint64, int] | None:
    """Return the vantage point and radius that minimize the larger branch, or None if too large."""
    best_split = None
    best_size = _MAX_BRANCH_FRACTION * len(points)
    for vantage in points[:: math.ceil(len(points) / _VANTAGE_TRIALS)]:
        cumulative_counts = np.bincount(
            np.bitwise_count(points ^ vantage), minlength=65 + max_distance
        ).cumsum()
        max_branch_sizes = np.maximum(
            cumulative_counts[max_distance:], len(points) - cumulative_counts[:65]
        )
        if max_branch_sizes.min() <= best_size:
            best_split = (vantage, int(max_branch_sizes.argmin()))
            best_size = max_branch_sizes.min()
    return best_split


def _get_branch_masks(
    points: np.ndarray, vantage: np.uint64, radius: int, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    distances = np.bitwise_count(points ^ vantage)
    return distances <= radius + max_distance, distances > radius


def _build_block_masks(points: np.ndarray, max_distance: int) -> np.ndarray:
    """Build `max_distance + 1` disjoint masks, assigning bits round-robin by highest variance."""
    bits = np.uint64(1) << np.arange(64, dtype=np.uint64)
    imbalance = [abs(2 * np.count_nonzero(points & bit) - len(points)) for bit in bits]
    bits = bits[np.argsort(imbalance, kind="stable")]
    return np.array(
        [bits[i :: max_distance + 1].sum() for i in range(max_distance + 1)]
    )


def _split_by_bit_blocks(points: np.ndarray, max_distance: int) -> list[np.ndarray]:
    """Group indices by each bit block's value, or return no groups if that saves no comparisons.

    Rare values are merged into one branch, up to the leaf size.
    """
    branches, half_leaf_size = [], _LEAF_SIZE // 2
    for mask in _build_block_masks(points, max_distance):
        order = np.argsort(points & mask)
        _, starts, sizes = np.unique(
            points[order] & mask, return_index=True, return_counts=True
        )
        split_indices = starts[1:][
            (np.diff(starts // half_leaf_size) > 0) | (sizes[1:] > half_leaf_size)
        ]
        branches += map(np.sort, np.split(order, split_indices))
    return (
        branches
        if sum(len(branch) ** 2 for branch in branches) < len(points) ** 2
        else []
    )
