"""Near-duplicate detection using SimHash fingerprints and exact vantage-point tree search.

Fingerprints are deduplicated before the search, so any number of exact duplicates costs the same
as a single document.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from throttlescope.llm.components import (
    connected_components,
    local_connected_components,
)
from throttlescope.llm.corpus import (
    DistinctTexts,
    select_texts,
    unique_column_name,
    apply_to_rows_with_id,
)
from throttlescope.llm.tasks import map_text_bytes
from throttlescope.llm.vantage import (
    MAX_SHARD_SIZE,
    find_pairs_within_distance,
    assign_shards,
)
from throttlescope.operators.frames import aggregate, project
from throttlescope.operators.joins import lookup_join
from throttlescope.runtime import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_SHINGLES_PER_BLOCK = 2**15
_PAIRS_PER_CONTRACTION = 2**20


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return `doc_id` and a 64-bit SimHash `fingerprint` for every row.

    Words are split on ASCII whitespace, and A-Z is lowercased. A bit is set if it is set in the
    XXH64 of more than half of the shingles, so a tie leaves it unset. Text shorter than a shingle
    is treated as one shingle, and text without words has a fingerprint of zero.
    """
    fingerprint = map_text_bytes(
        partial(_compute_simhash, shingle_words=shingle_words), "bigint"
    )
    return select_texts(documents).select("doc_id", fingerprint.alias("fingerprint"))


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for every row with a non-null id.

    Duplicate rows are preserved. Null text is treated as empty and long text is not truncated.
    Extra columns are ignored. Empty input returns no rows.
    """
    return group_fingerprints(
        materialize(fingerprints(documents, shingle_words)), max_distance
    )


def group_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = MAX_SHARD_SIZE,
) -> DataFrame:
    """Add `component_id`, the smallest `doc_id` in each row's connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Duplicate rows
    are preserved. Rows with a null id are dropped before grouping.
    """

    def find_spanning_edges(shard: pa.Table) -> pa.Table:
        ids = shard["first_id"].to_numpy()
        nodes, roots = _build_spanning_forest(
            shard["fingerprint"].to_numpy(), max_distance
        )
        return pa.table({"a": ids[roots], "b": ids[nodes]})

    fingerprints_df = fingerprints_df.filter("doc_id IS NOT NULL").select(
        "doc_id", "fingerprint"
    )
    distinct_fingerprints = _group_by_fingerprint(fingerprints_df)
    shards = assign_shards(
        distinct_fingerprints.drop("copies"), max_distance, shard_size
    )
    edges = shards.groupBy("shard").applyInArrow(
        find_spanning_edges, "a bigint, b bigint"
    )
    components = project(
        materialize(connected_components(edges)), "component", first_id="node"
    )
    with_components = distinct_fingerprints.join(components, "first_id", "left")
    # Most documents have no duplicates and default to their own id, so they need no lookup entry.
    duplicates = with_components.filter("copies > 1 OR component < first_id")
    labels = materialize(
        project(duplicates, "fingerprint", label="coalesce(component, first_id)")
    )
    labelled = lookup_join(
        fingerprints_df, labels, "fingerprint", "left", identity="doc_id"
    )
    return project(
        labelled, "doc_id", "fingerprint", component_id="coalesce(label, doc_id)"
    )


def find_near_duplicate_pairs(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = MAX_SHARD_SIZE,
) -> DataFrame:
    """Return all pairs of distinct fingerprints within `max_distance` bits, with their `distance`.

    Each fingerprint is represented by its smallest id, and each pair has `doc_id` < `other_id`.
    """

    def find_shard_pairs(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("first_id")
        ids = shard["first_id"].to_numpy()
        points = shard["fingerprint"].to_numpy()
        left, right = np.hstack(list(find_pairs_within_distance(points, max_distance)))
        distance = np.bitwise_count(
            (points[left] ^ points[right]).view(np.uint64)
        ).astype(np.int32)
        return pa.table(
            {"doc_id": ids[left], "other_id": ids[right], "distance": distance}
        )

    shards = assign_shards(
        _group_by_fingerprint(fingerprints_df).drop("copies"), max_distance, shard_size
    )
    schema = "doc_id bigint, other_id bigint, distance int"
    return shards.groupBy("shard").applyInArrow(find_shard_pairs, schema).distinct()


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per near-duplicate group.

    Distinct texts that share an id count as separate documents, with ties broken by text sort
    order. All texts without words, including nulls, form one group. Rows with a null id and extra
    columns are preserved.
    """
    distinct_texts = DistinctTexts(documents)
    number_col = unique_column_name(documents, "number")
    groups = near_duplicate_groups(
        distinct_texts.numbered(), shingle_words, max_distance
    )
    duplicates = materialize(groups.filter("doc_id != component_id").select("doc_id"))

    def remove_duplicates(df: DataFrame) -> DataFrame:
        df = distinct_texts.with_number(df, number_col)
        return df.join(
            duplicates, df[number_col] == duplicates["doc_id"], "left_anti"
        ).drop(number_col)

    return apply_to_rows_with_id(distinct_texts.rows, remove_duplicates)


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLES_PER_BLOCK):
        stop = min(start + _SHINGLES_PER_BLOCK, num_shingles)
        shingles = map(
            b" ".join, zip(*(words[start + i : stop + i] for i in range(width)))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def _group_by_fingerprint(fingerprints_df: DataFrame) -> DataFrame:
    valid_df = fingerprints_df.filter("doc_id IS NOT NULL AND fingerprint IS NOT NULL")
    return materialize(
        aggregate(valid_df, ["fingerprint"], first_id="min(doc_id)", copies="count(*)")
    )


def _build_spanning_forest(points: np.ndarray, max_distance: int) -> np.ndarray:
    """Reduce the near-duplicate graph to at most one edge per fingerprint, keeping connectivity."""
    forest = np.empty((2, 0), np.int64)
    pairs = []
    num_pairs = 0
    for batch in find_pairs_within_distance(points, max_distance):
        pairs.append(batch)
        num_pairs += batch.shape[1]
        if num_pairs > _PAIRS_PER_CONTRACTION:
            forest = np.array(local_connected_components(*np.hstack([forest, *pairs])))
            pairs = []
            num_pairs = 0
    forest = np.array(local_connected_components(*np.hstack([forest, *pairs])))
    return forest[:, forest[0] != forest[1]]
