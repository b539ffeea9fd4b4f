"""Approximate nearest neighbour search by inner product, using multiprobe p-stable LSH.

An extra coordinate maps all vectors onto a sphere, where maximising the inner product is the same
as minimising Euclidean distance. Vectors are hash-partitioned by id into shards of bounded size,
so duplicate vectors cause no skew. Each shard builds its own hash tables, processes the queries in
blocks, and reranks the merged candidates from its tables by exact inner product.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from throttlescope.llm.corpus import hash_sample
from throttlescope.llm.multiprobe import HashTables, calibrate_hash_tables
from throttlescope.operators.frames import aggregate, with_columns, project

_NEIGHBOUR_SCHEMA = "query_id bigint, vec_id bigint, score double"
_VECTOR_STATS_AGGS = {
    "ids": "count(DISTINCT vec_id)",
    "dimension": "max(size(embedding))",
    "longest": "max(norm)",
}

# Maximum number of vector components per shard, query block or calibration sample.
_COMPONENTS_PER_BATCH = 2**21


@dataclass(frozen=True)
class SearchSettings:
    """LSH settings: number of hash `tables`, maximum probes per table and calibration options.

    Bucket size and probe count are tuned to reach `target_recall` against brute-force search, on
    at most `sample_queries` queries and `sample_vectors` vectors. The calibration is conservative,
    since neighbours are closer in the full table than in a sample.
    """

    tables: int = 16
    max_probes: int = 128
    target_recall: float = 0.96
    sample_queries: int = 128
    sample_vectors: int = 20_000
    shard_vectors: int = 32_768


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's approximate top `k` as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`. The score is the exact inner product, with ties
    broken by the smaller id. A query never matches its own id, and gets fewer than `k` rows only
    if there are too few vectors. Rows with a null id are dropped, as are vectors that are null,
    zero or contain a null or non-finite component. Shorter vectors are zero-padded, and duplicate
    rows count once. Extra columns are ignored. The result is empty if either input is empty.
    """
    vectors, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(queries)
    vector_stats, query_stats = (
        aggregate(df, [], **_VECTOR_STATS_AGGS).first() for df in (vectors, queries)
    )
    spark = vectors.sparkSession
    if not vector_stats.ids or not query_stats.ids:
        return _rank_neighbours(spark.createDataFrame([], _NEIGHBOUR_SCHEMA), k)
    space = _VectorSpace(
        max(vector_stats.dimension, query_stats.dimension), vector_stats.longest
    )
    batch_size = max(_COMPONENTS_PER_BATCH // space.dimension, 1)
    hash_tables = _calibrate(
        hash_sample(
            vectors,
            "vec_id",
            min(settings.sample_vectors, batch_size),
            vector_stats.ids,
        ),
        hash_sample(
            queries, "vec_id", min(settings.sample_queries, batch_size), query_stats.ids
        ),
        space,
        k,
        settings,
    )
    # Size the shards so that a single one can supply all k neighbours of a query.
    num_shards = math.ceil(
        vector_stats.ids / max(min(settings.shard_vectors, batch_size), 8 * k + 64)
    )
    parallelism = spark.sparkContext.defaultParallelism
    num_blocks = max(
        math.ceil(query_stats.ids / batch_size),
        min(parallelism // num_shards, query_stats.ids // 64),
    )

    def search(
        key: tuple[pa.Scalar, ...], shard: pa.Table, block: pa.Table
    ) -> pa.Table:
        return _search_shard(
            shard, block, space, hash_tables, k, fills_up=key[0].as_py() == 0
        )

    candidates = (
        _group_by_grid_cell(
            vectors,
            shard=f"pmod(xxhash64(vec_id), {num_shards})",
            block=_explode_range(num_blocks),
        )
        .cogroup(
            _group_by_grid_cell(
                queries,
                shard=_explode_range(num_shards),
                block=f"pmod(hash(vec_id), {num_blocks}L)",
            )
        )
        .applyInArrow(search, _NEIGHBOUR_SCHEMA)
    )
    return _rank_neighbours(candidates, k)


@dataclass(frozen=True)
class _VectorSpace:
    """The common dimension of all vectors and the maximum norm of the indexed vectors."""

    dimension: int
    radius: float

    def read(self, table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct ids in ascending order and their vectors in double precision."""
        table = table.sort_by([("vec_id", "ascending"), ("norm", "descending")])
        ids, first_indices = np.unique(table["vec_id"].to_numpy(), return_index=True)
        embeddings = table["embedding"].take(first_indices).combine_chunks()
        matrix = np.zeros((len(ids), self.dimension))
        has_value = (
            np.arange(self.dimension) < embeddings.value_lengths().to_numpy()[:, None]
        )
        matrix[has_value] = embeddings.flatten().to_numpy()
        return ids, matrix

    def lift_stored(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.radius
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def lift_queries(self, queries: np.ndarray) -> np.ndarray:
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        return np.pad(
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True), ((0, 0), (0, 1))
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    norm_expr = "aggregate(embedding, 0D, (so_far, x) -> so_far + double(x) * x, total -> sqrt(total))"
    with_norm = project(
        df, "embedding", vec_id="CAST(vec_id AS bigint)", norm=norm_expr
    )
    return with_norm.filter("""vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> abs(x) < double('inf'))""")


def _calibrate(
    vector_sample: pa.Table,
    query_sample: pa.Table,
    space: _VectorSpace,
    k: int,
    settings: SearchSettings,
) -> HashTables:
    (ids, vectors), (query_ids, queries) = space.read(vector_sample), space.read(
        query_sample
    )
    scores = np.where(query_ids[:, None] == ids, -np.inf, queries @ vectors.T)
    nearest_indices = np.argsort(-scores, axis=1)[:, : min(k, len(ids) - 1)]
    return calibrate_hash_tables(
        space.lift_queries(queries),
        space.lift_stored(vectors)[nearest_indices],
        settings.tables,
        settings.max_probes,
        settings.target_recall,
    )


def _explode_range(count: int) -> str:
    return f"explode(sequence(0L, {count - 1}L))"


def _group_by_grid_cell(df: DataFrame, **key_exprs: str) -> GroupedData:
    return with_columns(df, **key_exprs).groupBy("shard", "block")


def _search_shard(
    shard: pa.Table,
    block: pa.Table,
    space: _VectorSpace,
    hash_tables: HashTables,
    k: int,
    fills_up: bool,
) -> pa.Table:
    """Return a shard's top `k` per query. If `fills_up`, use brute force when LSH finds too few."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if shard.num_rows and block.num_rows:
        (ids, vectors), (query_ids, queries) = space.read(shard), space.read(block)
        candidate_masks = hash_tables.candidates(
            space.lift_stored(vectors), space.lift_queries(queries)
        )
        for query_id, query, mask in zip(
            query_ids, queries, candidate_masks, strict=True
        ):
            indices = np.flatnonzero(mask)
            if fills_up and len(indices) <= k:
                indices = np.arange(len(ids))
            indices, scores = _top_k(
                vectors, indices[ids[indices] != query_id], query, k, space.radius
            )
            results.append((np.full(len(indices), query_id), ids[indices], scores))
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _top_k(
    vectors: np.ndarray, indices: np.ndarray, query: np.ndarray, k: int, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `k` indices and scores, summing sequentially so equal vectors tie exactly."""
    if len(indices) > k:
        approx_scores = vectors.take(indices, axis=0) @ query
        tolerance = (
            4 * len(query) * np.finfo(float).eps * radius * np.linalg.norm(query)
        )
        indices = indices[
            ~(approx_scores < np.partition(approx_scores, -k)[-k] - tolerance)
        ]
    scores = np.cumsum(vectors[indices] * query, axis=1)[:, -1]
    order = np.argsort(-scores, kind="stable")[:k]
    return indices[order], scores[order]


def _rank_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    rank_expr = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
    ranked = with_columns(candidates, rank=rank_expr).filter(f"rank <= {k}")
    return ranked.select("query_id", "rank", "vec_id", "score")
