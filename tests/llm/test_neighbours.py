"""Tests for approximate nearest neighbour search against a brute-force reference."""

from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from throttlescope.llm import queries
from throttlescope.llm.multiprobe import calibrate_hash_tables, perturbation_sets
from throttlescope.llm.neighbours import SearchSettings, nearest_neighbours


def make_vectors_df(spark, rows):
    ids, vectors = zip(*rows, strict=True)
    embeddings = pa.array(vectors, pa.list_(pa.float64()))
    return spark.createDataFrame(pa.table({"vec_id": ids, "embedding": embeddings}))


def check_and_compute_recall(rows: list, vectors: np.ndarray, k: int) -> float:
    """Validate ranks and scores for each query (every 20th vector) and return recall@k."""
    neighbours_by_query, hits = defaultdict(list), 0
    for row in sorted(rows):
        neighbours_by_query[row.query_id].append(row)
    assert list(neighbours_by_query) == list(range(0, len(vectors), 20))
    for query_id, neighbours in neighbours_by_query.items():
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        scores[query_id] = -np.inf
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert all(row.score == scores[row.vec_id] for row in neighbours)
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        exact_top_k = np.argsort(-scores, kind="stable")[:k]
        hits += len({row.vec_id for row in neighbours} & set(exact_top_k.tolist()))
    return hits / k / len(neighbours_by_query)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall_on_sample_tables(spark, data_root, scale):
    table = pq.read_table(data_root / scale / "embeddings.parquet").sort_by("vec_id")
    rows = queries.nearest_embeddings(spark, str(data_root / scale)).collect()
    assert (
        check_and_compute_recall(rows, np.array(table["embedding"].to_pylist()), 20)
        >= 0.93
    )


def test_recall_across_shards_with_varying_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 16)) * rng.lognormal(0, 0.5, (3000, 1))
    vectors[::3] = 3 * vectors[0]
    vectors_df = make_vectors_df(spark, enumerate(vectors))
    settings = SearchSettings(shard_vectors=500, sample_vectors=1000)
    rows = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), 10, settings
    ).collect()
    assert check_and_compute_recall(rows, vectors, 10) >= 0.9


def test_ignores_invalid_vectors(spark):
    rows = [
        (0, [1, 0]),
        (1, [2, 0]),
        (1, [2, 0]),
        (2, [2, 5]),
        (3, [-1]),
        (None, [9, 9]),
    ]
    rows += enumerate([None, [], [0, 0], [1, None], [np.nan, 1], [-np.inf, 1]], start=4)
    vectors_df = make_vectors_df(spark, rows).selectExpr(
        "*", "'x' AS norm", "1 AS shard", "2 AS score"
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id > 3"), 20
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -1.0),
    ]
    for subset_df in (vectors_df.filter("vec_id = 0"), vectors_df.filter("false")):
        subset_result_df = nearest_neighbours(subset_df, subset_df, 20)
        assert (
            subset_result_df.dtypes == result_df.dtypes and subset_result_df.isEmpty()
        )


def test_probes_visit_every_adjacent_bucket_once_nearest_first():
    perturbations = perturbation_sets(3, 100)
    deltas = [tuple(row) for row in perturbations[:, :3] - perturbations[:, :2:-1]]
    assert sorted(deltas) == list(product([-1, 0, 1], repeat=3))
    assert deltas[:4] == [(0, 0, 0), (1, 0, 0), (0, 1, 0), (1, 1, 0)] and deltas[
        -1
    ] == (-1, -1, -1)


def test_clustered_vectors_need_few_candidates():
    rng = np.random.default_rng(2)
    centroids = rng.standard_normal((200, 1, 64))
    clusters = centroids + 0.3 * rng.standard_normal((200, 20, 64))
    clusters /= np.linalg.norm(clusters, axis=2, keepdims=True)
    tables = calibrate_hash_tables(
        clusters[:50, 0], clusters[:50, 1:], 16, 128, recall=0.96
    )
    candidate_mask = np.array(
        list(tables.candidates(clusters.reshape(-1, 64), clusters[50:, 0]))
    )
    same_cluster_mask = candidate_mask.reshape(150, 200, 20)[
        np.arange(150), np.arange(50, 200)
    ]
    assert same_cluster_mask.mean() >= 0.9 and candidate_mask.mean() < 0.02
