"""Tests for KD-tree top-k search against brute-force scoring of all pairs."""

import math

import numpy as np
import pytest

from cardsift.llm import kdtree, queries, search
from cardsift.plans.staging import local_table
from tests.comparison import assert_same_rows, run_sql
from tests.frames import read_pandas_table

VECTOR_SCHEMA = "vec_id long, vector array<long>, shard string, score string"


def inner_product(left, right):
    return sum(a * b for a, b in zip(left, right))


def negated_distance(left, right):
    return -sum((a - b) ** 2 for a, b in zip(left, right))


def reference_top_k(query_rows, vector_rows, k, score_fn=inner_product):
    rows = []
    for query_id, query in query_rows:
        ranked = sorted(
            (-score_fn(query, vector), n) for n, vector in vector_rows if n != query_id
        )
        rows += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(ranked[:k], start=1)
        ]
    return sorted(rows)


def table(spark, rows):
    return local_table(spark, [(*row, "x", "x") for row in rows], VECTOR_SCHEMA)


@pytest.mark.parametrize(
    ("metric", "score", "shard_size", "block_size"),
    [
        (kdtree.INNER_PRODUCT, inner_product, 60, 16),
        (kdtree.EUCLIDEAN, negated_distance, 300, 7),
    ],
)
def test_sharded_top_k_matches_brute_force_with_many_ties(
    spark, metric, score, shard_size, block_size
):
    points = np.random.default_rng(0).integers(-4, 5, (700, 3))
    points[::3] = 4
    rows = list(enumerate(points.tolist(), start=-100))
    queries_df = table(spark, rows[::20])
    vectors_df = table(spark, rows)
    result_df = search.search_top_k(
        queries_df, vectors_df, 5, metric, shard_size, block_size
    )
    assert sorted(result_df.collect()) == reference_top_k(rows[::20], rows, 5, score)


def test_bounding_boxes_and_score_threshold_prune_search():
    points = np.random.default_rng(1).integers(-999, 999, (20_000, 3)).astype(float)
    tree = kdtree.KDTree(np.arange(20_000), points)
    query_ids = np.arange(50)
    cold_top_k = kdtree.TopKResults(
        5, np.full(50, kdtree.LOWEST), np.full(50, kdtree.HIGHEST)
    )
    n_cold = tree.search(query_ids, points[query_ids], cold_top_k, kdtree.INNER_PRODUCT)
    warm_top_k = kdtree.TopKResults(5, cold_top_k.scores[:, -1], cold_top_k.ids[:, -1])
    n_warm = tree.search(query_ids, points[query_ids], warm_top_k, kdtree.INNER_PRODUCT)
    assert n_warm < n_cold < 0.5 * 50 * 20_000 and n_warm < 0.05 * 50 * 20_000
    assert (warm_top_k.ids == cold_top_k.ids).all() and (
        warm_top_k.is_found.sum(axis=1) == 4
    ).all()


def test_search_handles_edge_case_vectors(spark):
    large_value = 3_000_000_001
    valid_rows = [
        (1, [large_value, 1]),
        (2, [large_value, 2]),
        (2, [large_value, 2]),
        (3, [5]),
        (4, []),
    ]
    vectors_df = table(spark, [*valid_rows, (None, [9, 9]), (5, None), (6, [1, None])])
    expected = reference_top_k(dict(valid_rows).items(), valid_rows, 9)
    assert sorted(search.search_top_k(vectors_df, vectors_df, 9).collect()) == expected


def test_returns_no_rows_without_queries_or_candidates(spark):
    single_df = table(spark, [(1, [1])])
    empty_df = table(spark, [])
    for queries_df, vectors_df in (
        (single_df, empty_df),
        (empty_df, single_df),
        (single_df, single_df),
    ):
        assert search.search_top_k(queries_df, vectors_df, 5).collect() == []


def test_only_finite_embeddings_are_quantized(spark):
    rows = enumerate([[0.5, -0.001], None, [1.0, None], [math.nan], [-math.inf]])
    embeddings_df = local_table(spark, rows, "vec_id long, embedding array<float>")
    assert search.quantize(embeddings_df, 256).collect() == [(0, [128, -1])]


def test_nearest_embeddings_match_brute_force_and_sql(spark, sample_dir):
    embeddings = read_pandas_table(sample_dir, "embeddings")[
        ["vec_id", "embedding"]
    ].values
    rows = [
        (vec_id, [math.floor(256 * float(x)) for x in vector])
        for vec_id, vector in embeddings
    ]
    expected = reference_top_k([row for row in rows if row[0] % 50 == 0], rows, 5)
    result_df = queries.nearest_embeddings(spark, sample_dir)
    assert sorted(result_df.collect()) == expected
    assert_same_rows(
        result_df.toArrow(), run_sql(queries.NEAREST_EMBEDDINGS_SQL, sample_dir)
    )
