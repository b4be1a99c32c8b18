"""Tests for broadcast and cell-partitioned nearest-neighbour search against brute force."""

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from cardsift.plans import cells, distances, lookup, neighbours
from cardsift.queries import cleaning
from cardsift.schema import MEASURES
from tests import brute_force
from tests.frames import make_df, read_pandas_table

AXES = ["a", "b", "c"]


@pytest.fixture(params=["broadcast", "cells", "broadcast, shared", "cells, shared"])
def any_search(request, monkeypatch):
    """Run each search strategy with and without deduplication of query points."""
    monkeypatch.setattr(
        neighbours, "MOSTLY_DISTINCT", 2 if "shared" in request.param else 0
    )
    if "cells" in request.param:
        monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(neighbours, "MAX_BROADCAST_VALUES", 0)
        monkeypatch.setattr(cells, "BLOCK_ROWS", 25)


def make_clustered_points(n_points: int) -> np.ndarray:
    """Generate well-separated clusters with one outlier; a third of the rows are identical."""
    rng = np.random.default_rng(1)
    points = rng.normal(size=(n_points, 3)) + 8 * rng.integers(0, 3, (n_points, 1))
    points[::3], points[1] = points[0], 500
    return points


def group_by_query(matches_df, key):
    ordered = matches_df.toPandas().sort_values("neighbour_rank")
    return {query_id: rows for query_id, rows in ordered.groupby(key)}


def test_exact_search_matches_brute_force(spark, any_search):
    vectors = make_clustered_points(300)
    ids = np.arange(300)
    points = neighbours.as_points(
        make_df(spark, **dict(zip(AXES, vectors.T))), AXES, "txn_id"
    )
    actual = group_by_query(neighbours.nearest(points, points, 5), "id")
    for query_id in ids:
        expected = brute_force.nearest_neighbours(
            vectors[query_id], ids[ids != query_id], vectors[ids != query_id], 5
        )
        assert actual[query_id].neighbour_id.tolist() == [
            neighbour_id for _, neighbour_id in expected
        ]
        assert actual[query_id].distance.tolist() == pytest.approx(
            [dist for dist, _ in expected]
        )


def test_search_skips_candidates_missing_the_required_feature(spark, any_search):
    vectors = make_clustered_points(200)
    ids = np.arange(200)
    vectors[np.random.default_rng(2).random(vectors.shape) < 0.2] = np.nan
    vectors[5] = np.nan
    df = make_df(spark, **dict(zip(AXES, vectors.T)))
    queries = neighbours.as_points(df.where("isnan(a)"), AXES, "txn_id", needs="0")
    matches_df = neighbours.nearest(
        queries, neighbours.as_points(df, AXES, "txn_id"), 4, False
    )
    actual = group_by_query(matches_df, "id")
    is_donor = ~np.isnan(vectors[:, 0])
    for query_id in ids[~is_donor]:
        expected = [
            neighbour_id
            for _, neighbour_id in brute_force.nearest_neighbours(
                vectors[query_id], ids[is_donor], vectors[is_donor], 4
            )
        ]
        assert (query_id in actual) == bool(expected)
        if expected:
            assert actual[query_id].neighbour_id.tolist() == expected
            assert (
                actual[query_id].needed_value.tolist() == vectors[expected, 0].tolist()
            )


def test_fewer_candidates_than_neighbours(spark, any_search):
    points = neighbours.as_points(make_df(spark, a=[0.0, 1.0, 3.0]), ["a"], "txn_id")
    assert neighbours.nearest(points, points, 5).count() == 6
    assert neighbours.nearest(points, points.limit(0), 5).count() == 0


def make_points_df(spark, vectors: np.ndarray, **options):
    columns = [f"x{i}" for i in range(vectors.shape[1])]
    table = pa.table({"id": np.arange(len(vectors)), **dict(zip(columns, vectors.T))})
    return neighbours.as_points(spark.createDataFrame(table), columns, "id", **options)


@pytest.mark.parametrize("gap_share", [0, 1])
def test_cells_outside_search_radius_are_pruned(spark, gap_share):
    vectors = make_clustered_points(300)
    queries = make_points_df(spark, vectors).withColumn("radius", F.lit(1.0))
    vectors[: 300 * gap_share, 0] = np.nan
    index = cells.CellIndex(make_points_df(spark, vectors), 300, 30, k=5, seed=0)
    assert index.visits(queries).count() < 0.4 * 300 * index.outlines.count()


def test_queries_are_routed_to_cells_in_bounded_blocks(spark, monkeypatch):
    monkeypatch.setattr(cells, "_ROUTES_PER_BLOCK", 500)
    points = make_points_df(spark, np.random.default_rng(0).normal(size=(2_000, 3)))
    index = cells.CellIndex(points, 2_000, 30, k=5, seed=0)
    original_meet = cells._meet

    def patched_meet(queries_df, cells_df, key, kernel, *options):
        def size_checked_kernel(query_block, cell_bounds):
            routes = kernel(query_block, cell_bounds)
            if len(routes) > 1_000:
                raise MemoryError(f"{len(routes)} routes at once")
            return routes

        return original_meet(queries_df, cells_df, key, size_checked_kernel, *options)

    monkeypatch.setattr(cells, "_meet", patched_meet)
    queries = points.where("id < 400").withColumn("radius", F.lit(np.inf))
    assert index.visits(queries).count() == 400 * index.outlines.count()


def test_approximate_search_scales_subquadratically(spark, monkeypatch):
    pair_counts = []
    original_search = cells.CellIndex.search

    def search_spy(index, routes, skip_self):
        cell_sizes = index.outlines.select("cell", "size")
        pair_counts.append(
            routes.join(cell_sizes, "cell").agg(F.sum("size")).first()[0]
        )
        return original_search(index, routes, skip_self)

    monkeypatch.setattr(cells.CellIndex, "search", search_spy)
    # Simulate principal components: variance decreases with each dimension.
    vectors = np.random.default_rng(0).normal(size=(32_000, 28)) * 0.85 ** np.arange(28)
    for n_points in (8_000, 32_000):
        points = make_points_df(spark, vectors[:n_points])
        neighbours.nearest_approx(points.where("id % 20 = 0"), points, 5)
    assert pair_counts[1] < 8 * pair_counts[0] and pair_counts[1] < 0.1 * 1_600 * 32_000


@settings(deadline=None, database=None, derandomize=True)
@given(
    arrays(
        float,
        (70, 3),
        elements=st.sampled_from([np.nan, -1, 0, 0.25, 1, 1 + 2**-20, 4096]),
    ),
    st.sampled_from([2.0**-80, 1, 2.0**70]),
)
def test_single_task_ranking_matches_brute_force_at_any_magnitude(vectors, scale):
    vectors, ids = vectors * scale, np.arange(70)
    zeros = np.zeros(70, "i4")
    batch = pa.record_batch(
        {"id": ids, "tag": zeros, "needs": zeros - 1, "vector": list(vectors)}
    )
    queries = distances.Points.from_arrow(batch[:6])
    infinite_radii = np.full(6, np.inf)
    actual = distances.find_nearest_matches(
        queries, [batch[50:], batch[:50]], 3, False, infinite_radii
    )
    expected = [
        neighbour_id
        for row in vectors[:6]
        for _, neighbour_id in brute_force.nearest_neighbours(row, ids, vectors, 3)
    ]
    assert actual["neighbour_id"].to_pylist() == expected


def test_peak_memory_is_bounded_for_small_cell_with_many_queries():
    vectors = np.random.default_rng(0).normal(size=(14_000, 29))
    ids = np.arange(14_000)
    zeros = np.zeros(14_000, "i4")
    batch = pa.record_batch(
        {"id": ids, "tag": zeros, "needs": zeros - 1, "vector": list(vectors)}
    )
    queries = distances.Points.from_arrow(batch)
    infinite_radii = np.full(14_000, np.inf)
    tracemalloc.start()
    actual = distances.find_nearest_matches(
        queries, [batch[:40]], 5, False, infinite_radii
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 32 * 2**20
    sq_distances = np.column_stack(
        [np.square(vectors - candidate).sum(axis=1) for candidate in vectors[:40]]
    )
    assert (
        actual["neighbour_id"].to_pylist()
        == sq_distances.argsort(axis=1)[:, :5].ravel().tolist()
    )


def read_measures(data_dir: str, name: str) -> pd.DataFrame:
    return (
        read_pandas_table(data_dir, name)
        .set_index("txn_id")[list(MEASURES)]
        .where(np.isfinite)
    )


def check_within_top_k(
    neighbour_ids: list[int], query: pd.Series, candidates: pd.DataFrame
) -> list[bool]:
    """Assert the neighbour count, then flag those within the true fifth-nearest distance."""
    sq_distances = np.square(candidates - query).mean(axis=1).dropna()
    assert len(set(neighbour_ids)) == len(neighbour_ids) == min(5, len(sq_distances))
    return list(sq_distances[neighbour_ids] <= sq_distances.nsmallest(5).max() + 1e-9)


def test_approximate_knn_imputation_has_high_recall(spark, sample_dir):
    history = read_measures(sample_dir, "card_txns")
    new_txns = read_measures(sample_dir, "new_txns")
    imputations = cleaning.impute_knn_approx(spark, sample_dir).collect()
    hits = []
    assert len(imputations) == new_txns.isna().sum().sum()
    for txn_id, feature, value, _, donor_ids in imputations:
        hits += check_within_top_k(
            donor_ids, new_txns.loc[txn_id], history.dropna(subset=feature)
        )
        assert value == pytest.approx(
            history[feature][donor_ids or history.index].mean()
        )
    assert np.mean(hits) >= 0.9
