"""k-nearest-neighbour joins.

Small query sets are broadcast, and the candidates are scanned once without a shuffle. Large query
sets are joined to the candidates by cell. In both cases a task emits only its top `k` matches per
query, never all the pairs it compared.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsift.functions import sql
from cardsift.plans import cells, distances
from cardsift.plans.distances import Points
from cardsift.plans.lookup import join_lookup
from cardsift.plans.sampling import draw_sample
from cardsift.plans.staging import checkpointed, local_table
from cardsift.settings import DEFAULT_SEED

MAX_BROADCAST_VALUES = 4_000_000
CALIBRATION_QUERIES = 256
MIN_CELL_ROWS = 64
MOSTLY_DISTINCT = 0.75

_INITIAL_PROBES = cells.ProbeLimits(regions=3, cells=3)


def as_points(
    df: DataFrame,
    columns: Sequence[str],
    id_column: str,
    tag: str = "0",
    needs: str = "-1",
) -> DataFrame:
    """Convert rows to the (id, tag, needs, vector) schema that the search functions expect.

    `tag` and `needs` are SQL expressions. A candidate's tag is returned with each match. `needs` is
    the index of a required coordinate, or -1 for none. Only candidates that have that coordinate
    can match, and their value for it is returned too.
    """
    return df.selectExpr(
        f"bigint({sql.quote(id_column)}) as id",
        f"int({tag}) as tag",
        f"int({needs}) as needs",
        f"{sql.array(map(sql.finite, columns))} as vector",
    )


def compact_partitions(points: DataFrame) -> DataFrame:
    """Rebalance a heavily filtered DataFrame into full-sized partitions and checkpoint it.

    Every candidate partition emits matches for every query, so nearly empty partitions would
    multiply the number of matches shuffled.
    """
    return checkpointed(points.hint("rebalance", "id"))


def nearest(
    queries: DataFrame, candidates: DataFrame, k: int, skip_self: bool = True
) -> DataFrame:
    """Find the exact `k` nearest candidates for each query, breaking ties by lowest id.

    Returns id, needs, neighbour_id, neighbour_tag, distance, needed_value and neighbour_rank.
    """
    return _search_deduplicated(
        partial(_search_exact, candidates), queries, k, skip_self
    )


def nearest_approx(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    recall: float = 0.92,
    seed: int = DEFAULT_SEED,
    skip_self: bool = True,
) -> DataFrame:
    """Approximate `nearest` by probing only each query's nearest cells.

    The probe count is calibrated by running an exact search on a sample of the queries and taking
    the smallest count that reaches the target `recall`. Queries whose cells hold too few candidates
    fall back to exact search, so the approximation never reduces the number of neighbours returned.
    """
    search = partial(_search_approximate, candidates, recall, seed)
    return _search_deduplicated(search, queries, k, skip_self)


def empty_neighbours(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame with the search result schema."""
    return local_table(spark, [], f"{distances.MATCH_SCHEMA}, neighbour_rank int")


class _Queries(NamedTuple):
    """Query points with their row count and number of dimensions."""

    points: DataFrame
    count: int
    width: int


def _search_deduplicated(
    search: Callable[[_Queries, int, bool], DataFrame],
    queries: DataFrame,
    k: int,
    skip_self: bool,
) -> DataFrame:
    """Run `search`. If many queries are identical, deduplicate them and join the results back."""
    dedup_keys = ["needs", "vector"]
    n_queries, n_distinct, n_dims = queries.agg(
        F.count("*"),
        F.approx_count_distinct(F.xxhash64(*dedup_keys)),
        F.max(F.size("vector")),
    ).first()
    if n_queries == 0:
        return empty_neighbours(queries.sparkSession)
    if n_distinct > MOSTLY_DISTINCT * n_queries:
        return _top_k_matches(
            search(_Queries(queries, n_queries, n_dims), k, skip_self), k
        )

    deduped = queries.groupBy(*dedup_keys).agg(
        F.min("id").alias("id"), F.min("tag").alias("tag")
    )
    deduped = checkpointed(deduped)
    distinct = _Queries(deduped, deduped.count(), n_dims)
    # Fetch one extra match, since a duplicate may appear in its own results.
    matches = _top_k_matches(search(distinct, k + 1, False), k + 1)
    lookup = matches.join(deduped, ["id", "needs"]).drop("id", "tag")
    joined = join_lookup(
        queries, lookup, dedup_keys, distinct.count * (k + 1) * 8 * (n_dims + 8)
    )
    filtered = joined.filter("id != neighbour_id") if skip_self else joined
    return _top_k_matches(filtered.select(*matches.columns), k)


def _search_exact(
    candidates: DataFrame, queries: _Queries, k: int, skip_self: bool
) -> DataFrame:
    points = queries.points
    if queries.count * queries.width <= MAX_BROADCAST_VALUES:
        return _scan_partitions(
            Points.from_arrow(points.toArrow()), candidates, k, skip_self
        )
    n_candidates = candidates.count()
    if n_candidates == 0:
        return _empty_matches(points)

    # Probe the nearest cells for a radius containing k candidates, then search all cells within it.
    index = cells.CellIndex(candidates, n_candidates, cells.BLOCK_ROWS, k, DEFAULT_SEED)
    nearby = index.search(
        index.visits(_with_infinite_radius(points), _INITIAL_PROBES), skip_self
    )
    radii = (
        _top_k_matches(nearby, k)
        .filter(f"neighbour_rank = {k}")
        .select("id", "needs", "distance")
    )
    with_radius = points.join(radii, ["id", "needs"], "left").select(
        *points.columns, F.coalesce("distance", F.lit(math.inf)).alias("radius")
    )
    return index.search(index.visits(checkpointed(with_radius)), skip_self)


def _search_approximate(
    candidates: DataFrame,
    recall: float,
    seed: int,
    queries: _Queries,
    k: int,
    skip_self: bool,
) -> DataFrame:
    n_candidates = candidates.count()
    if n_candidates == 0:
        return _empty_matches(candidates)

    # The cube root makes the per-query cost of regions, cells and members grow at the same rate.
    rows_per_cell = max(MIN_CELL_ROWS, 2 * math.cbrt(n_candidates))
    index = cells.CellIndex(candidates, n_candidates, rows_per_cell, k, seed)
    sample = draw_sample(
        queries.points, queries.count, CALIBRATION_QUERIES, "probes", seed, "id"
    )
    probes = _calibrate_probes(index, checkpointed(sample), k, skip_self, recall)
    cell_probes = index.visits(_with_infinite_radius(queries.points), probes)
    matches = checkpointed(_top_k_matches(index.search(cell_probes, skip_self), k))

    keys = ["id", "needs"]
    is_kth = F.col("neighbour_rank") == k
    incomplete = checkpointed(
        queries.points.join(matches.filter(is_kth), keys, "left_anti")
    )
    if (n_incomplete := incomplete.count()) == 0:
        return matches.drop("neighbour_rank")
    exact = _search_exact(
        candidates, _Queries(incomplete, n_incomplete, queries.width), k, skip_self
    )
    return exact.unionByName(
        matches.join(incomplete, keys, "left_anti").drop("neighbour_rank")
    )


def _calibrate_probes(
    index: cells.CellIndex, sample: DataFrame, k: int, skip_self: bool, recall: float
) -> cells.ProbeLimits:
    """Return the smallest probe limits that reach the target `recall` on the sample."""
    cell_probes = index.visits(_with_infinite_radius(sample))
    exact = _top_k_matches(
        _scan_partitions(
            Points.from_arrow(sample.toArrow()), index.members, k, skip_self
        ),
        k,
    )
    member_cells = index.members.selectExpr("id as neighbour_id", "cell")
    true_cells = F.broadcast(member_cells.join(F.broadcast(exact), "neighbour_id"))
    ranks = cell_probes.join(true_cells, ["id", "needs", "cell"]).select(
        "region_place", "cell_place"
    )
    region_ranks, cell_ranks = map(np.asarray, ranks.toArrow().columns)
    if not len(cell_ranks):
        return cells.ProbeLimits(1, 1)
    # Regions are cheaper to probe than cells, so they get only a quarter of the allowed misses.
    max_region_rank = np.quantile(region_ranks, 1 - (1 - recall) / 4, method="higher")
    effective_ranks = np.where(
        region_ranks <= max_region_rank, cell_ranks, cell_ranks.max()
    )
    max_cell_rank = np.quantile(effective_ranks, recall, method="higher")
    return cells.ProbeLimits(int(max_region_rank) + 1, int(max_cell_rank) + 1)


def _scan_partitions(
    queries: Points, candidates: DataFrame, k: int, skip_self: bool
) -> DataFrame:
    """Broadcast the queries and return their top `k` matches from each candidate partition.

    The caller must ensure that `queries` is small enough to broadcast.
    """
    broadcast_queries = candidates.sparkSession.sparkContext.broadcast(tuple(queries))

    def find_matches(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = Points(*broadcast_queries.value)
        radius = np.full(len(points.id), np.inf)
        yield distances.find_nearest_matches(points, blocks, k, skip_self, radius)

    return candidates.mapInArrow(find_matches, distances.MATCH_SCHEMA)


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    distance_window = Window.partitionBy("id", "needs").orderBy(
        "distance", "neighbour_id"
    )
    ranked = matches.withColumn("neighbour_rank", F.row_number().over(distance_window))
    return ranked.filter(f"neighbour_rank <= {k}")


def _with_infinite_radius(queries: DataFrame) -> DataFrame:
    return queries.withColumn("radius", F.lit(math.inf))


def _empty_matches(df: DataFrame) -> DataFrame:
    return local_table(df.sparkSession, [], distances.MATCH_SCHEMA)
