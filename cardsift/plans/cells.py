"""Two-level k-means index (regions and cells) that turns a neighbour search into a join on cells.

The number of regions is roughly the number of cells per region. Only the regions are broadcast.
Cells are fitted per region on the executors and stay in a DataFrame, so their number is unbounded.
A query ranks the regions, then the cells of its nearest regions, and is then compared with the
members of its nearest cells.

Points with missing values get separate regions, grouped by their highest-variance missing
coordinate. Their centroids and bounding boxes omit that coordinate too, so they are ranked and
pruned like any other region.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from cardsift.functions import draws, sql
from cardsift.plans import distances
from cardsift.plans.distances import Points, to_matrix
from cardsift.plans.lookup import join_lookup
from cardsift.plans.sampling import draw_sample
from cardsift.plans.staging import checkpointed

BLOCK_ROWS = 32_768

_SAMPLES_PER_CENTROID = 24
_KMEANS_ITERATIONS = 5
# A region larger than this multiple of the average size is split into several regions.
_CROWDING = 4
_MARGIN = 1e-9
_MEMBERS_PER_BATCH = 4096
_ROUTES_PER_BLOCK = 2**17
_BYTES_PER_LAYOUT = 64


class ProbeLimits(NamedTuple):
    """Maximum number of regions and cells to probe per query; defaults to all within its radius."""

    regions: float = math.inf
    cells: float = math.inf


class CellIndex:
    """Index of candidate points, partitioned into regions and cells.

    `members` holds the candidates with their `region` and `cell`. `outlines` holds each cell's
    size, centroid and bounding box. Centroids only guide the search: any assignment would be
    correct, since the bounding boxes are computed from the members.
    """

    def __init__(
        self,
        candidates: DataFrame,
        n_candidates: int,
        rows_per_cell: float,
        k: int,
        seed: int,
    ) -> None:
        n_regions = math.ceil(math.sqrt(n_candidates / rows_per_cell))
        n_samples = n_regions * _SAMPLES_PER_CENTROID
        sampled = draw_sample(
            candidates, n_candidates, n_samples, "regions", seed, "id"
        ).toArrow()
        sample = to_matrix(sampled["vector"])
        schema = f"{candidates.schema.toDDL()}, region long"
        assign_regions = partial(
            _assign_regions, regions=_RegionIndex.fit(sample), copies=k + 1
        )
        with_regions = checkpointed(candidates.mapInArrow(assign_regions, schema))

        draw = draws.random_uniform("cells", seed, "id")
        centres = checkpointed(
            with_regions.select("region", "vector", draw.alias("draw"))
            .filter(F.col("draw") < _SAMPLES_PER_CENTROID / rows_per_cell)
            .groupBy("region")
            .applyInArrow(_fit_cells, "region long, vector array<double>")
        )
        self._k = k
        self.members = checkpointed(
            _meet(
                with_regions, centres, "region", _assign_cells, f"{schema}, cell long"
            )
        )
        summaries = checkpointed(_summarise_cells(self.members, sample.shape[1]))
        self.outlines = summaries.filter("cell is not null")
        regions = summaries.filter("cell is null").toArrow().sort_by("region")
        self._regions = candidates.sparkSession.sparkContext.broadcast(regions)
        # A query can fan out to every cell of a region, so more cells require smaller query blocks.
        max_cells = math.ceil(
            np.asarray(regions["size"]).max(initial=1) / rows_per_cell
        )
        self._routed_rows = math.ceil(_ROUTES_PER_BLOCK / max_cells)

    def visits(
        self, queries: DataFrame, probes: ProbeLimits = ProbeLimits()
    ) -> DataFrame:
        """Return one row per query and probed `cell`. Queries must have a `radius` column.

        `region_place` and `cell_place` are the zero-based ranks of the region and the cell for
        that query.
        """
        regions = self._regions

        def route_to_regions(
            blocks: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in blocks:
                for rows, targets, ranks, _ in _route_queries(
                    block, regions.value, probes.regions
                ):
                    for batch in distances.batch_slices(len(rows)):
                        region_ids = pa.array(
                            np.asarray(regions.value["region"])[targets[batch]]
                        )
                        routed = block.take(rows[batch]).append_column(
                            "region", region_ids
                        )
                        yield routed.append_column(
                            "region_place", pa.array(ranks[batch])
                        )

        def route_to_cells(block: pa.Table, cells: pa.Table) -> pa.Table:
            cells = cells.sort_by("cell")
            keys = block.select(["id", "needs", "region_place"])
            chunks = _route_queries(block, cells, probes.cells)
            rows, targets, _, sq_dists = map(np.concatenate, zip(*chunks))
            routed = keys.take(rows).append_column("cell", cells["cell"].take(targets))
            return routed.append_column("apart", pa.array(sq_dists))

        schema = f"{queries.schema.toDDL()}, region long, region_place long"
        region_probes = checkpointed(queries.mapInArrow(route_to_regions, schema))
        schema = "id long, needs int, region_place long, cell long, apart double"
        distance_window = Window.partitionBy("id", "needs").orderBy("apart", "cell")
        return (
            _meet(
                region_probes,
                self.outlines,
                "region",
                route_to_cells,
                schema,
                self._routed_rows,
            )
            .withColumn("cell_place", F.row_number().over(distance_window) - 1)
            .filter(F.col("cell_place") < probes.cells)
            .join(queries, ["id", "needs"])
        )

    def search(self, cell_probes: DataFrame, skip_self: bool) -> DataFrame:
        """Return each query's top k matches from every block of members that it probes."""
        k = self._k

        def find_matches(query_block: pa.Table, members: pa.Table) -> pa.Table:
            points = Points.from_arrow(query_block)
            radius = np.asarray(query_block["radius"])
            batches = members.to_batches(_MEMBERS_PER_BATCH)
            matches = distances.find_nearest_matches(
                points, batches, k, skip_self, radius
            )
            return pa.Table.from_batches([matches])

        cell_probes = checkpointed(
            cell_probes.select(*Points._fields, "radius", "cell")
        )
        return _meet(
            cell_probes,
            self.members,
            "cell",
            find_matches,
            distances.MATCH_SCHEMA,
            cut_hosts=True,
        )


class _RegionIndex(NamedTuple):
    """Top level of the index: centroids and their region offsets for each missing-value family."""

    widths: np.ndarray
    families: dict[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def fit(cls, sample: np.ndarray) -> _RegionIndex:
        index = cls(np.ma.masked_invalid(sample).std(axis=0).filled(0), {})
        family_ids = index.family_of(sample)
        for family_id in np.unique(family_ids):
            family_sample = sample[family_ids == family_id]
            centres = _k_means(family_sample)
            sizes = np.bincount(
                _nearest_centroid(family_sample, centres), minlength=len(centres)
            )
            n_splits = 1 + sizes // (_CROWDING * _SAMPLES_PER_CENTROID)
            index.families[family_id] = centres, np.r_[0, n_splits.cumsum()]
        return index

    def family_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the one-based index of the highest-variance missing coordinate, or 0 if none."""
        is_missing = np.isnan(vectors)
        return is_missing.any(axis=1) * (
            1 + np.where(is_missing, self.widths, -1).argmax(axis=1)
        )

    def numbers(self, points: Points) -> np.ndarray:
        """Return each point's region id. A family absent from the sample gets a single region."""
        family_ids = self.family_of(points.vector)
        local_ids = np.zeros(len(points.id), np.int64)
        hashes = (points.id * 0x2545F4914F6CDD1D) >> 32
        for family_id, (centres, offsets) in self.families.items():
            if (mask := family_ids == family_id).any():
                nearest = _nearest_centroid(points.vector[mask], centres)
                local_ids[mask] = (
                    offsets[nearest] + hashes[mask] % np.diff(offsets)[nearest]
                )
        return local_ids * (len(self.widths) + 1) + family_ids


def _nearest_centroid(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    chunks = distances.squared_lower_bounds(np.nan_to_num(vectors), centres, np.float64)
    return np.concatenate([sq_dists.argmin(axis=1) for _, sq_dists in chunks])


def _k_means(sample: np.ndarray) -> np.ndarray:
    """Fit one centroid per `_SAMPLES_PER_CENTROID` points using Lloyd's algorithm.

    The sample must be in random order.
    """
    sample = np.nan_to_num(sample)
    centres = np.unique(sample[::_SAMPLES_PER_CENTROID], axis=0)
    for _ in range(_KMEANS_ITERATIONS):
        labels = _nearest_centroid(sample, centres)
        sizes = np.bincount(labels)
        sums = np.column_stack(
            [np.bincount(labels, coordinate) for coordinate in sample.T]
        )
        centres = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def _assign_regions(
    blocks: Iterator[pa.RecordBatch], regions: _RegionIndex, copies: int
) -> Iterator[pa.RecordBatch]:
    for block in filter(len, blocks):
        block = block.take(distances.limit_duplicates(Points.from_arrow(block), copies))
        yield block.append_column(
            "region", pa.array(regions.numbers(Points.from_arrow(block)))
        )


def _fit_cells(sample: pa.Table) -> pa.Table:
    centres = _k_means(to_matrix(sample.sort_by("draw")["vector"]))
    return pa.table(
        {"region": sample["region"][: len(centres)], "vector": list(centres)}
    )


def _assign_cells(members: pa.Table, centres: pa.Table) -> pa.Table:
    cell_ids = np.asarray(members["region"]) << 32
    if len(centres):
        sorted_centres = np.unique(to_matrix(centres["vector"]), axis=0)
        cell_ids += _nearest_centroid(to_matrix(members["vector"]), sorted_centres)
    return members.append_column("cell", pa.array(cell_ids))


def _summarise_cells(members: DataFrame, width: int) -> DataFrame:
    """Compute the size, centroid and bounding box of each cell and each region (null `cell`)."""
    templates = {
        "vector": "avg({})",
        "low": "min(nvl({}, double('-inf')))",
        "high": "max(nvl({}, double('inf')))",
    }
    agg_exprs = {
        name: sql.array(template.format(f"vector[{dim}]") for dim in range(width))
        for name, template in templates.items()
    }
    grouped = members.groupingSets([["region", "cell"], ["region"]], "region", "cell")
    return grouped.agg(F.count("*").alias("size"), *sql.to_aliased_columns(agg_exprs))


def _route_queries(
    query_block: pa.Table | pa.RecordBatch, targets: pa.Table, limit: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Route each query to its nearest targets (regions or cells).

    Yields arrays of query indices, target indices, ranks and squared distances. A target is pruned
    if its bounding box is outside the query's radius, or if its members are missing the coordinate
    that the query requires.
    """
    queries = Points.from_arrow(query_block)
    radius = np.asarray(query_block["radius"])
    centres, low, high = (
        to_matrix(targets[name]) for name in ("vector", "low", "high")
    )
    if not len(query_block) or not len(targets):
        return
    for rows, sq_dists in distances.squared_lower_bounds(
        queries.vector, centres, np.float64
    ):
        needs = queries.needs[rows]
        sq_limits = np.square(radius[rows, None]) * (1 + _MARGIN)
        sq_dists[np.isnan(centres).T[needs] & (needs[:, None] >= 0)] = np.nan
        if np.isfinite(sq_limits).any():
            box_sq_dists = sum(
                np.square(
                    np.fmax(np.maximum(lo - coords[:, None], coords[:, None] - hi), 0)
                )
                for coords, lo, hi in zip(queries.vector[rows].T, low.T, high.T)
            )
            sq_dists[box_sq_dists > sq_limits] = np.nan
        order = sq_dists.argsort(axis=1, kind="stable")[:, : min(limit, len(targets))]
        ranked = np.take_along_axis(sq_dists, order, axis=1)
        query_idx, ranks = np.nonzero(~np.isnan(ranked))
        yield query_idx + rows.start, order[query_idx, ranks], ranks, ranked[
            query_idx, ranks
        ]


def _meet(
    visitors: DataFrame,
    hosts: DataFrame,
    key: str,
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    most_visitors: float = math.inf,
    cut_hosts: bool = False,
) -> DataFrame:
    """Cogroup `visitors` (left) and `hosts` (right) by `key` and apply `kernel` to each group.

    Keys with no left rows are skipped. For a skewed key, the left rows (and the right rows, if
    `cut_hosts` is set) are split into blocks of about `BLOCK_ROWS`, so no task holds more than two
    blocks regardless of skew. `most_visitors` lowers the left block size, for kernels that return
    many rows per input row.
    """
    side_flags = visitors.selectExpr(key, "1 as visitor", "0 as host")
    if cut_hosts:
        side_flags = side_flags.union(hosts.selectExpr(key, "0", "1"))
    block_exprs = {
        f"{side}_blocks": f"greatest(ceil(sum({side}) / {max_rows}), 1)"
        for side, max_rows in (
            ("visitor", min(most_visitors, BLOCK_ROWS)),
            ("host", BLOCK_ROWS),
        )
    }
    counts = side_flags.groupBy(key).agg(
        F.max("visitor").alias("visited"), *sql.to_aliased_columns(block_exprs)
    )
    layout = checkpointed(counts.filter("visited = 1").drop("visited"))
    layout_bytes = layout.count() * _BYTES_PER_LAYOUT
    keys = [key, "visitor_block", "host_block"]

    def group_by_block(
        df: DataFrame, block_col: str, other_col: str, salt_expr: str
    ) -> GroupedData:
        return (
            join_lookup(df, layout, [key], layout_bytes)
            .withColumn(block_col, F.expr(f"pmod({salt_expr}, {block_col}s)"))
            .withColumn(other_col, F.expr(f"explode(sequence(0, {other_col}s - 1))"))
            .drop(*block_exprs)
            .groupBy(*keys)
        )

    return (
        group_by_block(visitors, "visitor_block", "host_block", "hash(id)")
        .cogroup(
            group_by_block(
                hosts, "host_block", "visitor_block", "hash(id)" if cut_hosts else "0"
            )
        )
        .applyInArrow(
            lambda left, right: kernel(left.drop_columns(keys[1:]), right), schema
        )
    )
