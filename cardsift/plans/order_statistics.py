"""Compute exact k-th smallest values and quantiles without sorting the data.

Spark's exact `percentile` holds every distinct value of a column in one task. This module instead
builds a histogram with logarithmic cells to locate the cell containing each requested rank. Each
later scan splits only those cells into `CELLS_PER_PASS` smaller ones, until they hold at most
`MAX_FETCHED` values, which a final scan collects. A million values take two scans and a trillion
take four. Duplicates are combined in the partial aggregate, so even a value that makes up a third
of the column adds no cost.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsift.plans.long_form import melt
from cardsift.plans.staging import local_table

CELLS_PER_DOUBLING = 8
CELLS_PER_PASS = 65_536
MAX_FETCHED = 250_000


class _Cell(NamedTuple):
    """A histogram bin of one series: `size` values in [`lo`, `hi`], with `before` values below."""

    position: int
    before: int
    size: int
    lo: float
    hi: float


def _find_cell_by_rank(cells: Sequence[_Cell], rank: int) -> _Cell:
    return cells[bisect_right(cells, rank, key=lambda cell: cell.before) - 1]


def _collect_sorted(df: DataFrame) -> list[tuple]:
    return sorted(zip(*df.toArrow().to_pydict().values()))


class OrderStatistics:
    """Order statistics per `position` of a (position, value) table of longs or finite doubles.

    Positions identify columns or classes, so their cardinality does not grow with the data.
    """

    def __init__(self, values: DataFrame) -> None:
        self._values = values.select("position", "value")
        magnitude = F.expr(f"floor(log2(abs(double(value))) * {CELLS_PER_DOUBLING})")
        histogram = (
            self._values.groupBy("position", F.expr("value < 0"), magnitude)
            .agg(
                *map(
                    F.expr, ("min(value) as lo", "max(value) as hi", "count(*) as size")
                )
            )
            .select("position", "lo", "hi", "size")
        )
        self.sizes: dict[int, int] = {}
        self._cells: dict[int, list[_Cell]] = defaultdict(list)
        for position, lo, hi, size in _collect_sorted(histogram):
            offset = self.sizes.get(position, 0)
            self._cells[position].append(_Cell(position, offset, size, lo, hi))
            self.sizes[position] = offset + size

    def values_at(
        self, ranks: Mapping[int, Iterable[int]]
    ) -> dict[tuple[int, int], float]:
        """Return the value at each requested (position, rank). Ranks are zero-based."""
        resolved = {}
        requested = {(position, rank) for position in ranks for rank in ranks[position]}
        cells = self._cells
        while True:
            pending_cells = defaultdict(list)
            for position, rank in requested - resolved.keys():
                cell = _find_cell_by_rank(cells[position], rank)
                if rank == cell.before or cell.lo == cell.hi:
                    resolved[position, rank] = cell.lo
                elif rank == cell.before + cell.size - 1:
                    resolved[position, rank] = cell.hi
                else:
                    pending_cells[cell].append(rank)
            if not pending_cells:
                return resolved
            if sum(cell.size for cell in pending_cells) <= MAX_FETCHED:
                return resolved | self._fetch(pending_cells)
            cells = self._subdivide(pending_cells)

    def quantiles(self, probabilities: Sequence[float]) -> dict[int, list[float]]:
        """Return the quantiles of each position, interpolated linearly at rank p * (n - 1)."""
        target_ranks = {
            position: [Fraction(str(p)) * (size - 1) for p in probabilities]
            for position, size in self.sizes.items()
        }
        values = self.values_at(
            {
                key: [*map(math.floor, ranks), *map(math.ceil, ranks)]
                for key, ranks in target_ranks.items()
            }
        )

        def interpolate(position: int, rank: Fraction) -> float:
            lo = values[position, math.floor(rank)]
            hi = values[position, math.ceil(rank)]
            return lo + float(rank % 1) * (hi - lo)

        return {
            key: [interpolate(key, rank) for rank in ranks]
            for key, ranks in target_ranks.items()
        }

    def _inside(self, pending_cells: Mapping[_Cell, list[int]]) -> DataFrame:
        """Return the values in the given cells, with each cell's bounds and requested rank range."""
        dtype = self._values.schema["value"].dataType.simpleString()
        cells = local_table(
            self._values.sparkSession,
            [(*cell, min(ranks), max(ranks)) for cell, ranks in pending_cells.items()],
            f"position int, start long, n long, low {dtype}, high {dtype}, first long, last long",
        )
        joined = self._values.join(F.broadcast(cells), "position")
        return joined.filter("value >= low and value <= high")

    def _fetch(
        self, pending_cells: Mapping[_Cell, list[int]]
    ) -> dict[tuple[int, int], float]:
        """Collect the given small cells in one scan and return the values at the requested ranks."""
        fetched = self._inside(pending_cells).select("position", "value").toArrow()
        values = np.asarray(fetched["value"])[
            np.lexsort((fetched["value"], fetched["position"]))
        ]
        resolved, offset = {}, 0
        for cell in sorted(pending_cells):
            for rank in pending_cells[cell]:
                resolved[cell.position, rank] = values[
                    offset + rank - cell.before
                ].item()
            offset += cell.size
        return resolved

    def _subdivide(
        self, pending_cells: Mapping[_Cell, list[int]]
    ) -> dict[int, list[_Cell]]:
        """Split the given cells in one scan and return the subcells spanning the requested ranks."""
        cumulative_window = Window.partitionBy("position", "start").orderBy("lo")
        subcells = (
            self._inside(pending_cells)
            .withColumn(
                "part",
                F.expr(f"floor((value - low) / (high - low) * {CELLS_PER_PASS})"),
            )
            .groupBy("position", "start", "first", "last", "part")
            .agg(
                *map(
                    F.expr, ("min(value) as lo", "max(value) as hi", "count(*) as size")
                )
            )
            .withColumn(
                "before", F.expr("start - size") + F.sum("size").over(cumulative_window)
            )
            .filter("before <= last and before + size > first")
        )
        cells = defaultdict(list)
        for row in _collect_sorted(subcells.select(*_Cell._fields)):
            cells[row[0]].append(_Cell(*row))
        return cells


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute exact quantiles of each column's finite values; all None if the column has none."""
    quantiles = OrderStatistics(melt(df, columns)).quantiles(probabilities)
    return {
        name: quantiles.get(i, [None] * len(probabilities))
        for i, name in enumerate(columns)
    }
