"""Statistics, histograms and box plots of numeric columns, computed from shared scans."""

import math
from collections.abc import Sequence
from functools import cached_property
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions import sql, statistics
from cardsift.functions.bins import EqualWidthBins
from cardsift.operators.outliers import iqr_fence
from cardsift.plans.concurrency import run_concurrently
from cardsift.plans.long_form import melt
from cardsift.plans.order_statistics import OrderStatistics
from cardsift.plans.staging import local_table
from cardsift.schema import LABEL

ALL_ROWS = "all"
CLASSES = ("legit", "fraud")

_GROUP_FILTERS = {ALL_ROWS: "true", "legit": f"{LABEL} = 0", "fraud": f"{LABEL} = 1"}
_AGGREGATES = {
    "n_values": "count(*)",
    "mean": statistics.mean("value"),
    "variance": statistics.variance("value"),
    "skewness": statistics.skewness("value"),
    "kurtosis": statistics.kurtosis("value"),
    "lo": "min(value)",
    "hi": "max(value)",
}


class ColumnSeries(NamedTuple):
    """Identifies the finite values of one column in one row group."""

    feature: str
    row_group: str


class ColumnSummary(NamedTuple):
    n_values: int = 0
    mean: float | None = None
    variance: float | None = None
    skewness: float | None = None
    kurtosis: float | None = None
    lo: float | None = None
    hi: float | None = None


class ColumnProfile:
    """Profiles `columns` for the selected row groups: 'all', 'legit' or 'fraud'.

    Summaries and quartiles are computed lazily and cached. Histograms and box statistics each
    need one additional scan; the other reports need none.
    """

    def __init__(
        self, df: DataFrame, columns: Sequence[str], groups: Sequence[str] = (ALL_ROWS,)
    ) -> None:
        self._spark = df.sparkSession
        self._columns = columns
        self._series = [ColumnSeries(*pair) for pair in product(columns, groups)]
        if tuple(groups) == (ALL_ROWS,):
            self._values = melt(df, columns)
        else:
            positions = sql.array(
                f"if({_GROUP_FILTERS[group]}, position * {len(groups)} + {offset}, -1)"
                for offset, group in enumerate(groups)
            )
            melted = melt(df, columns, keep=[LABEL])
            exploded = melted.selectExpr(f"explode({positions}) as position", "value")
            self._values = exploded.filter("position >= 0")

    @cached_property
    def summaries(self) -> dict[ColumnSeries, ColumnSummary]:
        """The summary statistics of each non-empty series."""
        rows = (
            self._values.groupBy("position")
            .agg(*sql.to_aliased_columns(_AGGREGATES))
            .collect()
        )
        return {self._series[row.position]: ColumnSummary(*row[1:]) for row in rows}

    @cached_property
    def quartiles(self) -> dict[ColumnSeries, list[float]]:
        """The exact quartiles of each non-empty series."""
        quartiles = OrderStatistics(self._values).quantiles((0.25, 0.5, 0.75))
        return {
            self._series[position]: values for position, values in quartiles.items()
        }

    def measure(self) -> None:
        """Cache summaries and quartiles concurrently so parallel reports do not recompute them."""
        run_concurrently(self._spark, lambda: self.summaries, lambda: self.quartiles)

    def overall(self) -> dict[str, ColumnSummary]:
        """Return each column's summary over all rows, in column order."""
        return {
            c: self.summaries.get(ColumnSeries(c, ALL_ROWS), ColumnSummary())
            for c in self._columns
        }

    def describe(self) -> DataFrame:
        """Return each column's count, mean, sample standard deviation, min, max and quartiles."""
        self.measure()
        rows = []
        for name, stats in self.overall().items():
            n = stats.n_values
            std = math.sqrt(stats.variance * n / (n - 1)) if n > 1 else None
            quartiles = self.quartiles.get(ColumnSeries(name, ALL_ROWS), [None] * 3)
            rows.append((name, n, stats.mean, std, stats.lo, *quartiles, stats.hi))
        schema = """column_name string, n_values long, mean double, std double,
            min_value double, q25 double, q50 double, q75 double, max_value double"""
        return local_table(self._spark, rows, schema)

    def shape_moments(self) -> DataFrame:
        """Return the bias-corrected skewness and excess kurtosis of each column."""
        rows = [
            (name, stats.n_values, stats.skewness, stats.kurtosis)
            for name, stats in self.overall().items()
        ]
        schema = "feature string, n_values long, skewness double, kurtosis double"
        return local_table(self._spark, rows, schema)

    def label_correlations(self, top_n: int = 20) -> DataFrame:
        """Return the `top_n` columns by absolute correlation with the label, where defined."""
        correlations = []
        for name in self._columns:
            legit, fraud = (
                self.summaries.get(ColumnSeries(name, group)) for group in CLASSES
            )
            if legit and fraud and min(legit.lo, fraud.lo) < max(legit.hi, fraud.hi):
                correlations.append(
                    (
                        name,
                        legit.n_values + fraud.n_values,
                        _point_biserial(legit, fraud),
                    )
                )
        strongest = sorted(correlations, key=lambda entry: -abs(entry[2]))[:top_n]
        rows = [
            (name, rank, *rest) for rank, (name, *rest) in enumerate(strongest, start=1)
        ]
        schema = "feature string, rank_no int, n_rows long, correlation double"
        return local_table(self._spark, rows, schema)

    def histograms(self, n_bins: int = 40) -> DataFrame:
        """Compute an equal-width histogram over each series' own range, including empty bins.

        Returns feature, row_group, bin_no, bin_lo, bin_hi, n_rows, density, mean and skewness.
        """
        rows = []
        for series, stats in self.summaries.items():
            padding = 0.5 if stats.lo == stats.hi else 0.0
            bounds = (stats.lo - padding, stats.hi + padding)
            rows.append((series, *bounds, stats.n_values, stats.mean, stats.skewness))
        ranges = self._per_series(
            rows, "lo double, hi double, n long, mean double, skewness double"
        )
        bins = EqualWidthBins("lo", "hi", n_bins)
        counts = (
            self._values.join(F.broadcast(ranges), "position")
            .groupBy("position", F.expr(bins.number_of("value")).alias("bin_no"))
            .count()
        )
        return (
            ranges.selectExpr("*", f"explode(sequence(0, {n_bins - 1})) as bin_no")
            .join(F.broadcast(counts), ["position", "bin_no"], "left")
            .selectExpr(
                *ColumnSeries._fields,
                "bin_no",
                f"{bins.edge('bin_no')} as bin_lo",
                f"{bins.edge('bin_no + 1')} as bin_hi",
                "coalesce(count, 0) as n_rows",
                f"try_divide(coalesce(count, 0), n * {bins.width}) as density",
                "mean",
                "skewness",
            )
        )

    def box_stats(self) -> DataFrame:
        """Return the quartiles, whiskers and outlier counts of each series."""
        box_bounds = self._per_series(
            [
                (series, *q, *iqr_fence(q[0], q[2]))
                for series, q in self.quartiles.items()
            ],
            "q25 double, q50 double, q75 double, lo double, hi double",
        )
        aggregates = {
            "n_values": "count(*)",
            "mean": statistics.mean("value"),
            "whisker_lo": "min(inside)",
            "whisker_hi": "max(inside)",
            "n_outliers": "count(*) - count(inside)",
        }
        return (
            self._values.join(F.broadcast(box_bounds), "position")
            .withColumn(
                "inside", F.expr("if(value >= lo and value <= hi, value, null)")
            )
            .groupBy("position")
            .agg(*sql.to_aliased_columns(aggregates))
            .join(F.broadcast(box_bounds), "position")
            .selectExpr(
                *ColumnSeries._fields,
                "n_values",
                "mean",
                "q25",
                "q50",
                "q75",
                "q75 - q25 as iqr",
                "whisker_lo",
                "whisker_hi",
                "n_outliers",
                "n_outliers / n_values as outlier_share",
            )
        )

    def _per_series(self, rows: Sequence[tuple], schema: str) -> DataFrame:
        """Build a lookup table from (series, *values) rows, with at most three rows per column."""
        indexed_rows = [
            (self._series.index(series), *series, *values) for series, *values in rows
        ]
        full_schema = f"position int, feature string, row_group string, {schema}"
        return local_table(self._spark, indexed_rows, full_schema)


def _point_biserial(legit: ColumnSummary, fraud: ColumnSummary) -> float:
    """Compute the Pearson correlation with a binary label from per-class means and variances."""
    fraud_rate = fraud.n_values / (legit.n_values + fraud.n_values)
    between_class = (fraud.mean - legit.mean) * math.sqrt(fraud_rate * (1 - fraud_rate))
    within_class = math.sqrt(
        fraud_rate * fraud.variance + (1 - fraud_rate) * legit.variance
    )
    return between_class / math.hypot(between_class, within_class)
