"""Missing value imputation, fitted on training data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions import sql
from cardsift.operators.columns import select_by_name
from cardsift.operators.stage import Stage
from cardsift.plans.long_form import melt, column_name_at
from cardsift.plans.moments import column_moments
from cardsift.plans.neighbours import as_points, nearest, nearest_approx
from cardsift.plans.order_statistics import column_quantiles
from cardsift.plans.staging import checkpointed
from cardsift.schema import ID
from cardsift.settings import validate_choice


def missing_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode to one row per missing value, adding that value's `position` in `columns`."""
    finite_flags = sql.array(map(sql.is_finite, columns))
    cells_df = df.selectExpr("*", f"posexplode({finite_flags}) as (position, _known)")
    return cells_df.filter("not _known").drop("_known")


def _compute_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the mode of each column, breaking ties by the smallest value.

    Aggregates in stages because Spark's `mode` holds all distinct values of a column in one task.
    """
    counts_df = melt(df, columns).groupBy("position", "value").count()
    candidates_df = counts_df.groupBy("position", "count").agg(
        F.min("value").alias("value")
    )
    modes = dict(
        candidates_df.groupBy("position").agg(F.max_by("value", "count")).collect()
    )
    return {name: modes.get(position) for position, name in enumerate(columns)}


@dataclass
class SimpleImputer(Stage):
    """Imputes missing values with the column's training mean, median or mode."""

    strategy: str
    fills: dict[str, float | None]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str], strategy: str) -> SimpleImputer:
        validate_choice("imputation strategy", strategy, "mean", "median", "mode")
        if strategy == "mean":
            fills = {
                name: moments.mean
                for name, moments in column_moments(df, columns).items()
            }
        elif strategy == "median":
            fills = {
                name: quantiles[0]
                for name, quantiles in column_quantiles(df, columns, [0.5]).items()
            }
        else:
            fills = _compute_modes(df, columns)
        return cls(strategy, fills)

    def _transform(self, df: DataFrame) -> DataFrame:
        impute_exprs = {
            name: f"if({sql.is_finite(name)}, {sql.quote(name)}, {sql.double(fill_value)})"
            for name, fill_value in self.fills.items()
        }
        return sql.with_sql_columns(df, impute_exprs)


@dataclass
class KNNImputer(Stage):
    """Imputes a missing value with the mean of its `k` nearest donors.

    A donor is a training row that has a value for the feature. Falls back to the column mean if
    the row shares no observed feature with any donor. This stage runs a neighbour search and
    joins, so streaming queries must apply it inside `foreachBatch`. With `exact=False` the search
    is approximate: it may miss a few nearest donors, but is much cheaper on large tables.
    """

    donors: DataFrame
    means: dict[str, float | None]
    k: int
    id_column: str
    exact: bool = True

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        k: int = 5,
        id_column: str = ID,
        exact: bool = True,
    ) -> KNNImputer:
        means = SimpleImputer.fit(df, columns, "mean").fills
        return cls(as_points(df, columns, id_column), means, k, id_column, exact)

    def fills(self, df: DataFrame) -> DataFrame:
        """Return (id, feature, filled_value, n_donors, donor_ids) for each missing value."""
        columns = list(self.means)
        missing_df = missing_cells(df, columns)
        queries_df = checkpointed(
            as_points(missing_df, columns, self.id_column, needs="position")
        )
        searchable_df = queries_df.filter("array_max(vector) is not null")
        find_neighbours = nearest if self.exact else nearest_approx
        donors = F.sort_array(
            F.collect_list(F.struct("neighbour_rank", "neighbour_id"))
        )
        donor_means_df = (
            find_neighbours(searchable_df, self.donors, self.k, skip_self=False)
            .groupBy("id", "needs")
            .agg(
                F.avg("needed_value").alias("donated"),
                donors["neighbour_id"].alias("donors"),
            )
        )
        means = sql.array(map(sql.double, self.means.values()))
        return queries_df.join(donor_means_df, ["id", "needs"], "left").select(
            F.col("id").alias(self.id_column),
            column_name_at(columns, "needs").alias("feature"),
            F.expr(f"coalesce(donated, {means}[needs]) as filled_value"),
            F.expr("coalesce(array_size(donors), 0) as n_donors"),
            F.expr("coalesce(donors, array()) as donor_ids"),
        )

    def apply_fills(self, df: DataFrame, fills_df: DataFrame) -> DataFrame:
        """Join the output of `fills` back to `df` and replace the missing values."""
        fill_map = F.map_from_entries(
            F.collect_list(F.struct("feature", "filled_value"))
        )
        row_fills_df = fills_df.groupBy(self.id_column).agg(fill_map.alias("_fills"))
        impute_exprs = {
            name: f"if({sql.is_finite(name)}, {sql.quote(name)}, _fills[{sql.string(name)}])"
            for name in self.means
        }
        return select_by_name(
            sql.with_sql_columns(
                df.join(row_fills_df, self.id_column, "left"), impute_exprs
            ),
            *df.columns,
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.apply_fills(df, checkpointed(self.fills(df)))
