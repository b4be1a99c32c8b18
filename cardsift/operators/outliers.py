"""Fit outlier fences (lower and upper bounds) and flag, clip or remove values outside them.

Bounds are inclusive, and a missing value is never an outlier.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.functions import sql
from cardsift.operators.stage import Stage
from cardsift.plans.concurrency import map_concurrently
from cardsift.plans.long_form import melt
from cardsift.plans.moments import column_moments
from cardsift.plans.order_statistics import column_quantiles
from cardsift.plans.staging import local_table
from cardsift.settings import validate_choice

MAX_FLAGGED_COLUMNS = 5
IQR_MULTIPLIER = 1.5

# Maps column name to (lo, hi); both are None for a column with too few values.
Fences = Mapping[str, Sequence[float | None]]


def iqr_fence(q25: float, q75: float) -> tuple[float, float]:
    return q25 - IQR_MULTIPLIER * (q75 - q25), q75 + IQR_MULTIPLIER * (q75 - q25)


def fit_fences(
    df: DataFrame,
    columns: Sequence[str],
    method: str = "zscore",
    zscore_limit: float = 3.0,
) -> Fences:
    """Fit fences at `zscore_limit` sample std devs from the mean, or 1.5 IQR from the quartiles."""
    validate_choice("fence method", method, "zscore", "iqr")
    fences = dict.fromkeys(columns, (None, None))
    if method == "iqr":
        for name, (q25, q75) in column_quantiles(df, columns, (0.25, 0.75)).items():
            if q25 is not None:
                fences[name] = iqr_fence(q25, q75)
    else:
        for name, moments in column_moments(df, columns).items():
            if moments.sample_std is not None:
                max_deviation = zscore_limit * moments.sample_std
                fences[name] = (
                    moments.mean - max_deviation,
                    moments.mean + max_deviation,
                )
    return fences


def _is_outlier(name: str, fence: Sequence[float | None]) -> str:
    lo, hi = map(sql.double, fence)
    return f"coalesce({sql.finite(name)} < {lo} or {sql.finite(name)} > {hi}, false)"


def count_outliers(df: DataFrame, fences: Fences) -> dict[str, int]:
    """Count the outliers in each column."""
    lo, hi = (
        sql.array(sql.double(fence[side]) for fence in fences.values())
        for side in (0, 1)
    )
    outliers_df = melt(df, list(fences)).filter(
        f"value < {lo}[position] or value > {hi}[position]"
    )
    counts = dict(outliers_df.groupBy("position").count().collect())
    return {name: counts.get(position, 0) for position, name in enumerate(fences)}


def outliers_per_row(fences: Fences) -> Column:
    return F.expr(" + ".join(f"int({_is_outlier(*entry)})" for entry in fences.items()))


def remove_outliers(df: DataFrame, fences: Fences) -> DataFrame:
    """Drop rows with any outlier. For training data only, since scoring must return every row."""
    return df.filter(outliers_per_row(fences) == 0)


def fence_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report each column's z-score and IQR fences, with counts of values below and above them."""
    spark = df.sparkSession
    methods = ("zscore", "iqr")
    fitted_fences = map_concurrently(
        spark, lambda method: fit_fences(df, columns, method), methods
    )
    fences_df = local_table(
        spark,
        [
            (position, name, method, *fences[name])
            for method, fences in zip(methods, fitted_fences)
            for position, name in enumerate(columns)
        ],
        "position int, feature string, fence_method string, lo double, hi double",
    )
    join_keys = ["position", "fence_method"]
    counts_df = (
        melt(df, columns)
        .join(F.broadcast(fences_df), "position")
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("n_values"),
            F.expr("count_if(value < lo) as n_below"),
            F.expr("count_if(value > hi) as n_above"),
        )
    )
    count_columns = ["n_values", "n_below", "n_above"]
    report_df = fences_df.join(F.broadcast(counts_df), join_keys, "left").fillna(
        0, count_columns
    )
    return report_df.select("feature", "fence_method", "lo", "hi", *count_columns)


@dataclass
class OutlierFlags(Stage):
    """Adds a 0/1 `<column>_is_outlier` flag for the columns with the most training outliers."""

    fences: Fences

    @classmethod
    def fit(
        cls, df: DataFrame, fences: Fences, n_columns: int = MAX_FLAGGED_COLUMNS
    ) -> OutlierFlags:
        counts = count_outliers(df, fences)
        ranked_columns = sorted(fences, key=lambda name: -counts[name])
        return cls({name: fences[name] for name in ranked_columns[:n_columns]})

    @property
    def names(self) -> list[str]:
        return [f"{column}_is_outlier" for column in self.fences]

    def _transform(self, df: DataFrame) -> DataFrame:
        flags = [f"int({_is_outlier(*entry)})" for entry in self.fences.items()]
        return sql.with_sql_columns(df, dict(zip(self.names, flags)))


@dataclass
class OutlierClip(Stage):
    """Clips outliers to the nearest fence; missing values become null."""

    fences: Fences

    def _transform(self, df: DataFrame) -> DataFrame:
        clip_exprs = {}
        for name, (lo, hi) in self.fences.items():
            clipped = f"least(greatest({sql.quote(name)}, {sql.double(lo)}), {sql.double(hi)})"
            clip_exprs[name] = f"if({sql.is_finite(name)}, {clipped}, null)"
        return sql.with_sql_columns(df, clip_exprs)
