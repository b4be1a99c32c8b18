"""Compute the count, mean, variance and range of many columns in one scan."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions import statistics
from cardsift.plans.long_form import melt


class Moments(NamedTuple):
    """Statistics of a column's finite values; `variance` is the population variance."""

    n_values: int = 0
    mean: float | None = None
    variance: float | None = None
    min_value: float | None = None
    max_value: float | None = None

    @property
    def sample_std(self) -> float | None:
        if self.n_values < 2:
            return None
        return math.sqrt(self.variance * self.n_values / (self.n_values - 1))


def moments_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `position` and the `Moments` fields for each column that has finite values."""
    return (
        melt(df, columns)
        .groupBy("position")
        .agg(
            F.count("value").alias("n_values"),
            F.expr(statistics.mean("value")).alias("mean"),
            F.expr(statistics.variance("value")).alias("variance"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def column_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Collect the moments of each column, in the order given."""
    moments = {
        row[0]: Moments(*row[1:]) for row in moments_table(df, columns).collect()
    }
    return {
        name: moments.get(position, Moments()) for position, name in enumerate(columns)
    }
