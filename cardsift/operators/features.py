"""Time, amount and interaction features for transactions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from cardsift.functions import clock, sql
from cardsift.operators.stage import Stage
from cardsift.plans.concurrency import run_concurrently
from cardsift.plans.moments import column_moments
from cardsift.plans.order_statistics import column_quantiles
from cardsift.schema import AMOUNT, TIME

TIME_FEATURES = (
    "hour_of_day",
    "day_of_week",
    "is_night",
    "is_weekend",
    "is_business_hr",
    "hour_sin",
    "hour_cos",
)
AMOUNT_FEATURES = (
    "log_amount",
    "amount_zscore",
    "amount_sqrt",
    "amount_bin",
    "is_high_value",
)

# Column pairs multiplied to create interaction terms for linear models.
INTERACTION_PAIRS = (("v1", "v2"), ("v3", "v4"), ("v14", "v17"), ("log_amount", "v14"))

# Avoids division by zero in the z-score when the amount is constant.
ZSCORE_EPSILON = 1e-9


def log_amount(column: str = AMOUNT) -> str:
    """Return SQL for ln(1 + amount), which is null for an amount of -1 or less."""
    return f"log1p({sql.finite(column)})"


def amount_zscore(mean: float | None, std: float | None, column: str = AMOUNT) -> str:
    """Return SQL for the amount's z-score, given its mean and sample standard deviation."""
    denominator = f"({sql.double(std)} + {sql.double(ZSCORE_EPSILON)})"
    return f"({sql.finite(column)} - {sql.double(mean)}) / {denominator}"


@dataclass
class TimeFeatures(Stage):
    """Replaces the elapsed seconds column with `TIME_FEATURES`.

    The hour also gets a cyclical (sin/cos) encoding, so that 23:00 is adjacent to midnight.
    """

    column: str = TIME

    def _transform(self, df: DataFrame) -> DataFrame:
        time_part_exprs = {
            "hour_of_day": clock.hour_of_day(self.column),
            "day_of_week": clock.day_of_week(self.column),
        }
        derived_exprs = {
            "is_night": "int(hour_of_day >= 22 or hour_of_day <= 6)",
            "is_weekend": "int(day_of_week >= 5)",
            "is_business_hr": "int(hour_of_day between 9 and 17)",
            "hour_sin": "sin(2 * pi() * hour_of_day / 24)",
            "hour_cos": "cos(2 * pi() * hour_of_day / 24)",
        }
        return sql.with_sql_columns(
            sql.with_sql_columns(df, time_part_exprs), derived_exprs
        ).drop(self.column)


@dataclass
class AmountFeatures(Stage):
    """Adds `AMOUNT_FEATURES`. Bins are the training quintiles and include their upper edge."""

    mean: float | None
    std: float | None
    high_value: float | None
    edges: list[float] | None
    column: str = AMOUNT

    @classmethod
    def fit(cls, df: DataFrame, column: str = AMOUNT) -> AmountFeatures:
        probabilities = (0, 0.2, 0.4, 0.6, 0.8, 0.95, 0.99)
        moments, (minimum, *quintiles, p95, p99) = run_concurrently(
            df.sparkSession,
            lambda: column_moments(df, [column])[column],
            lambda: column_quantiles(df, [column], probabilities)[column],
        )
        # Deduplicate edges caused by tied amounts. The outer bins are unbounded, so edges at
        # either end of the range (the minimum and the 99th percentile) are redundant.
        edges = sorted(set(quintiles) - {minimum, p99}) if moments.n_values else None
        return cls(moments.mean, moments.sample_std, p95, edges, column)

    def _transform(self, df: DataFrame) -> DataFrame:
        amount = sql.finite(self.column)
        first_bin = (
            "int(null)" if self.edges is None else f"if({amount} is null, null, 0)"
        )
        edge_indicators = [
            f"int({amount} > {sql.double(edge)})" for edge in self.edges or ()
        ]
        return sql.with_sql_columns(
            df,
            {
                "log_amount": log_amount(self.column),
                "amount_zscore": amount_zscore(self.mean, self.std, self.column),
                "amount_sqrt": f"sqrt(if({amount} < 0, 0, {amount}))",
                "amount_bin": " + ".join([first_bin, *edge_indicators]),
                "is_high_value": f"int({amount} > {sql.double(self.high_value)})",
            },
        )


@dataclass
class Interactions(Stage):
    """Adds the product `<a>_x_<b>` for each pair in `INTERACTION_PAIRS` whose columns exist."""

    def _transform(self, df: DataFrame) -> DataFrame:
        interaction_exprs = {
            f"{left}_x_{right}": f"{sql.finite(left)} * {sql.finite(right)}"
            for left, right in INTERACTION_PAIRS
            if {left, right} <= set(df.columns)
        }
        return sql.with_sql_columns(df, interaction_exprs)
