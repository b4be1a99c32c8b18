"""Standard, min-max and robust scaling of individual columns.

MLlib's scalers require vectors, use the sample standard deviation and approximate their quantiles.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cardsift.functions import sql
from cardsift.operators.stage import Stage
from cardsift.plans.moments import column_moments
from cardsift.plans.order_statistics import column_quantiles
from cardsift.settings import validate_choice

SCALERS = ("standard", "minmax", "robust")


@dataclass
class Scaler(Stage):
    """Scales each column to (x - center) / scale, without clipping."""

    scales: Mapping[str, Sequence[float | None]]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], method: str = "standard"
    ) -> Scaler:
        """Fit the mean and population standard deviation, minimum and range, or median and IQR."""
        validate_choice("scaler", method, *SCALERS)
        scales = dict.fromkeys(columns, (None, None))
        if method == "robust":
            for name, (q25, q50, q75) in column_quantiles(
                df, columns, (0.25, 0.5, 0.75)
            ).items():
                if q50 is not None:
                    scales[name] = (q50, q75 - q25)
        else:
            for name, moments in column_moments(df, columns).items():
                if moments.n_values and method == "minmax":
                    scales[name] = (
                        moments.min_value,
                        moments.max_value - moments.min_value,
                    )
                elif moments.n_values:
                    scales[name] = (moments.mean, math.sqrt(moments.variance))
        return cls(
            {name: (center, scale or 1.0) for name, (center, scale) in scales.items()}
        )

    def formula(self, name: str) -> str:
        """Return the SQL expression that scales the given column."""
        center, scale = map(sql.double, self.scales[name])
        return f"({sql.finite(name)} - {center}) / {scale}"

    def _transform(self, df: DataFrame) -> DataFrame:
        return sql.with_sql_columns(
            df, {name: self.formula(name) for name in self.scales}
        )
