"""The Yeo-Johnson power transform, fitted by maximum likelihood over all rows.

Each scan evaluates a few candidate powers for every column at once. The likelihood is concave in
the power, so the signs of its derivative bracket the optimum, and the secant method selects the
next candidates. A typical column converges in about four scans.

For a column with low variance around a large value, the optimal power can make the transformed
values overflow or round to the same number. The search therefore uses `_AnchoredTransform` values,
which preserve the distribution's shape at any power and always fit in a double.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions import sql, statistics
from cardsift.operators.column_profile import ColumnProfile, ColumnSummary
from cardsift.operators.stage import Stage
from cardsift.plans.long_form import melt, column_name_at
from cardsift.plans.staging import local_table

logger = logging.getLogger(__name__)

SKEW_LIMIT = 1.0

# Powers are searched in integer steps of this size, to within two steps (0.00006) of the optimum.
_POWER_RESOLUTION = 2.0**-15
_INITIAL_POWERS = (-1, 0, 0.5, 1, 1.5, 2, 3)
# Transformed values must have finite moments and keep seven digits of precision over their range.
_MAX_ABS_VALUE = 1e70
_MIN_RELATIVE_RANGE = 1e-9


def _anchor(summary: ColumnSummary, power: float) -> float:
    """Return the endpoint of the column's range at which the transform is steepest."""
    return summary.hi if power > 1 else summary.lo


class _AnchoredTransform(NamedTuple):
    """SQL expressions for the transform, shifted and scaled to be 0 with slope 1 at an anchor.

    `after` is the transformed value and `log_slope` is the logarithm of its slope. The
    `*_by_power` fields are their derivatives with respect to the power.
    """

    after: str
    after_by_power: str
    log_slope: str
    log_slope_by_power: str

    @classmethod
    def of(cls, value: str, power: str, anchor: str) -> _AnchoredTransform:
        sign = f"if({anchor} < 0, -1D, 1D)"
        magnitude = f"abs({anchor})"
        exponent = f"if({anchor} < 0, 2 - {power}, {power})"
        aligned = f"({sign} * {value})"
        # Split the log-space distance from anchor to value at zero: `near_log` is the part on the
        # anchor's side, and `far_log` is the part on the opposite side.
        clipped = f"if({aligned} < 0, 0D, {aligned})"
        near_log = f"""if(2 * {clipped} > {magnitude},
            log1p(({clipped} - {magnitude}) / (1 + {magnitude})), log1p({clipped}) - log1p({magnitude}))"""
        far_log = f"if({aligned} < 0, log1p(-{aligned}), 0D)"
        far_exponent = f"(2 - {exponent})"

        def combine_terms(near_expr: str, far_expr: str) -> str:
            scaled_far = f"pow(1 + {magnitude}, 1 - {exponent}) * ({far_expr})"
            return f"((1 + {magnitude}) * {near_expr} + if({aligned} < 0, {scaled_far}, 0D))"

        far_term = statistics.box_cox_of_log(far_log, far_exponent)
        far_derivative = f"log1p({magnitude}) * {far_term} + {_box_cox_derivative(far_log, far_exponent)}"
        return cls(
            after=f"{sign} * {combine_terms(statistics.box_cox_of_log(near_log, exponent), f'-{far_term}')}",
            after_by_power=combine_terms(
                _box_cox_derivative(near_log, exponent), far_derivative
            ),
            log_slope=f"({exponent} - 1) * ({near_log} - {far_log})",
            log_slope_by_power=f"{sign} * ({near_log} - {far_log})",
        )


def _box_cox_derivative(log_value: str, exponent: str) -> str:
    """Return SQL for the derivative of `statistics.box_cox_of_log` with respect to its exponent."""
    scaled_log = f"({exponent} * {log_value})"
    return f"""if(abs({scaled_log}) < 1e-8, {log_value} * {log_value} / 2,
        ({scaled_log} * exp({scaled_log}) - expm1({scaled_log})) / ({exponent} * {exponent}))"""


def _fit_statistics(
    df: DataFrame,
    columns: Sequence[str],
    candidates: Iterable[tuple[int, float, float]],
) -> DataFrame:
    """Compute log-likelihood, its derivative and skewness for each (position, power, anchor)."""
    candidates_df = local_table(
        df.sparkSession, candidates, "position int, power double, anchor double"
    )
    transform_exprs = _AnchoredTransform.of("value", "power", "anchor")._asdict()
    aggregates = {
        "n_values": "count(*)",
        "log_likelihood": "sum(log_slope) - count(*) * ln(var_pop(after)) / 2",
        "derivative": """sum(log_slope_by_power)
            - count(*) * try_divide(covar_pop(after, after_by_power), var_pop(after))""",
        "skew_before": statistics.skewness("value"),
        "skew_after": statistics.skewness("after"),
    }
    return (
        melt(df, columns)
        .join(F.broadcast(candidates_df), "position")
        .select("*", *sql.to_aliased_columns(transform_exprs))
        .groupBy("position", "power")
        .agg(*sql.to_aliased_columns(aggregates))
    )


def _fits_double_precision(summary: ColumnSummary, power: float) -> bool:
    bounds = np.array([summary.lo, summary.hi])
    exponents = np.where(bounds < 0, 2 - power, power)
    log_abs = np.log1p(np.abs(bounds))
    with np.errstate(all="ignore"):
        magnitudes = np.where(
            exponents == 0, log_abs, np.expm1(exponents * log_abs) / exponents
        )
    lo, hi = np.sign(bounds) * magnitudes
    return (
        magnitudes.max() < _MAX_ABS_VALUE
        and hi - lo > _MIN_RELATIVE_RANGE * magnitudes.max()
    )


class _PowerSearch:
    """Bracketed secant search for one column's optimal power, in steps of `_POWER_RESOLUTION`."""

    def __init__(self) -> None:
        self._derivative: dict[int, float] = {}

    @property
    def best_power(self) -> float:
        return (
            min(self._bracket(), key=lambda step: abs(self._derivative[step]))
            * _POWER_RESOLUTION
        )

    def record(self, power: float, derivative: float | None) -> None:
        """Record a derivative; if null or non-finite, steer towards power 1 (the identity)."""
        is_finite = derivative is not None and np.isfinite(derivative)
        self._derivative[round(power / _POWER_RESOLUTION)] = (
            derivative if is_finite else 1 - power
        )

    def next_powers(self) -> list[float]:
        """Return the powers to evaluate next, or an empty list once the search has converged."""
        powers = (
            {step * _POWER_RESOLUTION for step in self._proposals()}
            if self._derivative
            else _INITIAL_POWERS
        )
        return [
            float(power)
            for power in powers
            if round(power / _POWER_RESOLUTION) not in self._derivative
        ]

    def _bracket(self) -> tuple[int | None, int | None]:
        """Return the highest step with a positive derivative and the next evaluated step."""
        lo = max(
            (step for step, slope in self._derivative.items() if slope > 0),
            default=None,
        )
        return lo, min(
            (step for step in self._derivative if lo is None or step > lo), default=None
        )

    def _proposals(self) -> set[int]:
        lo, hi = self._bracket()
        if lo is None or hi is None:
            return {
                (hi if lo is None else lo) * factor for factor in (2, 4, 8, 16, 32, 64)
            }
        if hi - lo <= 2:
            return set()
        # Also bisect the bracket to guarantee progress when the secant estimate is poor.
        candidates = {(lo + hi) // 2}
        (a, slope_a), (b, slope_b) = sorted(
            self._derivative.items(), key=lambda item: abs(item[1])
        )[:2]
        if slope_a != slope_b:
            root = round(a + (b - a) * slope_a / (slope_a - slope_b))
            candidates |= {root - 1, root + 1}
        return {step for step in candidates if lo < step < hi}


@dataclass
class PowerTransform(Stage):
    """Applies Yeo-Johnson in place to columns whose absolute skewness exceeds `SKEW_LIMIT`.

    `rescaled` lists the columns whose transformed values would overflow or lose precision as
    doubles. These keep their power, ordering and distribution shape, but are shifted and scaled
    to be 0 with slope 1 at their anchor.
    """

    powers: dict[str, float]
    anchors: dict[str, float]
    rescaled: list[str]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> PowerTransform:
        return cls.from_summaries(df, ColumnProfile(df, columns).overall())

    @classmethod
    def from_summaries(
        cls, df: DataFrame, columns: Mapping[str, ColumnSummary]
    ) -> PowerTransform:
        """Fit the transform using precomputed column summaries."""
        skewed = {
            name: summary
            for name, summary in columns.items()
            if abs(summary.skewness or 0) > SKEW_LIMIT
        }
        summaries = list(skewed.values())
        searches = [_PowerSearch() for _ in skewed]
        while pending := [
            (i, p) for i, search in enumerate(searches) for p in search.next_powers()
        ]:
            candidates = [
                (i, power, _anchor(summaries[i], power)) for i, power in pending
            ]
            stats_df = _fit_statistics(df, list(skewed), candidates)
            for i, *result in sorted(
                stats_df.select("position", "power", "derivative").collect()
            ):
                searches[i].record(*result)

        powers = {name: search.best_power for name, search in zip(skewed, searches)}
        rescaled = [
            name
            for name in skewed
            if not _fits_double_precision(skewed[name], powers[name])
        ]
        for name in rescaled:
            logger.warning(
                "Doubles cannot hold %s at power %s; it is rescaled", name, powers[name]
            )
        return cls(
            powers,
            {name: _anchor(skewed[name], powers[name]) for name in skewed},
            rescaled,
        )

    def report(self, train_df: DataFrame) -> DataFrame:
        """Report each column's power, log-likelihood, and skewness before and after transforming."""
        fitted_params = zip(
            range(len(self.powers)), self.powers.values(), self.anchors.values()
        )
        return _fit_statistics(train_df, list(self.powers), fitted_params).select(
            column_name_at(list(self.powers)).alias("feature"),
            "n_values",
            "skew_before",
            F.col("power").alias("fitted_power"),
            "log_likelihood",
            "skew_after",
        )

    def formula(self, name: str) -> str:
        """Return the SQL expression for one transformed column."""
        value = sql.finite(name)
        power = sql.double(self.powers[name])
        if name in self.rescaled:
            return _AnchoredTransform.of(
                value, power, sql.double(self.anchors[name])
            ).after
        return statistics.yeo_johnson(value, power)

    def unscaled(self, name: str, transformed: str) -> str:
        """Return SQL mapping `formula` output to the standard Yeo-Johnson scale; may lose precision."""
        if name not in self.rescaled:
            return transformed
        power = sql.double(self.powers[name])
        anchor = sql.double(self.anchors[name])
        slope = f"pow(1 + abs({anchor}), signum({anchor}) * ({power} - 1))"
        return f"{statistics.yeo_johnson(anchor, power)} + {slope} * {transformed}"

    def _transform(self, df: DataFrame) -> DataFrame:
        return sql.with_sql_columns(
            df, {name: self.formula(name) for name in self.powers}
        )
