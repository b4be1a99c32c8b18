"""Pearson correlations over pairwise-complete observations.

MLlib's correlation matrix cannot skip missing values, and one SQL aggregate per pair would need
thousands of aggregation buffers. Instead, each task reduces its rows to centred co-moments with
matrix products, and Spark merges those per pair (Chan, Golub and LeVeque 1979).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsift.functions import sql
from cardsift.plans.long_form import column_name_at
from cardsift.plans.staging import local_table


class _CoMoments(NamedTuple):
    """Square matrices whose entry [a, b] describes column a over rows where a and b are finite."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    @classmethod
    def of_complete(cls, rows: np.ndarray) -> _CoMoments:
        # Shift by the first row so a constant column centres to exactly zero, without rounding.
        mean = rows[0] + (rows - rows[0]).mean(axis=0)
        products = (rows - mean).T @ (rows - mean)
        ones = np.ones_like(products)
        squares = np.diag(products)[:, None] * ones
        return cls(len(rows) * ones, mean[:, None] * ones, squares, products)

    @classmethod
    def of_gappy(cls, rows: np.ndarray) -> _CoMoments:
        n, mean, squares, products = np.zeros((4, rows.shape[1], rows.shape[1]))
        is_finite = np.isfinite(rows)
        filled = np.where(is_finite, rows, 0.0)
        for a in range(rows.shape[1]):
            pair_mask = is_finite & is_finite[:, [a]]
            shift = filled[pair_mask.argmax(axis=0), a]
            n[a] = pair_mask.sum(axis=0)
            mean[a] = shift + ((filled[:, [a]] - shift) * pair_mask).sum(
                axis=0
            ) / np.maximum(n[a], 1)
        for a in range(rows.shape[1]):
            centred = (filled[:, [a]] - mean[a]) * (is_finite & is_finite[:, [a]])
            squares[a] = np.square(centred).sum(axis=0)
            products[a] = (centred * (filled - mean[:, a])).sum(axis=0)
        return cls(n, mean, squares, products)

    def merge(self, other: _CoMoments) -> _CoMoments:
        n = self.n + other.n
        delta = other.mean - self.mean
        weight = other.n / np.maximum(n, 1)
        return _CoMoments(
            n,
            np.where(self.n > 0, self.mean + delta * weight, other.mean),
            self.squares + other.squares + delta * delta * self.n * weight,
            self.products + other.products + delta * delta.T * self.n * weight,
        )


def _compute_comoments(batches: Iterator[pa.RecordBatch]) -> Iterator[_CoMoments]:
    for batch in batches:
        rows = np.column_stack([np.asarray(column) for column in batch.columns])
        is_complete = np.isfinite(rows).all(axis=1)
        if is_complete.any():
            yield _CoMoments.of_complete(rows[is_complete])
        if not is_complete.all():
            yield _CoMoments.of_gappy(rows[~is_complete])


def _summarise_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row of co-moments per column pair with observations in this partition."""
    batch_moments = _compute_comoments(batches)
    if first := next(batch_moments, None):
        total = reduce(_CoMoments.merge, batch_moments, first)
        a, b = total.n.nonzero()
        yield pa.record_batch(
            {
                "a": a.astype("i4"),
                "b": b.astype("i4"),
                "n": total.n[a, b].astype("i8"),
                "mean_a": total.mean[a, b],
                "mean_b": total.mean[b, a],
                "squares_a": total.squares[a, b],
                "squares_b": total.squares[b, a],
                "products": (total.products[a, b] + total.products[b, a]) / 2,
            }
        )


def compute_pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return (a, b, n_rows, correlation) for every ordered pair of indices into `columns`.

    The correlation is null where either column is constant over the pair's rows.
    """
    partial_moments = df.selectExpr(
        *[f"double({sql.quote(name)})" for name in columns]
    ).mapInArrow(
        _summarise_partition,
        "a int, b int, n long, mean_a double, mean_b double,"
        " squares_a double, squares_b double, products double",
    )
    pair_window = Window.partitionBy("a", "b")
    offsets = {
        side: F.col(f"mean_{side}") - F.min(f"mean_{side}").over(pair_window)
        for side in "ab"
    }

    def pool_moments(within: str, left: str, right: str) -> str:
        between = (
            f"sum(n * {left} * {right}) - sum(n * {left}) * sum(n * {right}) / sum(n)"
        )
        return f"(sum({within}) + ({between}))"

    correlation = (
        f"try_divide({pool_moments('products', 'offset_a', 'offset_b')},"
        f" sqrt({pool_moments('squares_a', 'offset_a', 'offset_a')})"
        f" * sqrt({pool_moments('squares_b', 'offset_b', 'offset_b')}))"
    )
    merged = (
        partial_moments.withColumns(
            {f"offset_{side}": offset for side, offset in offsets.items()}
        )
        .groupBy("a", "b")
        .agg(F.sum("n").alias("n"), F.expr(correlation).alias("r"))
    )
    pairs = local_table(
        df.sparkSession, product(range(len(columns)), repeat=2), "a int, b int"
    )
    return pairs.join(F.broadcast(merged), ["a", "b"], "left").selectExpr(
        "a",
        "b",
        "coalesce(n, 0) as n_rows",
        "if(a = b or abs(r) > 1, signum(r), r) as correlation",
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the correlation of every ordered pair of columns, keyed by column name."""
    return compute_pairwise_correlations(df, columns).select(
        column_name_at(columns, "a").alias("feature_a"),
        column_name_at(columns, "b").alias("feature_b"),
        "n_rows",
        "correlation",
    )
