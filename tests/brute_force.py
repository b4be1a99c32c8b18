"""Brute-force reference implementations of the statistics, written from their definitions."""

import math
from decimal import MAX_EMAX, MIN_EMIN, Context, Decimal, localcontext

import numpy as np
import pandas as pd

_HIGH_PRECISION_CONTEXT = Context(prec=34, Emin=MIN_EMIN, Emax=MAX_EMAX)


def finite_values(column: pd.Series) -> np.ndarray:
    values = column.to_numpy(float, na_value=np.nan)
    return values[np.isfinite(values)]


def nearest_neighbours(
    query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> list[tuple]:
    """Return (distance, id) for the k nearest vectors by NaN-aware Euclidean distance."""
    neighbours = []
    for candidate_id, vector in zip(ids, vectors):
        present = ~np.isnan(query - vector)
        if present.any():
            squared_dist = np.square(query - vector)[present].sum()
            neighbours.append(
                (math.sqrt(len(query) / present.sum() * squared_dist), candidate_id)
            )
    return sorted(neighbours)[:k]


def average_precision(labels, scores) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )


def roc_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def best_threshold(labels, scores) -> float:
    def fbeta(threshold: float) -> float:
        flagged = np.asarray(scores) >= threshold
        return 1.25 * labels[flagged].sum() / (0.25 * labels.sum() + flagged.sum() or 1)

    return max(np.linspace(0.01, 0.99, 200), key=fbeta)


def digamma(n: int) -> float:
    return math.fsum(1 / i for i in range(1, n)) - np.euler_gamma


def mutual_information(values: np.ndarray, labels: np.ndarray) -> float:
    """Estimate mutual information with the k-nearest-neighbour method, assuming no tied values."""
    terms = []
    for value, label in zip(values, labels):
        distances = np.abs(values - value)
        class_size = int((labels == label).sum())
        k = min(3, class_size - 1)
        n_within_radius = int(
            (distances < np.sort(distances[labels == label])[k]).sum()
        )
        terms.append(digamma(k) - digamma(class_size) - digamma(n_within_radius))
    return max(0.0, digamma(len(values)) + float(np.mean(terms)))


def yeo_johnson(values: np.ndarray, power: float) -> np.ndarray:
    def boxcox1p(x: np.ndarray, exponent: float) -> np.ndarray:
        return (
            np.log1p(x)
            if exponent == 0
            else np.expm1(exponent * np.log1p(x)) / exponent
        )

    return boxcox1p(np.maximum(values, 0), power) - boxcox1p(
        np.maximum(-values, 0), 2 - power
    )


def centred_yeo_johnson(values: np.ndarray, power: float) -> np.ndarray:
    """Return the mean-centred transform, using Decimal to avoid overflow at extreme powers."""
    signs = np.array([Decimal(-1 if value < 0 else 1) for value in values])
    exponents = 1 + signs * (Decimal(power) - 1)
    power_terms = (
        signs * (1 + abs(np.array([*map(Decimal, values)]))) ** exponents / exponents
    )
    constants = signs / exponents
    shifted = power_terms - (constants - constants[0])
    return shifted - shifted.mean()


def skew_after(values: np.ndarray, power: float) -> float:
    with localcontext(_HIGH_PRECISION_CONTEXT):
        centred = centred_yeo_johnson(values, power)
        return pd.Series(centred / abs(centred).max()).astype(float).skew()


def log_likelihood(values: np.ndarray, power: float) -> Decimal:
    with localcontext(_HIGH_PRECISION_CONTEXT):
        log_sum = sum(
            (1 + abs(value)).ln().copy_sign(value) for value in map(Decimal, values)
        )
        variance = (centred_yeo_johnson(values, power) ** 2).mean()
        return (Decimal(power) - 1) * log_sum - len(values) * variance.ln() / 2
