"""Classify document quality with regularized quadratic discriminant analysis (QDA).

Each class is modeled as a Gaussian over a few language-independent text features. Good documents
cluster tightly while poor ones vary in many directions. Per-class covariances capture this, which
a linear decision boundary cannot.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.llm.batches import concatenate_parts, map_texts
from cardsift.llm.characters import (
    DIGIT,
    END,
    PAUSE,
    SPACE,
    STOP,
    SYMBOL,
    UPPER,
    CharacterBatch,
)
from cardsift.llm.rows import resolve_binary_labels, measure_and_join
from cardsift.llm.storage import to_json_dict
from cardsift.sources.folders import Folder

SHRINKAGE = 0.05
THRESHOLD = 0.5
MODEL_FILE = "quality.json"

# To stabilize variance, sizes get a log transform and ratios an arcsine square root transform.
SIZE_FEATURES = ("words", "word_length", "line_length")
RATIO_FEATURES = (
    "capitals",
    "digits",
    "spaces",
    "stops",
    "pauses",
    "symbols",
    "short_words",
    "distinct_words",
    "top_word",
    "repeated_word_pairs",
    "repeated_line_characters",
    "finished_lines",
)
N_STATISTICS = len(SIZE_FEATURES) + len(RATIO_FEATURES)

_MIN_VARIANCE = 1e-6


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Compute the transformed `SIZE_FEATURES` and `RATIO_FEATURES` over each row's full text.

    Returns (doc_id, statistics). Null text is treated as empty and a ratio with a zero denominator
    is 0, so all values are finite. Very long texts are processed in chunks, and only per-word and
    per-line data is held in memory for the whole text.
    """
    return docs.select(
        "doc_id",
        map_texts(_compute_text_statistics, "array<double>").alias("statistics"),
    )


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian with its covariance's inverse Cholesky factor precomputed."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_prior: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to an additive constant shared by all classes."""
        mahalanobis_sq = np.square((features - self.mean) @ self.inverse_factor.T).sum(
            axis=1
        )
        return (
            self.log_prior
            + np.log(self.inverse_factor.diagonal()).sum()
            - mahalanobis_sq / 2
        )


@dataclass(frozen=True)
class QualityModel:
    poor: Gaussian
    good: Gaussian

    @classmethod
    def fit(
        cls,
        statistics: DataFrame,
        labels: DataFrame,
        label_column: str = "quality",
        shrinkage: float = SHRINKAGE,
    ) -> QualityModel:
        """Fit on all labeled rows of `compute_document_statistics`, aggregating moments in Spark.

        Each class covariance is shrunk toward the overall variances by `shrinkage`, and further for
        small classes. An empty class falls back to the overall mean and variances, so with no
        labels every score is 0.5. Null ids and labels other than 0 or 1 are ignored, conflicting
        labels resolve to 1, and duplicate documents count once per occurrence.
        """
        if not 0 < shrinkage <= 1:
            raise ValueError("shrinkage must be over 0 and at most 1")
        features = statistics.select("doc_id", "statistics")
        moment_sums = (
            measure_and_join(
                features, resolve_binary_labels(labels, label_column), ["doc_id"]
            )
            .mapInArrow(_compute_class_moments, "cell long, total double")
            .groupBy("cell")
            .agg(F.sum("total"))
        )
        moments = np.zeros((2, N_STATISTICS + 1, N_STATISTICS + 1))
        for flat_idx, total in moment_sums.collect():
            moments.flat[flat_idx] = total

        n_total, overall_mean, overall_covariance = _mean_and_covariance(
            moments.sum(axis=0)
        )
        shrinkage_target = np.diag(
            np.maximum(overall_covariance.diagonal(), _MIN_VARIANCE)
        )
        classes = []
        for n, mean, covariance in map(_mean_and_covariance, moments):
            weight = (1 - shrinkage) * n / (n + N_STATISTICS)
            factor = np.linalg.cholesky(
                weight * covariance + (1 - weight) * shrinkage_target
            )
            log_prior = np.log((n + 1) / (n_total + 2))
            classes.append(
                Gaussian(mean if n else overall_mean, np.linalg.inv(factor), log_prior)
            )
        return cls(*classes)

    @classmethod
    def load(cls, folder: Folder) -> QualityModel:
        saved = folder.read_document(MODEL_FILE)
        return cls(
            **{
                name: Gaussian(*map(np.array, params.values()))
                for name, params in saved.items()
            }
        )

    def save(self, folder: Folder) -> None:
        classes = {
            name: to_json_dict(gaussian) for name, gaussian in vars(self).items()
        }
        folder.write_document(MODEL_FILE, classes)

    def score(self, statistics: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return (doc_id, score, predicted) for each row of `compute_document_statistics`.

        `score` is the probability of good quality, and `predicted` is 1 when `score >= threshold`.
        Texts without words score 0. Null and duplicate ids get no special handling.
        """

        @F.arrow_udf("double")
        def predict_proba(values: pa.Array) -> pa.Array:
            features = _to_matrix(values)
            log_odds = self.good.log_density(features) - self.poor.log_density(features)
            has_words = features[:, SIZE_FEATURES.index("words")] > 0
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)) * has_words)

        scored = statistics.select("doc_id", predict_proba("statistics").alias("score"))
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _compute_text_statistics(texts: list[bytes]) -> pa.Array:
    def sum_by_text(
        text_ids: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_ids, weights, len(texts))

    char_counts = np.zeros((END, len(texts)), np.int64)
    parts = []
    for characters in CharacterBatch.in_parts(texts):
        char_counts += [
            characters.count(characters.kinds == kind) for kind in range(END)
        ]
        parts.append(_extract_words_and_lines(characters))
    (
        word_text_ids,
        word_hashes,
        word_lengths,
        line_text_ids,
        line_hashes,
        line_lengths,
        ends_sentence,
    ) = concatenate_parts(parts)
    n_characters = char_counts.sum(axis=0)
    n_words = sum_by_text(word_text_ids)
    n_lines = sum_by_text(line_text_ids)

    term_text_ids, term_counts = _count_hashes_per_text(word_text_ids, word_hashes)
    max_term_count = np.zeros(len(texts), np.int64)
    np.maximum.at(max_term_count, term_text_ids, term_counts)
    bigram_idx = np.flatnonzero(word_text_ids[1:] == word_text_ids[:-1])
    bigram_text_ids, bigram_counts = _count_hashes_per_text(
        word_text_ids[bigram_idx],
        31 * word_hashes[bigram_idx] + word_hashes[bigram_idx + 1],
    )
    is_duplicate = np.ones(len(line_hashes), bool)
    is_duplicate[np.unique(line_hashes + line_text_ids, return_index=True)[1]] = False

    ratios = {
        "words": (n_words, 1),
        "word_length": (sum_by_text(word_text_ids, word_lengths), n_words),
        "line_length": (n_words, n_lines),
        "capitals": (char_counts[UPPER], n_characters),
        "digits": (char_counts[DIGIT], n_characters),
        "spaces": (char_counts[SPACE], n_characters),
        "stops": (char_counts[STOP], n_characters),
        "pauses": (char_counts[PAUSE], n_characters),
        "symbols": (char_counts[SYMBOL], n_characters),
        "short_words": (sum_by_text(word_text_ids, word_lengths <= 3), n_words),
        "distinct_words": (sum_by_text(term_text_ids), n_words),
        "top_word": (max_term_count, n_words),
        "repeated_word_pairs": (
            sum_by_text(bigram_text_ids, bigram_counts - 1),
            n_words,
        ),
        "repeated_line_characters": (
            sum_by_text(line_text_ids, line_lengths * is_duplicate),
            n_characters,
        ),
        "finished_lines": (sum_by_text(line_text_ids, ends_sentence), n_lines),
    }
    values = {
        name: numer / np.maximum(denom, 1) for name, (numer, denom) in ratios.items()
    }
    columns = [np.log1p(values[name]) for name in SIZE_FEATURES]
    columns += [np.arcsin(np.sqrt(values[name])) for name in RATIO_FEATURES]
    offsets = np.arange(len(texts) + 1) * N_STATISTICS
    return pa.ListArray.from_arrays(offsets, np.column_stack(columns).ravel())


def _extract_words_and_lines(characters: CharacterBatch) -> tuple[np.ndarray, ...]:
    """Return text index, hash and length arrays for words, followed by the same for lines.

    A final array flags the lines that end in terminal punctuation.
    """
    (starts, ends), (line_starts, line_ends) = characters.words(), characters.lines()
    hashes = characters.hashes(
        np.append(starts, line_starts), np.append(ends, line_ends)
    )
    return (
        *(characters.owners(starts), hashes[: len(starts)], ends - starts),
        *(
            characters.owners(line_starts),
            hashes[len(starts) :],
            line_ends - line_starts,
        ),
        characters.kinds[line_ends - 1] == STOP,
    )


def _count_hashes_per_text(
    text_ids: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text index, hash) pair."""
    keys, counts = np.unique(
        text_ids << 40 | (hashes >> 24) & (2**40 - 1), return_counts=True
    )
    return keys >> 40, counts


def _to_matrix(statistics: pa.ListArray) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, N_STATISTICS)


def _compute_class_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the per-class Gram matrices of (1, statistics...), flattened to (cell, total) rows."""
    moments = np.zeros((2, N_STATISTICS + 1, N_STATISTICS + 1))
    for batch in batches:
        features = np.column_stack(
            [np.ones(len(batch)), _to_matrix(batch["statistics"])]
        )
        for label, class_moments in enumerate(moments):
            class_features = features[batch["label"].to_numpy() == label]
            class_moments += class_features.T @ class_features
    yield pa.record_batch({"cell": np.arange(moments.size), "total": moments.ravel()})


def _mean_and_covariance(moments: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    count = moments[0, 0]
    scaled = moments / max(count, 1)
    mean = scaled[0, 1:]
    return count, mean, scaled[1:, 1:] - np.outer(mean, mean)
