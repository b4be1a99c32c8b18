"""Toxicity classification by multiple-instance learning: a document is toxic if any sentence is.

A logistic model scores each sentence from its terms (words and their stems). Scores are combined
with a noisy-OR: P(document) = 1 - (1 - leak) * prod(1 - P(sentence)). The leak probability models
toxicity that no known term explains. It is applied per document rather than per sentence, so length
alone cannot cause a text to be flagged. Training needs only document-level labels, while the
resulting sentence scores identify the toxic passages.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.functions import draws
from cardsift.llm.batches import (
    sizes_to_offsets,
    concatenate_parts,
    to_list_array,
    map_texts,
    to_struct_array,
)
from cardsift.llm.characters import CharacterBatch
from cardsift.llm.rows import resolve_binary_labels
from cardsift.llm.storage import to_json_dict
from cardsift.plans.sampling import draw_sample
from cardsift.settings import DEFAULT_SEED
from cardsift.sources.folders import Folder, materialize

MAX_TRAINING_DOCUMENTS = 20_000
MAX_TRAINING_BYTES = 2**28
MAX_TERMS = 4096
STEM_LENGTHS = (4, 6)
THRESHOLD = 0.5
MODEL_FILE = "toxicity.json"

_MAX_LOGIT = 16.0
_TRAINING_STEPS = 400
# L1 penalty schedule: admit rare terms, prune them, then refit the rest with minimal shrinkage.
_PENALTIES = (0.1, 0.35, 0.02)


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR classifier where a sentence's logit is `bias` plus the weights of its hashed terms.

    Scores are relative to the bias baseline, so a sentence with no known terms has probability 0.
    """

    terms: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_column: str = "toxic",
        max_documents: int = MAX_TRAINING_DOCUMENTS,
        max_bytes: int = MAX_TRAINING_BYTES,
        max_terms: int = MAX_TERMS,
        seed: int = DEFAULT_SEED,
    ) -> ToxicityModel:
        """Train on the full texts of a uniform sample of up to `max_documents` labeled ids.

        Texts that would push the sample over `max_bytes` are skipped. Spark counts terms by class
        and selects the `max_terms` most indicative of toxicity; only their occurrences are
        collected for the optimizer. Null ids and labels other than 0 and 1 are ignored. Rows are
        deduplicated by id, keeping the minimum text and treating it as toxic if any label is 1.
        With no toxic examples, the model scores every document 0.
        """
        valid_labels_df = resolve_binary_labels(labels, label_column)
        sampled_labels_df = draw_sample(
            valid_labels_df,
            valid_labels_df.count(),
            max_documents,
            "toxicity",
            seed,
            "doc_id",
        )
        sample_df = materialize(
            docs.select("doc_id", "text")
            .join(F.broadcast(sampled_labels_df), "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.min("text").alias("text"))
        )
        sample_df = _limit_to_byte_budget(sample_df, max_bytes, seed)
        terms = _select_discriminative_terms(sample_df, max_terms)
        bag_schema = "n_sentences long, sentence array<int>, term array<int>"
        bag = map_texts(partial(_build_sentence_bags, terms=terms), bag_schema).alias(
            "bag"
        )
        bags_df = sample_df.select("doc_id", "label", bag).select(
            "doc_id", "label", "bag.*"
        )
        weights, bias, leak = _maximise_likelihood(
            bags_df.toArrow().sort_by("doc_id"), len(terms)
        )
        return cls(terms[weights > 0], weights[weights > 0], bias, leak)

    @classmethod
    def load(cls, folder: Folder) -> ToxicityModel:
        params = folder.read_document(MODEL_FILE)
        terms = np.array(params["terms"], np.int64)
        weights = np.array(params["weights"])
        return cls(terms, weights, params["bias"], params["leak"])

    def save(self, folder: Folder) -> None:
        folder.write_document(MODEL_FILE, to_json_dict(self))

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return (doc_id, score, predicted, sentences) per row, including null and duplicate ids.

        For documents scoring at least `threshold`, `sentences` contains the code-point spans and
        scores of sentences that meet it individually or, if none do, of the top-scoring sentences
        including ties. Null and empty texts score `leak`. Texts are never truncated.
        """
        return docs.select("doc_id", self._verdict(threshold).alias("verdict")).select(
            "doc_id",
            "verdict.score",
            (F.col("verdict.score") >= threshold).cast("int").alias("predicted"),
            "verdict.sentences",
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Keep rows whose toxicity score is below `threshold`, preserving all columns."""
        return docs.filter(self._verdict(threshold)["score"] < threshold)

    def _verdict(self, threshold: float) -> Column:
        schema = "score double, sentences array<struct<start: long, end: long, score: double>>"
        return map_texts(partial(self._judge, threshold=threshold), schema)

    def _judge(self, texts: list[bytes], threshold: float) -> pa.Array:
        batch = _SentenceBatch(texts, self.terms)
        weight_sums = np.bincount(
            batch.hit_sentence, self.weights[batch.hit_term], len(batch.owners)
        )
        hazards = np.logaddexp(0, self.bias + weight_sums) - np.logaddexp(0, self.bias)
        doc_scores = -np.expm1(
            np.log1p(-self.leak) - np.bincount(batch.owners, hazards, len(texts))
        )
        sentence_scores = -np.expm1(-hazards)
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, batch.owners, sentence_scores)
        cutoffs = np.where(
            doc_scores >= threshold, np.minimum(max_scores, threshold), np.inf
        )
        is_flagged = sentence_scores >= cutoffs[batch.owners]
        spans = to_struct_array(
            start=batch.starts[is_flagged],
            end=batch.ends[is_flagged],
            score=sentence_scores[is_flagged],
        )
        return to_struct_array(
            score=doc_scores,
            sentences=to_list_array(spans, batch.owners[is_flagged], len(texts)),
        )


class _SentenceBatch:
    """Sentences with at least one word, and their distinct (sentence, vocabulary term) matches."""

    def __init__(self, texts: list[bytes], terms: np.ndarray):
        parts = (
            _extract_sentences(characters, terms)
            for characters in CharacterBatch.in_parts(texts)
        )
        self.owners, self.starts, self.ends, n_hits, self.hit_term = concatenate_parts(
            parts
        )
        self.hit_sentence = np.repeat(np.arange(len(n_hits)), n_hits)


def _extract_sentences(
    characters: CharacterBatch, terms: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each sentence's document index, start, end and match count, plus flat term indices."""
    starts, ends = characters.words()
    sentence_ends = characters.sentence_ends()
    first_word = np.concatenate([[0], np.searchsorted(starts, sentence_ends)])
    has_words = np.diff(first_word) > 0
    first_word = first_word[:-1][has_words]

    term_hashes = _hash_terms(characters, starts, ends)
    term_indices = pc.index_in(term_hashes.ravel(), pa.array(terms))
    hit_words = np.flatnonzero(term_indices.is_valid()) // term_hashes.shape[1]
    sentence_indices = np.searchsorted(first_word, hit_words, side="right") - 1
    pairs = np.unique(
        sentence_indices * len(terms) + term_indices.drop_null().to_numpy()
    )
    hit_sentence, hit_term = np.divmod(pairs, max(1, len(terms)))
    return (
        characters.owners(starts[first_word]),
        characters.places(starts[first_word]),
        characters.places(sentence_ends[has_words]),
        np.bincount(hit_sentence, minlength=len(first_word)),
        hit_term,
    )


def _hash_terms(
    characters: CharacterBatch, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return one row per word with hashes of the word and its prefix stems, to match inflections."""
    term_ends = np.column_stack(
        [ends, *[np.minimum(starts + size, ends) for size in STEM_LENGTHS]]
    )
    return characters.hashes(starts[:, None], term_ends)


def _distinct_terms(texts: list[bytes]) -> pa.Array:
    def hash_words(characters: CharacterBatch) -> tuple[np.ndarray, np.ndarray]:
        starts, ends = characters.words()
        return characters.owners(starts), _hash_terms(characters, starts, ends)

    doc_indices, terms = concatenate_parts(
        map(hash_words, CharacterBatch.in_parts(texts))
    )
    doc_boundaries = np.searchsorted(doc_indices, np.arange(1, len(texts)))
    terms_by_doc = [
        pc.unique(doc_terms.ravel()) for doc_terms in np.split(terms, doc_boundaries)
    ]
    return pa.ListArray.from_arrays(
        sizes_to_offsets(list(map(len, terms_by_doc))), pa.concat_arrays(terms_by_doc)
    )


def _limit_to_byte_budget(sample_df: DataFrame, max_bytes: int, seed: int) -> DataFrame:
    """Select texts in seeded random order, skipping any that exceed the remaining byte budget."""
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    doc_sizes = sample_df.select(
        draws.random_uniform("toxicity", seed, "doc_id"), "doc_id", size
    ).collect()
    excluded_ids = []
    for _, doc_id, n_bytes in sorted(doc_sizes):
        if n_bytes > max_bytes:
            excluded_ids.append(doc_id)
        else:
            max_bytes -= n_bytes
    return sample_df.filter(~F.col("doc_id").isin(excluded_ids))


def _select_discriminative_terms(sample_df: DataFrame, max_terms: int) -> np.ndarray:
    """Select top terms by log-likelihood ratio among those at least twice as common in toxic texts."""
    n_toxic, n_clean = sample_df.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    counts_df = (
        sample_df.select(
            "label", map_texts(_distinct_terms, "array<long>").alias("terms")
        )
        .select("label", F.explode_outer("terms").alias("term"))
        .filter("term is not null")
        .groupBy("term")
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("all"))
    )
    toxic = F.col("toxic")
    clean = F.col("all") - F.col("toxic")
    expected = F.col("all") * (n_toxic / max(1, n_toxic + n_clean))
    log_likelihood_ratio = toxic * F.log(toxic / expected) - (toxic - expected)
    candidates_df = counts_df.filter(
        (toxic >= 2) & (toxic * n_clean >= 2 * clean * n_toxic)
    )
    top_terms = (
        candidates_df.orderBy(log_likelihood_ratio.desc(), "term")
        .limit(max_terms)
        .collect()
    )
    return np.array([row.term for row in top_terms], np.int64)


def _build_sentence_bags(texts: list[bytes], terms: np.ndarray) -> pa.Array:
    batch = _SentenceBatch(texts, terms)
    n_sentences = np.bincount(batch.owners, minlength=len(texts))
    doc_indices = batch.owners[batch.hit_sentence]
    local_indices = batch.hit_sentence - sizes_to_offsets(n_sentences)[doc_indices]
    return to_struct_array(
        n_sentences=n_sentences,
        sentence=to_list_array(local_indices.astype(np.int32), doc_indices, len(texts)),
        term=to_list_array(batch.hit_term.astype(np.int32), doc_indices, len(texts)),
    )


class _NoisyOrLoss:
    """Negative log-likelihood of the labels, with the leak derived from the bias and mean bag size."""

    def __init__(self, bags: pa.Table):
        self.is_toxic = bags["label"].to_numpy() == 1
        self.n_sentences = bags["n_sentences"].to_numpy()
        sentences = bags["sentence"].combine_chunks()
        bag_indices = np.repeat(
            np.arange(len(bags)), sentences.value_lengths().to_numpy()
        )
        global_indices = (
            sizes_to_offsets(self.n_sentences)[bag_indices]
            + sentences.flatten().to_numpy()
        )
        _, first_hits, self.hit_sentence = np.unique(
            global_indices, return_index=True, return_inverse=True
        )
        self.hit_term = (
            bags["term"].combine_chunks().flatten().to_numpy().astype(np.intp)
        )
        self.bag = bag_indices[first_hits]
        self.n_plain = self.n_sentences.mean() - np.bincount(
            self.bag, minlength=len(bags)
        )

    def gradient(self, weights: np.ndarray, bias: float) -> np.ndarray:
        """Return the gradient with respect to the weights, followed by the bias."""
        logits = bias + np.bincount(
            self.hit_sentence, weights[self.hit_term], len(self.bag)
        )
        hazards = np.logaddexp(0, logits)
        baseline_hazard = np.logaddexp(0, bias)
        total_hazard = self.n_plain * baseline_hazard + np.bincount(
            self.bag, hazards, len(self.n_plain)
        )
        grad_total = np.where(
            self.is_toxic, -1 / np.expm1(total_hazard.clip(1e-12, 50)), 1
        )
        grad_logits = grad_total[self.bag] * -np.expm1(-hazards)
        grad_bias = grad_logits.sum() + (grad_total * self.n_plain).sum() * -np.expm1(
            -baseline_hazard
        )
        grad_weights = np.bincount(
            self.hit_term, grad_logits[self.hit_sentence], len(weights)
        )
        return np.append(grad_weights, grad_bias)


def _maximise_likelihood(
    bags: pa.Table, n_terms: int
) -> tuple[np.ndarray, float, float]:
    """Fit non-negative weights, the bias and the leak using full-batch projected Adam."""
    if not bags["label"].to_numpy().any():
        return np.zeros(n_terms), -_MAX_LOGIT, 0.0
    loss = _NoisyOrLoss(bags)
    base_rate = loss.is_toxic.sum() / (loss.n_sentences.sum() + 1)
    params = np.append(np.zeros(n_terms), np.log(base_rate))
    is_weight = np.arange(n_terms + 1) < n_terms
    lower_bounds = np.where(is_weight, 0, -_MAX_LOGIT)
    upper_bounds = np.where(is_weight, 2 * _MAX_LOGIT, 0)
    for penalty in _PENALTIES:
        first_moment, second_moment = np.zeros((2, len(params)))
        for step in range(1, _TRAINING_STEPS + 1):
            gradient = loss.gradient(params[:-1], params[-1]) + penalty * is_weight
            first_moment += (gradient - first_moment) / min(step, 5)
            second_moment += (gradient**2 - second_moment) / min(step, 20)
            lr = 0.3 * (1 - step / _TRAINING_STEPS)
            params = np.clip(
                params - lr * first_moment / np.sqrt(second_moment + 1e-12),
                lower_bounds,
                upper_bounds,
            )
        upper_bounds[is_weight & (params < 1)] = 0
    leak = -np.expm1(-loss.n_sentences.mean() * np.logaddexp(0, params[-1]))
    return params[:-1], float(params[-1]), float(leak)
