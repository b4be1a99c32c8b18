"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is split into the longest phrases that occur in a language's reference text. For c phrases
and a reference of n bytes, c * log2(n) estimates the text's code length in bits. The logarithm
makes references of different sizes comparable. The language with the shortest code is predicted.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsift.functions import draws
from cardsift.llm.batches import sizes_to_offsets, map_texts, to_struct_array
from cardsift.llm.characters import MARK, UPPER, CharacterBatch
from cardsift.llm.rows import measure_and_join
from cardsift.llm.suffix_automaton import PADDING, PhraseCounter, SuffixAutomaton
from cardsift.plans.staging import local_table
from cardsift.settings import DEFAULT_SEED
from cardsift.sources.folders import Folder, materialize

UNDETERMINED = "und"
MAX_TRAINING_DOCUMENTS = 400
REFERENCE_BYTES = 2**15
MAX_LANGUAGES = 512
# Texts are split into lanes of this size for vectorized parsing. A lane boundary also ends a
# phrase, which applies equally to all languages.
LANE_BYTES = 256
MODEL_TABLE = "languages"

_MODEL_SCHEMA = "lang string, size long, edges binary"
_PASSAGE_WORDS = 12
_RESIDENT_TABLE_BYTES = 128 * 2**20


@dataclass(frozen=True)
class Language:
    name: str
    reference_bytes: int
    automaton: SuffixAutomaton


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model, with its languages sorted by name."""

    languages: tuple[Language, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_documents: int = MAX_TRAINING_DOCUMENTS,
        reference_bytes: int = REFERENCE_BYTES,
        seed: int = DEFAULT_SEED,
    ) -> LanguageModel:
        """Fit the model on the `lang` and `text` columns, with one task per language.

        For each language, samples up to `max_documents` distinct texts and builds a reference of
        up to `reference_bytes` from passages across them. Rows with a null language or no letters
        are ignored. To bound the model size, raises ValueError above `MAX_LANGUAGES` languages.
        """
        valid_docs = docs.select("lang", "text").filter(
            r"lang is not null and text rlike '\\p{L}'"
        )
        sample_key = draws.random_uniform("language", seed, "text")
        text_counts = materialize(
            valid_docs.groupBy("lang").agg(
                F.approx_count_distinct(sample_key).alias("n_texts")
            )
        )
        if text_counts.count() > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        candidates = measure_and_join(valid_docs, text_counts, ["lang"]).filter(
            sample_key * F.col("n_texts") < 2 * max_documents + 100
        )
        rank = F.row_number().over(Window.partitionBy("lang").orderBy(sample_key))
        sample = (
            candidates.distinct()
            .withColumn("place", rank)
            .filter(F.col("place") <= max_documents)
        )

        def build_automaton(texts: pa.Table) -> pa.Table:
            reference = _build_reference_text(
                texts["text"].cast(pa.binary()).to_pylist(), reference_bytes
            )
            edges = SuffixAutomaton.of(reference).edges.tobytes()
            return pa.table(
                {"lang": texts["lang"][:1], "size": [len(reference)], "edges": [edges]}
            )

        return cls._from_table(
            sample.groupBy("lang").applyInArrow(build_automaton, _MODEL_SCHEMA)
        )

    @classmethod
    def load(cls, folder: Folder) -> LanguageModel:
        return cls._from_table(folder.read_table(MODEL_TABLE, _MODEL_SCHEMA))

    def save(self, folder: Folder) -> None:
        rows = [
            (name, size, edges.tobytes()) for name, size, edges in self._plain_values()
        ]
        folder.write_table(MODEL_TABLE, local_table(folder.spark, rows, _MODEL_SCHEMA))

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, lang_pred, score, bits_per_byte) for each row, using its full text.

        `score` is the predicted language's normalized confidence, and ties are broken by name.
        A null text, a text with no letters, or an empty model yields `UNDETERMINED` with score 0
        and null `bits_per_byte`. Null and duplicate IDs get no special handling.
        """
        identifier = _LanguageIdentifier(
            docs.sparkSession.sparkContext.broadcast(self._plain_values())
        )
        prediction = map_texts(
            identifier, "lang_pred string, score double, bits_per_byte double"
        )
        return docs.select("doc_id", prediction.alias("verdict")).select(
            "doc_id", "verdict.*"
        )

    @classmethod
    def _from_table(cls, automata: DataFrame) -> LanguageModel:
        return cls(
            tuple(
                Language(
                    name,
                    size,
                    SuffixAutomaton(np.frombuffer(edges, np.int32).reshape(-1, 3)),
                )
                for name, size, edges in sorted(automata.collect())
            )
        )

    def _plain_values(self) -> list[tuple[str, int, np.ndarray]]:
        return [
            (lang.name, lang.reference_bytes, lang.automaton.edges)
            for lang in self.languages
        ]


def normalize_texts(texts: list[bytes]) -> list[bytes]:
    """Normalize texts to lowercase, space-terminated words. Texts with no letters become empty."""
    chunks_by_text, n_letters = [[] for _ in texts], 0
    for batch in CharacterBatch.in_parts(texts):
        in_word = batch.kinds <= MARK
        keep_mask = in_word | np.roll(in_word, 1)
        joined = (
            np.where(in_word, batch.lowered, ord(" "))[keep_mask]
            .tobytes()
            .decode("utf-32-le")
        )
        offsets = sizes_to_offsets(batch.count(keep_mask)).tolist()
        for chunks, start, end in zip(chunks_by_text, offsets, offsets[1:]):
            chunks.append(joined[start:end].encode())
        n_letters += batch.count(batch.kinds <= UPPER)
    return [
        b"".join(chunks) if count else b""
        for chunks, count in zip(chunks_by_text, n_letters)
    ]


def _build_reference_text(texts: list[bytes], max_bytes: int) -> bytes:
    passages = {
        b" ".join(words)
        for text in texts
        for words in batched(normalize_texts([text])[0].split(), _PASSAGE_WORDS)
    }
    return b" ".join(
        sorted(passages, key=lambda passage: (zlib.crc32(passage), passage))
    )[:max_bytes]


class _LanguageIdentifier:
    """Prediction kernel that caches parsing tables per task, rebuilding those that do not fit."""

    def __init__(self, languages: Broadcast):
        self._languages, self._resident = languages, {}

    def __call__(self, texts: list[bytes]) -> pa.Array:
        languages, texts = self._languages.value, normalize_texts(texts)
        sizes = np.array([len(text) for text in texts])
        padded = b"".join(
            text + bytes([PADDING]) * (-len(text) % LANE_BYTES) for text in texts
        )
        lanes = np.frombuffer(padded, np.uint8).reshape(-1, LANE_BYTES).T.copy()
        text_indices = np.repeat(np.arange(len(texts)), -(-sizes // LANE_BYTES))

        bits = np.zeros((max(1, len(languages)), len(texts)))
        for language_bits, (name, reference_bytes, edges) in zip(bits, languages):
            phrase_counts = np.bincount(
                text_indices, self._counter(name, edges).count(lanes), len(texts)
            )
            # Charge at least one literal byte per phrase, or a tiny reference would always rank first.
            language_bits += phrase_counts * np.log2(reference_bytes + 256)

        is_undetermined = (sizes == 0) | (not languages)
        min_bits = bits.min(axis=0)
        names = pa.array([UNDETERMINED, *[name for name, _, _ in languages]])
        # Noise in code length differences grows with the square root of the text size.
        normalizer = np.exp2((min_bits - bits) / np.sqrt(sizes + 1)).sum(axis=0)
        return to_struct_array(
            lang_pred=names.take(np.where(is_undetermined, 0, bits.argmin(axis=0) + 1)),
            score=np.where(is_undetermined, 0, 1 / normalizer),
            bits_per_byte=pa.array(
                min_bits / np.maximum(sizes, 1), mask=is_undetermined
            ),
        )

    def _counter(self, name: str, edges: np.ndarray) -> PhraseCounter:
        counter = self._resident.get(name) or PhraseCounter(SuffixAutomaton(edges))
        if (
            sum(cached.nbytes for cached in self._resident.values())
            < _RESIDENT_TABLE_BYTES
        ):
            self._resident[name] = counter
        return counter
