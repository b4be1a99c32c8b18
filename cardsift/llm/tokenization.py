"""Tokenize full texts using a vocabulary file from the `tokenizers` library.

Token ids are stored in a binary column as packed little-endian unsigned 32-bit integers.
"""

import os
import struct
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from cardsift.llm.batches import map_texts

ID_BYTES = 4
DEFAULT_VOCABULARY = "word_bpe_49k.json"
CACHED_WORDS = 1_000_000
CACHED_WORD_BYTES = 32

_SLICE_BYTES = 2**23
# Latin, Greek and Cyrillic, which can be normalized one character at a time.
_SIMPLE_SCRIPT_CODEPOINTS = range(0x500)
_TRAILING_PUNCTUATION = b".,;:!?\"')]*#$%&"
_PROBE_TEXT = "It's a Test,  isn't it?!\n\tTOKENS (re-joined) cost $12.50; \"naïve\" Cafés... end###"


def tokenize(docs: DataFrame, end_id: int, vocabulary: str | None = None) -> DataFrame:
    """Return (doc_id, ids) for every row, encoding without special tokens and appending `end_id`.

    A null or empty text produces only `end_id`. `vocabulary` is a path on the driver and defaults
    to `DEFAULT_VOCABULARY` in the `TOKENIZER_DIR` directory. Its contents are broadcast to the
    executors.
    """
    path = Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )
    ids = map_texts(
        _Encoder(tokenizer_broadcast, end_id), "binary", slice_bytes=_SLICE_BYTES
    )
    return docs.select("doc_id", ids.alias("ids"))


class WordCache(dict):
    """Caches token ids per word, letting about 95% of a text bypass the tokenizer.

    Only valid for tokenizers that drop whitespace, fold case and split punctuation from letters.
    Use `is_exact` to check whether a tokenizer is compatible.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._spelling = _build_normalization_table(tokenizer)
        self._letters = set(map(chr, self._spelling))

    def is_exact(self) -> bool:
        return self.encode([_PROBE_TEXT.encode()]) == self.encode_whole(
            [_PROBE_TEXT.encode()]
        )

    def encode(self, texts: list[bytes]) -> pa.BinaryArray:
        """Encode texts, splitting and joining in Arrow so Python only processes distinct words."""
        words = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        dict_encoded = words.flatten().view(pa.binary()).dictionary_encode()
        ids = pa.array(
            map(self.__getitem__, dict_encoded.dictionary.to_numpy(False)), pa.binary()
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids.take(dict_encoded.indices)), b""
        )

    def encode_whole(self, texts: list[bytes]) -> pa.BinaryArray:
        return pa.array(map(self._by_library, texts), pa.binary())

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(_TRAILING_PUNCTUATION).lower()
        decoded_stem = stem.decode(errors="replace")
        if not decoded_stem or not self._letters.issuperset(decoded_stem):
            ids = self._by_library(word)
        elif stem != word:
            ids = self[stem] + self[word[len(stem) :]]
        else:
            tokens = self._model.tokenize(decoded_stem.translate(self._spelling))
            ids = _pack_ids([token.id for token in tokens])
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(word) <= CACHED_WORD_BYTES:
            self[word] = ids
        return ids

    def _by_library(self, text: bytes) -> bytes:
        decoded = text.decode(errors="replace")
        return _pack_ids(self._tokenizer.encode(decoded, add_special_tokens=False).ids)


class _Encoder:
    """Encodes batches of texts, lazily loading the tokenizer on first use in a task."""

    def __init__(self, tokenizer_broadcast: Broadcast, end_id: int):
        self._definition = tokenizer_broadcast
        self._end = _pack_ids([end_id])
        self._encode = None

    def __call__(self, texts: list[bytes]) -> pa.Array:
        if self._encode is None:
            tokenizer = Tokenizer.from_str(self._definition.value)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            cache = WordCache(tokenizer)
            self._encode = cache.encode if cache.is_exact() else cache.encode_whole
        return pc.binary_join_element_wise(self._encode(texts), self._end, b"")


def _build_normalization_table(tokenizer: Tokenizer) -> dict[int, str]:
    """Map simple-script letters to model input, so words can skip normalization and pre-tokenization."""
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return {}
    normalize = tokenizer.normalizer.normalize_str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    pieces_by_code = {
        code: pre_tokenize(normalize(chr(code)))
        for code in _SIMPLE_SCRIPT_CODEPOINTS
        if chr(code).isalpha()
    }
    return {
        code: pieces[0][0]
        for code, pieces in pieces_by_code.items()
        if len(pieces) == 1
    }


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
