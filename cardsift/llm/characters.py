"""Vectorized word, line and sentence segmentation over a single array of code points."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from cardsift.llm.batches import sizes_to_offsets, slice_by_size

# Longer texts are split into passages, at a line, sentence or word boundary where possible.
PASSAGE_CHARACTERS = 2**19

# Character classes. LOWER through DIGIT are word characters; LOWER includes caseless letters.
LOWER, UPPER, MARK, DIGIT, SPACE, STOP, PAUSE, SYMBOL, END = range(9)

_SENTENCE_TERMINATORS = ".!?…。！？।؟"
_INNER_PUNCTUATION = ",;:'\"()-–—‘’“”«»¿¡、，"
_HASH_BASE = 0x9E3779B97F4A7C15


def _classify_character(character: str) -> int:
    if character.isalpha():
        return UPPER if character.isupper() else LOWER
    if character.isspace():
        return SPACE
    if character in _SENTENCE_TERMINATORS + _INNER_PUNCTUATION:
        return STOP if character in _SENTENCE_TERMINATORS else PAUSE
    return {"M": MARK, "N": DIGIT}.get(unicodedata.category(character)[0], SYMBOL)


class Passage(NamedTuple):
    """A chunk of the text at index `number`, starting at character `offset`."""

    number: int
    offset: int
    content: str


class CharacterBatch:
    """Concatenated passages, each newline-terminated so that no span crosses a passage boundary.

    Passage i occupies positions `bounds[i]` (inclusive) to `bounds[i + 1]` (exclusive).
    """

    def __init__(self, passages: Sequence[Passage], n_texts: int):
        text_indices, offsets, contents = zip(*passages)
        joined = "\n".join([*contents, ""])
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.intp)
        present = np.zeros(code_points.max() + 1, bool)
        present[code_points] = True
        alphabet = [chr(code_point) for code_point in np.flatnonzero(present)]
        class_lookup = np.zeros(len(present), np.uint8)
        lowercase_lookup = np.zeros(len(present), "<u4")
        class_lookup[present] = [
            _classify_character(character) for character in alphabet
        ]
        lowercase_lookup[present] = [
            ord(character.lower()[0]) for character in alphabet
        ]

        self._numbers = np.array(text_indices)
        self._offsets = np.array(offsets)
        self._n_texts = n_texts
        self.bounds = sizes_to_offsets([len(content) + 1 for content in contents])
        self.kinds = class_lookup.take(code_points)
        self.lowered = lowercase_lookup.take(code_points)
        self.kinds[self.bounds[1:] - 1] = END

    @classmethod
    def in_parts(cls, texts: list[bytes]) -> Iterator[CharacterBatch]:
        """Split the texts, in order, into batches of bounded size regardless of text length.

        Invalid UTF-8 bytes are decoded as replacement characters.
        """
        passages = [
            passage
            for text_index, text in enumerate(texts)
            for passage in _split_passages(text_index, text.decode(errors="replace"))
        ]
        sizes = np.array([len(passage.content) for passage in passages])
        return (
            cls(passages[part], len(texts))
            for part in slice_by_size(sizes, PASSAGE_CHARACTERS)
        )

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Map ascending batch positions to the indices of their source texts."""
        return np.repeat(
            self._numbers, np.diff(np.searchsorted(positions, self.bounds))
        )

    def places(self, positions: np.ndarray) -> np.ndarray:
        """Map ascending batch positions to character offsets within their source texts."""
        shifts = self._offsets - self.bounds[:-1]
        return positions + np.repeat(
            shifts, np.diff(np.searchsorted(positions, self.bounds))
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the positions selected by `mask` in each text."""
        passage_counts = np.add.reduceat(
            mask.view(np.uint8), self.bounds[:-1], dtype=np.int32
        )
        return np.bincount(self._numbers, passage_counts, self._n_texts).astype(
            np.int64
        )

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end positions of words (runs of letters, marks and digits)."""
        return _find_runs(self.kinds <= DIGIT)

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end positions of non-empty lines."""
        return _find_runs(self.lowered != ord("\n"))

    def sentence_ends(self) -> np.ndarray:
        """Return the positions of newlines and of whitespace following a sentence terminator."""
        is_end = self.lowered == ord("\n")
        is_end[1:] |= (self.kinds[:-1] == STOP) & (self.kinds[1:] == SPACE)
        return np.flatnonzero(is_end)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a position-independent 64-bit polynomial hash of each lowercased span."""
        size = len(self.lowered)
        prefix_sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_compute_powers(_HASH_BASE, size) * self.lowered, out=prefix_sums[1:])
        raw_hashes = (prefix_sums[ends] - prefix_sums[starts]) * _compute_powers(
            pow(_HASH_BASE, -1, 2**64), size
        )[starts]
        return (
            (raw_hashes ^ (raw_hashes >> np.uint64(29))) * np.uint64(_HASH_BASE)
        ).view(np.int64)


def _split_passages(number: int, text: str) -> Iterator[Passage]:
    start = 0
    while (limit := start + PASSAGE_CHARACTERS) < len(text):
        split_points = (
            (text.rfind(sep, start, limit), len(sep)) for sep in ("\n", ". ", " ")
        )
        end = next(
            (
                position + sep_length
                for position, sep_length in split_points
                if position >= 0
            ),
            limit,
        )
        yield Passage(number, start, text[start:end])
        start = end
    yield Passage(number, start, text[start:])


def _find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.flatnonzero(np.diff(mask, prepend=False))
    return boundaries[::2], boundaries[1::2]


def _compute_powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))
