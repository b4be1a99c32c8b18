"""Build a suffix automaton from a reference text and parse other texts against it."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# This byte never occurs in UTF-8, so it is safe for padding the columns of a byte matrix.
PADDING = 0xFF


@dataclass(frozen=True)
class SuffixAutomaton:
    """Transitions as (state, byte, next state) rows. Paths from state 0 match reference substrings."""

    edges: np.ndarray

    @classmethod
    def of(cls, reference: bytes) -> SuffixAutomaton:
        """Build the automaton with the linear-time online algorithm (Blumer et al., 1985)."""
        transitions: list[dict[int, int]] = [{}]
        suffix_link, max_length, last = [-1], [0], 0
        for byte in reference:
            state, last = last, len(transitions)
            transitions.append({})
            suffix_link.append(0)
            max_length.append(max_length[state] + 1)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte] = last
                state = suffix_link[state]
            if state < 0:
                continue
            suffix_link[last] = target = transitions[state][byte]
            if max_length[target] > max_length[state] + 1:
                clone = len(transitions)
                transitions.append(dict(transitions[target]))
                suffix_link.append(suffix_link[target])
                max_length.append(max_length[state] + 1)
                suffix_link[target] = suffix_link[last] = clone
                while state >= 0 and transitions[state][byte] == target:
                    transitions[state][byte] = clone
                    state = suffix_link[state]
        edges = [
            (state, *edge)
            for state, outgoing in enumerate(transitions)
            for edge in outgoing.items()
        ]
        return cls(np.array(edges, np.int32).reshape(-1, 3))


class PhraseCounter:
    """Counts phrases in a greedy longest-match parse of texts against an automaton's reference.

    The automaton is compiled to a dense transition table where a mismatch leads directly into the
    next phrase, so each byte costs one lookup. Each entry is twice the next state's row offset, plus
    one if a new phrase starts. A byte missing from the reference counts as its own phrase.
    """

    def __init__(self, automaton: SuffixAutomaton):
        states, labels, targets = automaton.edges.T
        alphabet = np.unique(labels)
        width = len(alphabet) + 2
        dead_state = targets.max(initial=0) + 1
        self._columns = np.full(256, width - 2, np.int32)
        self._columns[alphabet] = np.arange(len(alphabet))
        self._columns[PADDING] = width - 1

        restart_states = np.full(width, dead_state, np.int32)
        restart_states[self._columns[labels[states == 0]]] = targets[states == 0]
        table = np.tile(2 * width * restart_states + 1, (dead_state + 1, 1))
        table[states, self._columns[labels]] = 2 * width * targets + (states == 0)
        table[:, self._columns[PADDING]] = 0
        self._table = table.ravel()

    @property
    def nbytes(self) -> int:
        return self._table.nbytes

    def count(self, byte_matrix: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of `byte_matrix`, vectorized across columns."""
        entries, phrase_counts = np.zeros((2, byte_matrix.shape[1]), np.int32)
        for row in byte_matrix:
            entries = self._table.take((entries >> 1) + self._columns.take(row))
            phrase_counts += entries & 1
        return phrase_counts
