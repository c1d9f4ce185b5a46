"""A double-array trie (Aoe, 1989) of word sequences that supports vectorized traversal.

State `s` transitions on digit `d` to state `t = base[s] + d` if `check[t] == s`. Each word is encoded as the
hexadecimal digits of its index in the alphabet, which keeps a state's children close together regardless of the
vocabulary size.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tankledger.llm import arrays

ROOT = 0

_DIGIT_BITS = 4
_FAN_OUT = 1 << _DIGIT_BITS


def _digit_shifts(alphabet: pa.Array) -> range:
    """Return the bit shift for each digit of a word id, highest first. One extra id is reserved for unknown words."""
    return range(
        max(len(alphabet).bit_length() - 1, 0) // _DIGIT_BITS * _DIGIT_BITS,
        -1,
        -_DIGIT_BITS,
    )


def _assign_edge_slots(parents: np.ndarray, digits: np.ndarray) -> np.ndarray:
    """Assign a slot to each sorted edge of one trie level, spacing siblings by the difference between their digits.

    Sibling groups are laid out consecutively. Edges without siblings fit in any slot, so they fill the gaps.
    """
    bounds = arrays.run_bounds(parents)
    group_ids = arrays.owners(bounds)
    min_digits = digits[bounds[:-1]]
    max_digits = digits[bounds[1:] - 1]
    offsets = arrays.lengths_to_offsets(
        np.where(max_digits > min_digits, max_digits - min_digits + 1, 0)
    )
    slots = (offsets[:-1] - min_digits)[group_ids] + digits
    is_singleton = (max_digits == min_digits)[group_ids]
    is_free = np.ones(offsets[-1] + is_singleton.sum(), bool)
    is_free[slots[~is_singleton]] = False
    slots[is_singleton] = np.flatnonzero(is_free)[: is_singleton.sum()]
    return slots


class DoubleArray(NamedTuple):
    """A trie over the words in `alphabet`. `accepts` maps each state to the index of its accepted sequence, or -1."""

    alphabet: pa.Array
    base: np.ndarray
    check: np.ndarray
    accepts: np.ndarray

    @classmethod
    def of(cls, sequences: pa.ListArray) -> "DoubleArray":
        """Build a trie from distinct word sequences, inserting all of them together, one digit at a time."""
        encoded = sequences.flatten().dictionary_encode()
        lengths = pc.list_value_length(sequences).to_numpy()
        word_ids = encoded.indices.to_numpy()
        offsets = arrays.lengths_to_offsets(lengths)[:-1]
        states, size, levels = np.full(len(sequences), ROOT, np.int64), _FAN_OUT, []
        for depth in range(lengths.max(initial=0)):
            active = np.flatnonzero(lengths > depth)
            for shift in _digit_shifts(encoded.dictionary):
                transitions = (
                    states[active] * _FAN_OUT
                    + (word_ids[offsets[active] + depth] >> shift) % _FAN_OUT
                )
                edges, edge_indices = np.unique(transitions, return_inverse=True)
                parents, digits = np.divmod(edges, _FAN_OUT)
                children = size + _assign_edge_slots(parents, digits)
                levels.append((parents, digits, children))
                states[active], size = children[edge_indices], children.max() + 1
        base, check, accepts = (
            np.full(size + _FAN_OUT, fill_value, np.int32) for fill_value in (0, -1, -1)
        )
        for parents, digits, children in levels:
            base[parents], check[children] = children - digits, parents
        accepts[states] = np.arange(len(sequences))
        return cls(encoded.dictionary, base, check, accepts)

    def spell(self, words: pa.Array) -> np.ndarray:
        """Encode each word as its index in the alphabet, or `len(alphabet)` if it is unknown."""
        word_ids = np.full(len(words) + 1, len(self.alphabet), np.int32)
        encoded = words.dictionary_encode()
        # Use the distinct input words as the lookup set, since it is smaller than the alphabet.
        word_ids[
            pc.index_in(self.alphabet, encoded.dictionary).fill_null(len(words))
        ] = np.arange(len(self.alphabet))
        return word_ids[encoded.indices]

    def advance(
        self, states: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one word. Return the indices that have a valid transition, and their new states."""
        active = np.arange(len(states))
        for shift in _digit_shifts(self.alphabet):
            next_states = self.base[states] + (word_ids[active] >> shift & _FAN_OUT - 1)
            has_transition = self.check[next_states] == states
            active = active[has_transition]
            states = next_states[has_transition]
        return active, states
