"""Fuzzy matching of words against the terms of a lexicon.

Each word has a Levenshtein automaton, stored as one bitset of states per edit count (Wu and Manber,
1992). All automata are run together over the lexicon's trie. A word is pruned from a branch as soon
as its automaton has no active states, so most of the trie is never visited for that word.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from shelfcast.llm.arrays import concat_ranges
from shelfcast.llm.words import Chunk

MAX_EDITS = 2

# An automaton's states have to fit in 32 bits.
MAX_TERM_LENGTH = 31 - MAX_EDITS

# Words are matched in batches to keep the letter-by-word bitmask table within this many cells.
MAX_TABLE_CELLS = 1 << 23


class Matches(NamedTuple):
    """Pairs of word and term indices, with their edit distance."""

    word: np.ndarray
    term: np.ndarray
    distance: np.ndarray

    def take(self, indexer: np.ndarray) -> "Matches":
        """Select matches by index array or boolean mask."""
        return Matches(*(column[indexer] for column in self))


@dataclass
class _TrieNode:
    children: dict = field(default_factory=dict)
    term: int | None = None
    radius: int = 0


def _advance_automaton(states: np.ndarray, letter_mask: np.ndarray) -> np.ndarray:
    """Consume one letter. Bit j of row e is set if the input so far is within e edits of the word's first j letters."""
    shifted = states << 1
    next_states = shifted & letter_mask
    for edits in range(1, len(states)):
        next_states[edits] |= (
            states[edits - 1] | shifted[edits - 1] | (next_states[edits - 1] << 1)
        )
    return next_states


class Lexicon:
    """Distinct terms, each with a radius: the maximum Levenshtein distance at which it matches."""

    def __init__(self, terms: Sequence[str], radii: Sequence[int]):
        self.terms = list(terms)
        self.radii = [int(radius) for radius in radii]
        self._letters = {
            letter: letter_id
            for letter_id, letter in enumerate(sorted(set("".join(terms))))
        }
        self._root = _TrieNode(radius=max(self.radii, default=0))
        for term_id, (term, radius) in enumerate(
            zip(self.terms, self.radii, strict=True)
        ):
            if not (0 < len(term) <= MAX_TERM_LENGTH and 0 <= radius <= MAX_EDITS):
                raise ValueError(
                    f"A term has 1 to {MAX_TERM_LENGTH} letters and a radius of at most {MAX_EDITS}"
                )
            node = self._root
            for letter in term:
                node = node.children.setdefault(self._letters[letter], _TrieNode())
                node.radius = max(node.radius, radius)
            node.term = term_id

    def match(self, words: Chunk) -> Matches:
        """Return all (word, term) pairs within the term's radius. `words` must hold code point strings."""
        max_length = max(map(len, self.terms), default=0) + self._root.radius
        word_ids = np.flatnonzero(np.diff(words.offsets) <= max_length)
        batch_size = MAX_TABLE_CELLS // (len(self._letters) + 1)
        matches = [np.zeros((3, 0), np.int64)]
        for start in range(0, len(word_ids), batch_size):
            matches += self._intersect(words, word_ids[start : start + batch_size])
        return Matches(*np.hstack(matches))

    def _places_of_letters(
        self, words: Chunk, word_ids: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Build a bitmask per lexicon letter and word, with bit j set if the letter is the word's j-th (1-based)."""
        letter_lookup = np.full(
            max([words.units.max(initial=0), *map(ord, self._letters)]) + 1,
            len(self._letters),
        )
        letter_lookup[list(map(ord, self._letters))] = np.arange(len(self._letters))
        table = np.zeros((len(self._letters) + 1, len(word_ids)), np.uint32)
        letter_ids = letter_lookup[
            words.units[concat_ranges(words.offsets[word_ids], lengths)]
        ]
        flat_indices = letter_ids * len(word_ids) + np.repeat(
            np.arange(len(word_ids)), lengths
        )
        np.add.at(
            table.ravel(),
            flat_indices,
            (1 << concat_ranges(1, lengths)).astype(np.uint32),
        )
        return table

    def _intersect(self, words: Chunk, word_ids: np.ndarray) -> Iterator[np.ndarray]:
        lengths = np.diff(words.offsets)[word_ids]
        letter_masks = self._places_of_letters(words, word_ids, lengths)
        accept_masks = (1 << lengths).astype(np.uint32)
        initial_states = np.array(
            [[(2 << edits) - 1] for edits in range(self._root.radius + 1)], np.uint32
        )
        stack = [
            (
                self._root,
                np.arange(len(word_ids)),
                initial_states.repeat(len(word_ids), axis=1),
            )
        ]
        while stack:
            parent, parent_rows, parent_states = stack.pop()
            for letter_id, node in parent.children.items():
                states = _advance_automaton(
                    parent_states[: node.radius + 1],
                    letter_masks[letter_id].take(parent_rows),
                )
                active = np.flatnonzero(states[-1] != 0)
                if not len(active):
                    continue
                states = states.take(active, axis=1)
                rows = parent_rows.take(active)
                stack.append((node, rows, states))
                if node.term is not None:
                    accepts = (
                        states[: self.radii[node.term] + 1] & accept_masks[rows]
                    ) != 0
                    hits = np.flatnonzero(accepts[-1])
                    yield np.stack(
                        [
                            word_ids[rows[hits]],
                            np.full(len(hits), node.term),
                            accepts.argmax(axis=0)[hits],
                        ]
                    )
