"""Fuzzy lexicon matching using a Levenshtein automaton intersected with a trie."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.arrays import to_code_points

NO_MATCH, EXACT, STEM, MISSPELLED = -1, 0, 1, 2
# Scale the edit budget with term length, since short words are often only one edit apart.
LETTERS_PER_EDIT = 5
PUNCTUATION = string.punctuation + "“”„‘’«»¡¿…—–"
# Characters commonly substituted for visually similar letters.
HOMOGLYPHS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
CHARACTER_BITS = 21

AutomatonState = frozenset[tuple[int, int]]


class Term(NamedTuple):
    """A lexicon entry: a whole word, or a stem that matches any word with that prefix.

    A weight of 0 allowlists the word, so it is never matched to a similar term.
    """

    text: str
    weight: float = 1.0
    is_stem: bool = False


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words, strip surrounding punctuation and replace homoglyphs with letters."""
    words = pc.utf8_lower(pc.utf8_trim(words, PUNCTUATION))
    non_alpha_mask = pc.invert(pc.utf8_is_alpha(words))
    replacements = words.filter(non_alpha_mask)
    for homoglyph, letter in HOMOGLYPHS.items():
        replacements = pc.replace_substring(replacements, homoglyph, letter)
    return pc.replace_with_mask(words, non_alpha_mask, replacements)


class LexiconMatcher:
    """Match words against the product of the lexicon's trie and a Levenshtein automaton.

    A state is the set of (trie node, edits used) pairs reachable from the input read so far. States
    and transitions are built lazily, and all words advance in one vectorized step, so the cost per
    character does not grow with the lexicon. Allowlisted words only match exactly and are stored
    separately from the trie.
    """

    def __init__(self, terms: Sequence[Term], max_edits: int = 1):
        self.max_edits = max_edits
        self.children: list[dict[int, int]] = [{}]
        self.spare_edits = [0]
        self.ending: dict[int, Term] = {}
        self.rest_of_word: dict[int, int] = {}
        for term in terms:
            if term.weight:
                self._insert(term)
        self.harmless = pa.array(
            [term.text for term in terms if not term.weight], pa.string()
        )
        self.states: list[AutomatonState] = []
        self.numbers: dict[AutomatonState, int] = {}
        self.verdicts: list[tuple[int, float]] = []
        self.transitions: dict[int, int] = {}
        self.dead, self.start = self._number([]), self._number([(0, 0)])

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the best match type and its term's weight for each normalized word."""
        code_points, offsets = to_code_points(words)
        lengths = np.diff(offsets)
        states = np.full(len(words), self.start)
        active, depth = np.flatnonzero(lengths), 0
        while len(active):
            keys = pa.array(
                states[active] << CHARACTER_BITS | code_points[offsets[active] + depth]
            )
            keys = keys.dictionary_encode()
            next_states = np.array(
                [self._follow(key) for key in keys.dictionary.to_pylist()]
            )
            states[active], depth = next_states[keys.indices.to_numpy()], depth + 1
            can_advance = np.array(
                [not self._is_settled(state) for state in next_states]
            )
            active = active[
                can_advance[keys.indices.to_numpy()] & (lengths[active] > depth)
            ]
        match_types, weights = (
            np.array(col)[states] for col in zip(*self.verdicts, strict=True)
        )
        inexact = np.flatnonzero(match_types > EXACT)
        allowlisted = inexact[np.asarray(pc.is_in(words.take(inexact), self.harmless))]
        match_types[allowlisted], weights[allowlisted] = EXACT, 0
        return match_types, weights

    def _allowed_edits(self, term: Term) -> int:
        return (
            0
            if term.is_stem
            else min(self.max_edits, len(term.text) // LETTERS_PER_EDIT)
        )

    def _new_node(self) -> int:
        self.children.append({})
        self.spare_edits.append(0)
        return len(self.children) - 1

    def _insert(self, term: Term) -> None:
        path = [0]
        for code_point in map(ord, term.text):
            if code_point not in self.children[path[-1]]:
                self.children[path[-1]][code_point] = self._new_node()
            path.append(self.children[path[-1]][code_point])
        for node in path:
            self.spare_edits[node] = max(
                self.spare_edits[node], self._allowed_edits(term)
            )
        if term.is_stem:
            wildcard_node = self._new_node()
            self.rest_of_word |= {path[-1]: wildcard_node, wildcard_node: wildcard_node}
            path.append(wildcard_node)
        self.ending[path[-1]] = term

    def _follow(self, transition_key: int) -> int:
        if transition_key not in self.transitions:
            state_id, char = divmod(transition_key, 1 << CHARACTER_BITS)
            reachable = []
            for node, edits in self.states[state_id]:
                reachable.append((node, edits + 1))
                reachable += [
                    (dst, edits + (c != char)) for c, dst in self.children[node].items()
                ]
                if node in self.rest_of_word:
                    reachable.append((self.rest_of_word[node], edits))
            self.transitions[transition_key] = self._number(reachable)
        return self.transitions[transition_key]

    def _number(self, reachable: list[tuple[int, int]]) -> int:
        """Get or create the state ID for the closure of (node, edits) pairs under deletions."""
        min_edits: dict[int, int] = {}
        while reachable:
            node, edits = reachable.pop()
            if edits < min_edits.get(node, self.spare_edits[node] + 1):
                min_edits[node] = edits
                if edits < self.spare_edits[node]:
                    reachable += [
                        (child, edits + 1) for child in self.children[node].values()
                    ]
        state = frozenset(min_edits.items())
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.verdicts.append(self._verdict(state))
        return self.numbers[state]

    def _is_settled(self, state_id: int) -> bool:
        """Return whether this is a sink state: empty, or past the end of a stem."""
        return all(
            self.rest_of_word.get(node) == node for node, _ in self.states[state_id]
        )

    def _verdict(self, state: AutomatonState) -> tuple[int, float]:
        matches = [
            (MISSPELLED if edits else STEM if term.is_stem else EXACT, term.weight)
            for node, edits in state
            if (term := self.ending.get(node)) and edits <= self._allowed_edits(term)
        ]
        return min(
            matches, key=lambda match: (match[0], -match[1]), default=(NO_MATCH, 0.0)
        )
