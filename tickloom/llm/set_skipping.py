"""Set similarity join of one tile, using both skipping techniques of Wang et al.

See Wang, Qin, Lin, Zhang and Chang (2017). Posting lists are split into blocks by set size and
ordered by token position, so a probe skips the rest of a block at the first entry that fails the
position filter. Bitmaps then bound each candidate's overlap, and only candidates that can still
reach the threshold are verified. A set that is similar to one already processed, whether or not
the two match, reuses that set's overlaps and adjusts them for the few tokens that differ.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np

from tickloom.llm.arrays import counts_to_offsets, ranges, segment_sums

# Bitmap bits per token by which two matching sets of average size may differ.
BITS_PER_DIFFERENCE = 16
# A set reuses another's overlaps if they differ by at most this fraction of its size.
DERIVING_SHARE = 0.5


def required_overlap(size_sum: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum overlap for two sets of this total size to reach the threshold."""
    return -(
        -size_sum * threshold.numerator // (threshold.numerator + threshold.denominator)
    )


def prefix_length(size: int, threshold: Fraction) -> int:
    """Return the length of the prefix that must share a token with any matching set."""
    return (
        size * (threshold.denominator - threshold.numerator) // threshold.denominator
        + 1
    )


class PrefixIndex:
    """An inverted index over the prefixes of sorted token sets, given in ascending order of size.

    If ``sides`` flags some sets, they are compared only with the unflagged ones, and each side has
    its own posting lists.
    """

    def __init__(
        self,
        sets: list[np.ndarray],
        threshold: Fraction,
        sides: np.ndarray | None = None,
    ):
        sides = np.zeros(len(sets), bool) if sides is None else sides
        self.threshold = threshold
        self.probed_sides = sides ^ sides.any()
        self.sizes = np.array([len(tokens) for tokens in sets])
        self.offsets = counts_to_offsets(self.sizes)
        vocabulary, self.codes = np.unique(np.concatenate(sets), return_inverse=True)
        self.n_codes, self.stride = len(vocabulary), self.sizes[-1] + 1
        set_ids = np.repeat(np.arange(len(sets)), self.sizes)
        self.memberships = set_ids * self.n_codes + self.codes

        prefix_lengths = self.sizes - required_overlap(2 * self.sizes, threshold) + 1
        entries = ranges(self.offsets[:-1], prefix_lengths)
        set_ids = set_ids[entries]
        positions = entries - self.offsets[set_ids]
        block_keys = (
            2 * self.codes[entries] + sides[set_ids]
        ) * self.stride + self.sizes[set_ids]
        order = np.lexsort((positions, block_keys))
        self.block_keys, self.block_starts, block_ids = np.unique(
            block_keys[order], return_index=True, return_inverse=True
        )
        self.entry_keys = block_ids * self.stride + positions[order]
        self.entry_owners = set_ids[order]

    def tokens(self, set_id: int) -> np.ndarray:
        return self.codes[self.offsets[set_id] : self.offsets[set_id + 1]]

    def candidates(self, set_id: int) -> np.ndarray:
        """Return the earlier sets that pass the length, prefix and position filters for this set."""
        size, (num, denom) = int(self.sizes[set_id]), self.threshold.as_integer_ratio()
        prefix = self.tokens(set_id)[: prefix_length(size, self.threshold)]
        list_keys = (2 * prefix + self.probed_sides[set_id]) * self.stride
        # The later a token's position, the smaller a candidate must be to reach the threshold.
        max_sizes = np.minimum(
            size, (size - np.arange(len(list_keys))) * (num + denom) // num - size
        )
        lower = np.searchsorted(self.block_keys, list_keys + size - len(list_keys) + 1)
        upper = np.searchsorted(self.block_keys, list_keys + max_sizes, "right")
        blocks = ranges(lower, np.maximum(upper - lower, 0))

        sizes = self.block_keys[blocks] % self.stride
        starts = self.block_starts[blocks]
        max_positions = sizes - required_overlap(size + sizes, self.threshold)
        ends = np.searchsorted(
            self.entry_keys, blocks * self.stride + max_positions, "right"
        )
        candidate_ids = self.entry_owners[ranges(starts, ends - starts)]
        return np.flatnonzero(np.bincount(candidate_ids)[:set_id])

    def reaching(
        self, set_id: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        """Return the ``candidates`` that would match this set given these ``overlaps``."""
        min_overlaps = required_overlap(
            self.sizes[set_id] + self.sizes[candidates], self.threshold
        )
        return candidates[overlaps >= min_overlaps]

    def count_in(self, candidates: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Count how many of ``tokens`` each candidate contains."""
        lookup_keys = candidates[:, None] * self.n_codes + tokens
        found = self.memberships.take(
            np.searchsorted(self.memberships, lookup_keys), mode="clip"
        )
        return (found == lookup_keys).sum(axis=1)


class BitmapFilter:
    """Upper bounds on overlaps, from a few machine words per set (Sandes, Teodoro and Melo, 2020).

    Every token that occurs in multiple sets toggles one bit, so the Hamming distance between two
    bitmaps is a lower bound on the number of such tokens in which the sets differ. Tokens unique to
    one set are counted exactly.
    """

    def __init__(self, index: PrefixIndex):
        is_common = np.bincount(index.codes) > 1
        common_mask = is_common[index.codes]
        self.common = segment_sums(common_mask.astype(np.int32), index.offsets)
        max_distance = (
            2
            * (1 - index.threshold)
            / (1 + index.threshold)
            * float(index.sizes.mean())
        )
        num_words = max(1, math.ceil(BITS_PER_DIFFERENCE * max_distance / 64))
        word, bit = np.divmod(
            (np.cumsum(is_common) % (64 * num_words))[index.codes[common_mask]], 64
        )
        word += np.repeat(num_words * np.arange(len(self.common)), self.common)
        bits = np.zeros(num_words * len(self.common), np.uint64)
        np.bitwise_xor.at(bits, word, np.uint64(1) << bit.view(np.uint64))
        self.bits = np.ascontiguousarray(bits.reshape(-1, num_words).T)

    def most_shared(self, set_id: int, candidates: np.ndarray) -> np.ndarray:
        diff_bits = self.bits.take(candidates, axis=1) ^ self.bits[:, set_id, None]
        distances = np.bitwise_count(diff_bits).sum(axis=0, dtype=np.int32)
        return (self.common[set_id] + self.common[candidates] - distances) // 2


class OverlapCache:
    """Lazily computed exact overlaps of a base set, reused to find the matches of similar sets."""

    def __init__(self, index: PrefixIndex, base: int):
        self.index = index
        self.tokens = index.tokens(base)
        self.known = np.full(len(index.sizes), -1)

    def overlaps(self, candidates: np.ndarray) -> np.ndarray:
        uncached = candidates[self.known[candidates] < 0]
        self.known[uncached] = self.index.count_in(uncached, self.tokens)
        return self.known[candidates]

    def similar(self, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` that are similar enough to the base to reuse its overlaps."""
        sizes = self.index.sizes[candidates]
        distances = len(self.tokens) + sizes - 2 * self.overlaps(candidates)
        return candidates[distances <= DERIVING_SHARE * sizes]

    def derived_links(self, set_id: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` that match a set, using its token differences from the base."""
        index = self.index
        tokens = self.index.tokens(set_id)
        added = np.setdiff1d(tokens, self.tokens, assume_unique=True)
        removed = np.setdiff1d(self.tokens, tokens, assume_unique=True)
        candidates = index.reaching(
            set_id, candidates, self.overlaps(candidates) + len(added)
        )
        delta = index.count_in(candidates, added) - index.count_in(candidates, removed)
        return index.reaching(set_id, candidates, self.known[candidates] + delta)


def link_sets(
    sets: list[np.ndarray],
    labels: np.ndarray,
    threshold: Fraction,
    sides: np.ndarray | None = None,
) -> np.ndarray:
    """Assign each set the smallest label in its connected component of matching sets.

    ``sets`` must be in ascending order of size. Sets that already share a label are not compared,
    since an edge between them would not change the components.
    """
    index, labels = PrefixIndex(sets, threshold, sides), labels.copy()
    bitmaps = BitmapFilter(index)
    visited = np.zeros(len(sets), bool)

    def probe(set_id: int) -> np.ndarray:
        visited[set_id] = True
        candidates = index.candidates(set_id)
        candidates = candidates[labels[candidates] != labels[set_id]]
        return index.reaching(
            set_id, candidates, bitmaps.most_shared(set_id, candidates)
        )

    def merge_labels(set_id: int, matches: np.ndarray) -> None:
        if len(matches):
            component_labels = labels[np.append(matches, set_id)]
            labels[np.isin(labels, component_labels)] = component_labels.min()

    for base in reversed(range(len(sets))):
        if visited[base] or not len(base_candidates := probe(base)):
            continue
        cache = OverlapCache(index, base)
        merge_labels(
            base, index.reaching(base, base_candidates, cache.overlaps(base_candidates))
        )
        for neighbour in cache.similar(base_candidates):
            if not visited[neighbour] and len(neighbour_candidates := probe(neighbour)):
                merge_labels(
                    neighbour, cache.derived_links(neighbour, neighbour_candidates)
                )
    return labels
