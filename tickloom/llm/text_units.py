"""Count and locate code points, words or lines in UTF-8 texts, eight bytes at a time.

The text buffer is viewed as 64-bit words. SWAR arithmetic sets the high bit of every byte that ends
a unit, and the words' popcounts are accumulated into prefix sums. To locate the k-th unit, a binary
search of those sums finds the word and a broadword select finds the byte (Vigna, 2008). No text is
decoded, and the index takes two bytes per byte of text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tickloom.llm.arrays import counts_to_offsets

# Masks for the low bit and the high bit of each of a word's eight bytes.
ONES = np.uint64(0x0101010101010101)
TOPS = np.uint64(0x8080808080808080)


def _byte_range_mask(words: np.ndarray, low: int, high: int) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range of ASCII codes."""
    with_high_bits = words | TOPS
    return (
        (with_high_bits - ONES * low)
        & ~(with_high_bits - ONES * (high + 1))
        & ~words
        & TOPS
    )


def _whitespace_mask(words: np.ndarray) -> np.ndarray:
    return _byte_range_mask(words, 0x09, 0x0D) | _byte_range_mask(words, 0x20, 0x20)


def _preceding_byte_mask(mask: np.ndarray) -> np.ndarray:
    """Shift a mask to the preceding byte, carrying across 64-bit word boundaries."""
    shifted = mask >> 8
    shifted[:-1] |= mask[1:] << 56
    return shifted


def _code_point_ends(words: np.ndarray) -> np.ndarray:
    is_continuation = words & ~(words << 1)
    return _preceding_byte_mask(~is_continuation & TOPS)


def _word_ends(words: np.ndarray) -> np.ndarray:
    whitespace = _whitespace_mask(words)
    return whitespace & ~_preceding_byte_mask(whitespace)


def _line_ends(words: np.ndarray) -> np.ndarray:
    return _byte_range_mask(words, 0x0A, 0x0A)


# A word includes its trailing whitespace, and a line includes its line feed.
UNIT_END_FINDERS = {
    "code_point": _code_point_ends,
    "word": _word_ends,
    "line": _line_ends,
}


class TextUnits:
    """A rank/select index of the units in non-null ``texts``. A text's last byte always ends one."""

    def __init__(self, texts: pa.Array, unit: str = "code_point"):
        texts = texts.cast(pa.large_string())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        self.data = data[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]

        words = np.zeros(len(self.data) // 8 + 1, "<u8")
        words.view(np.uint8)[: len(self.data)] = np.frombuffer(self.data, np.uint8)
        self.marks = UNIT_END_FINDERS[unit](words)
        self.marks.view(np.uint8)[self.offsets[self.offsets > 0] - 1] = 0x80
        self.marks_before = counts_to_offsets(np.bitwise_count(self.marks))
        self.units_before = self._rank(self.offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of units in each text."""
        return np.diff(self.units_before)

    def cut(self, *split_points: np.ndarray) -> list[pa.Array]:
        """Split each text after the given ascending unit counts, returning one array per part."""
        starts = self.offsets[:-1]
        num_parts = len(split_points) + 1
        split_offsets = [
            np.where(k > 0, self._select(self.units_before[:-1] + k), starts)
            for k in split_points
        ]
        bounds = np.append(np.stack([starts, *split_offsets], axis=1), self.offsets[-1])
        substrings = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), self.data
        )
        return [
            substrings.take(np.arange(part, len(substrings), num_parts))
            for part in range(num_parts)
        ]

    def _rank(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Count the units that end before each byte offset."""
        word, byte = np.divmod(byte_offsets, 8)
        prefix_mask = (np.uint64(1) << (8 * byte).astype(np.uint64)) - 1
        return self.marks_before[word] + np.bitwise_count(
            self.marks[word] & prefix_mask
        )

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the exclusive end offset of the unit at each one-based rank."""
        word = np.searchsorted(self.marks_before[1:], ranks)
        rank_in_word = (ranks - self.marks_before[word]).astype(np.uint64)
        # Each byte of the product holds the number of unit ends up to and including that byte.
        prefix_sums = (self.marks[word] >> 7) * ONES
        reached_mask = ((prefix_sums | TOPS) - rank_in_word * ONES) & TOPS
        return 8 * word + 9 - np.bitwise_count(reached_mask)
