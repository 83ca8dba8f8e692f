"""Arrow and NumPy helpers for operators that process text batches in Python workers."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into even chunks of up to about ``chunk_bytes`` of ``text``.

    Intermediate arrays are many times larger than the input text, so this bounds task memory.
    """
    for batch in batches:
        if batch.num_rows:
            byte_ends = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
            )
            split_points = np.linspace(
                0, byte_ends[-1], byte_ends[-1] // chunk_bytes + 2
            )[1:-1]
            row_bounds = np.unique(
                [0, *np.searchsorted(byte_ends, split_points), batch.num_rows]
            )
            yield from (
                batch.slice(start, end - start) for start, end in pairwise(row_bounds)
            )
            release_memory()


def release_memory() -> None:
    """Return freed memory to the operating system.

    The Arrow and libc allocators both retain freed memory, and neither can reuse the other's.
    Spark reuses Python workers, so a worker would otherwise grow to the sum of both peaks.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


class TokenizedTexts(NamedTuple):
    """Texts split on ASCII whitespace and dictionary-encoded to process each distinct word once.

    Text i is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        tokens = pc.ascii_split_whitespace(texts)
        words = tokens.values
        offsets = tokens.offsets.to_numpy()
        # Leading or trailing whitespace produces an empty token.
        non_empty = pc.not_equal(words, "")
        empty_idx = np.flatnonzero(~non_empty.to_numpy(zero_copy_only=False))
        if len(empty_idx):
            words = words.filter(non_empty)
            offsets = offsets - np.searchsorted(empty_idx, offsets)
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), offsets.astype(np.int64)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(starts[i], starts[i] + counts[i])`` for every i."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows of ``values`` between consecutive offsets. Empty segments sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    if len(non_empty):
        sums[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of ``strings`` and each string's offset into them."""
    single_list = pa.LargeListArray.from_arrays([0, len(strings)], strings)
    joined = pc.binary_join(single_list, pa.scalar("", strings.type))[0].as_py()
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    return code_points, counts_to_offsets(pc.utf8_length(strings).to_numpy())


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string to 64 bits by mixing the sum of its mixed (position, code point) pairs."""
    code_points, offsets = to_code_points(strings)
    positions = ranges(np.ones(len(strings), np.int64), np.diff(offsets)).astype(
        np.uint64
    )
    return mix64(segment_sums(mix64(positions << 32 | code_points), offsets))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array whose row i is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_numpy_rows(lists: pa.ListArray) -> list[np.ndarray]:
    """Return the rows of a numeric list array as NumPy views."""
    values = lists.values.to_numpy()
    return [values[start:end] for start, end in pairwise(lists.offsets.to_pylist())]
