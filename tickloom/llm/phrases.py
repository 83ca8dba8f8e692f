"""Phrase (n-gram) counting, with Bloom filters to select the candidates worth counting.

Most counted phrases turn out to be rare, so there are nearly as many partial counts as words. They
are shuffled in packed form, one row per batch and hash bucket, and then aggregated by phrase text
rather than by hash, so the counts are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import hash_strings, to_list_array, mix64, chunk_text_batches

# Word delimiters, and delimiters that also end a segment. Phrases never span segments.
BLANKS, BREAKS = b" \t", b".,;:!?\n\v\f\r"
IS_BREAK = bytes(byte in BREAKS for byte in range(256))
NORMALIZATION_TABLE = bytes.maketrans(
    BLANKS + BREAKS, b" " * len(BLANKS + BREAKS)
).lower()
# Small enough that a batch's working arrays fit in the CPU cache.
COUNT_BATCH_BYTES = 2 << 20
# Phrases per 64-bit word and bits per phrase. These give a false positive rate of about 2%.
PHRASES_PER_WORD, BITS_PER_PHRASE = 4, 2


@dataclass(frozen=True)
class PhraseBloomFilter:
    """A Bloom filter over phrases. Lookups can give false positives but never false negatives."""

    words: np.ndarray

    @classmethod
    def of(
        cls, phrases_df: DataFrame, length: int, count: int, max_bytes: int
    ) -> PhraseBloomFilter:
        """Build a filter on the cluster from ``count`` rows of ``phrase``, each ``length`` words."""
        num_words = max(1, min(max_bytes // 8, count // PHRASES_PER_WORD))

        def compute_masks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                word_idx, masks = cls._places(
                    hash_phrases(batch["phrase"], length), num_words
                )
                yield pa.record_batch({"word": word_idx, "bits": masks.view(np.int64)})

        masks_df = phrases_df.select("phrase").mapInArrow(
            compute_masks, "word long, bits long"
        )
        merged_masks = (
            masks_df.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
        )
        words = np.zeros(num_words, np.int64)
        words[merged_masks["word"].to_numpy()] = merged_masks["bits"].to_numpy()
        return cls(words.view(np.uint64))

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        word_idx, masks = self._places(hashes, len(self.words))
        return self.words[word_idx] & masks == masks

    @staticmethod
    def _places(hashes: np.ndarray, num_words: int) -> tuple[np.ndarray, np.ndarray]:
        bits = [np.uint64(1) << (hashes >> 6 * i & 63) for i in range(BITS_PER_PHRASE)]
        return _hash_range_index(hashes, num_words), reduce(np.bitwise_or, bits)


def any_filter_contains(
    filters: Sequence[PhraseBloomFilter], hashes: np.ndarray
) -> np.ndarray:
    """Return a mask of the phrase hashes that match at least one filter."""
    matches = np.zeros(len(hashes), bool)
    for bloom_filter in filters:
        matches |= bloom_filter.holds(hashes)
    return matches


def _hash_range_index(hashes: np.ndarray, num_ranges: int) -> np.ndarray:
    """Map each hash to one of ``num_ranges`` equal-width ranges."""
    return ((hashes >> 32) * num_ranges >> 32).view(np.int64)


def _to_string_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    buffers = map(pa.py_buffer, (offsets.astype(np.int32), data))
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def _join_strings(strings: pa.Array, separator: bytes) -> bytes:
    single_list = to_list_array(strings.cast(pa.binary()), np.array([0, len(strings)]))
    return pc.binary_join(single_list, separator)[0].as_py()


class PhraseBatch:
    """A batch of texts split into words. A phrase occurrence is identified by its first word index.

    ``words_left`` holds the number of words from each word to the end of its segment, inclusive.
    """

    def __init__(self, texts: pa.Array):
        # Ending each text with a segment delimiter lets the batch be processed as a single buffer.
        joined = _join_strings(texts, b".") + b"." * 8
        data = joined.translate(NORMALIZATION_TABLE)
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(data, np.uint8) != ord(" "), prepend=False)
        )
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        # Each even-indexed span is a word plus one trailing space.
        boundaries[1::2] += 1
        self._spans = _to_string_array(data, np.append(boundaries, len(data)))

        break_offsets = np.flatnonzero(np.frombuffer(joined.translate(IS_BREAK), bool))
        segment_ends = np.searchsorted(starts, break_offsets)
        segment_end_per_word = np.repeat(segment_ends, np.diff(segment_ends, prepend=0))
        self.words_left = segment_end_per_word - np.arange(len(starts))

        # Hash each word's first and last eight bytes, which nearly always cover the whole word.
        uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
        sizes = ends - starts
        shift = (64 - 8 * np.minimum(sizes, 8)).view(np.uint64)
        head = uint64_view[starts] << shift
        tail = uint64_view[np.maximum(starts, ends - 8)] << shift
        self._word_hashes = mix64(mix64(head) + tail)
        long_word_idx = np.flatnonzero(sizes > 16)
        self._word_hashes[long_word_idx] = hash_strings(self._words(long_word_idx))

    def hashes(self, length: int, starts: np.ndarray) -> np.ndarray:
        """Hash the phrases that begin at the word indices ``starts``. Collisions are possible."""
        factors = mix64(np.arange(1, length + 1, dtype=np.uint64)) | 1
        terms = (
            self._word_hashes[offset:][starts] * factor
            for offset, factor in enumerate(factors)
        )
        return sum(terms, np.zeros(len(starts), np.uint64))

    def firsts(self, length: int) -> np.ndarray:
        """Return the start indices of all ``length``-word phrases. Length 0 matches every word."""
        return np.flatnonzero(self.words_left >= length)

    def parcels(
        self, length: int, starts: np.ndarray, num_buckets: int
    ) -> pa.RecordBatch:
        """Return the newline-delimited ``phrases`` at ``starts`` and their ``counts`` per ``bucket``."""
        # Packing the word index into the hash's low bits and sorting is cheaper than an argsort.
        index_bits = len(self.words_left).bit_length()
        keys = np.sort(
            self.hashes(length, starts) >> index_bits << index_bits
            | starts.view(np.uint64)
        )
        starts = (keys & (1 << index_bits) - 1).view(np.int64)
        duplicates = np.flatnonzero(np.diff(keys >> index_bits) == 0)
        for offset in range(length):
            left, right = (self._words(starts[duplicates + i] + offset) for i in (0, 1))
            duplicates = duplicates[np.asarray(pc.equal(left, right))]
        run_starts = np.delete(np.arange(len(starts)), duplicates + 1)

        phrase_words = self._words(
            (starts[run_starts, None] + np.arange(length)).ravel()
        )
        _, offsets, data = phrase_words.buffers()
        ends = np.frombuffer(offsets, np.int32)[length * np.arange(len(run_starts) + 1)]
        lines = np.frombuffer(data, np.uint8).copy()
        lines[ends[ends > 0] - 1] = ord("\n")

        bucket_ids = _hash_range_index(keys[run_starts], num_buckets)
        bounds = np.flatnonzero(np.diff(bucket_ids, prepend=-1, append=num_buckets))
        phrases = (
            _to_string_array(lines, ends[bounds])
            if length
            else pa.repeat("\n", len(run_starts))
        )
        counts = to_list_array(
            np.diff(run_starts, append=len(starts)).astype(np.int32), bounds
        )
        return pa.record_batch(
            {"bucket": bucket_ids[bounds[:-1]], "phrases": phrases, "counts": counts}
        )

    def _words(self, word_indices: np.ndarray) -> pa.Array:
        return self._spans.take(2 * word_indices)


def hash_phrases(phrases: pa.Array, length: int) -> np.ndarray:
    """Hash phrases of ``length`` words the same way as their occurrences in a text."""
    phrase_batch = PhraseBatch(phrases)
    return phrase_batch.hashes(length, phrase_batch.firsts(length))


# Returns (phrase length, start indices) pairs for the occurrences to count in a batch.
PhraseSelector = Callable[[PhraseBatch], Iterable[tuple[int, np.ndarray]]]


def count_phrases(
    corpus: DataFrame, selector: PhraseSelector, min_count: int, num_buckets: int
) -> DataFrame:
    """Return ``lang``, ``phrase`` and ``count`` for selected phrases seen at least ``min_count`` times.

    Each task holds the distinct phrases of one language and bucket in memory at a time.
    """

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                lang_batch = batch.filter(pc.equal(batch["lang"], lang))
                for chunk in chunk_text_batches([lang_batch], COUNT_BATCH_BYTES):
                    phrase_batch = PhraseBatch(chunk["text"])
                    for length, starts in selector(phrase_batch):
                        partial_counts = phrase_batch.parcels(
                            length, starts, num_buckets
                        )
                        yield partial_counts.append_column(
                            "lang", pa.repeat(lang, len(partial_counts))
                        )

    def merge_partial_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partials = []
        for batch in batches:
            lines = np.frombuffer(_join_strings(batch["phrases"], b""), np.uint8)
            phrases = _to_string_array(
                lines, np.append(0, np.flatnonzero(lines == ord("\n")) + 1)
            )
            partials.append(
                pa.record_batch({"phrase": phrases, "count": batch["counts"].flatten()})
            )
            # Aggregate only once the row count has doubled, to keep the total work linear.
            if sum(map(len, partials)) > 2 * len(partials[0]):
                partials = [_sum_phrase_counts(partials)]
        totals = _sum_phrase_counts(partials)
        totals = totals.filter(pc.greater_equal(totals["count"], min_count))
        lang = pa.repeat(key[0], len(totals))
        phrases = pc.ascii_rtrim(totals["phrase"], "\n")
        yield pa.record_batch(
            {"lang": lang, "phrase": phrases, "count": totals["count"]}
        )

    schema = "bucket long, phrases string, counts array<int>, lang string"
    grouped = corpus.mapInArrow(compute_partial_counts, schema).groupBy(
        "lang", "bucket"
    )
    return grouped.applyInArrow(
        merge_partial_counts, "lang string, phrase string, count long"
    )


def _sum_phrase_counts(batches: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
    encoded = pa.concat_arrays(
        [batch["phrase"] for batch in batches]
    ).dictionary_encode()
    totals = np.zeros(len(encoded.dictionary), np.int64)
    counts = np.concatenate([batch["count"] for batch in batches], dtype=np.int64)
    np.add.at(totals, encoded.indices.to_numpy(), counts)
    return pa.record_batch({"phrase": encoded.dictionary, "count": totals})
