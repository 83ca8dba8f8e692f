"""Sets of word shingles as sorted 64-bit tokens, with the rarest shingles first.

A token packs 4 bits for the shingle's corpus frequency, 6 bits for the frequency of its words, and
54 bits of its hash. Sorting tokens therefore puts frequent shingles last and orders the rest by how
likely they are to recur by chance. The order affects only how well a join can prune, never its
result. Different shingles collide with probability at most 2 ** -54.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    TokenizedTexts,
    hash_strings,
    mix64,
    counts_to_offsets,
    ranges,
    chunk_text_batches,
)

HASH_BITS, WORD_BITS, CLASS_BITS = 54, 6, 4
# A single table holds the shingle counters, followed by the word counters.
SHINGLE_COUNTERS, WORD_COUNTERS = 1 << 21, 1 << 20
NUM_COUNTERS = SHINGLE_COUNTERS + WORD_COUNTERS
NUM_COUNTER_SLICES = 256
NUM_AGGREGATION_GROUPS = 1024
CLASSES_PER_DOUBLING = 3
# Bytes of text shingled per batch; the intermediate arrays are about twenty times larger.
SHINGLE_BATCH_BYTES = 2 << 20


class Shingles:
    """The ``hashes`` of all ``width``-word shingles in a batch of texts, with per-text ``offsets``.

    Words are split on ASCII whitespace, and A to Z are lower-cased. A text with fewer than
    ``width`` words yields one shingle, and a text without words yields none.
    """

    def __init__(self, texts: pa.Array, width: int):
        self.width = width
        self.words = TokenizedTexts.of(pc.ascii_lower(texts))
        self.word_hashes, lengths = (
            hash_strings(self.words.vocabulary),
            self.words.counts,
        )
        # Pad each text so that its shingles never extend into the next text.
        starts = counts_to_offsets(lengths + width - 1)
        counts = np.maximum(lengths - width + 1, lengths > 0)
        self._places = ranges(starts[:-1], lengths)
        self._firsts = ranges(starts[:-1], counts)
        self._total = starts[-1]
        self.offsets = counts_to_offsets(counts)
        weights = mix64(np.arange(1, width + 1, dtype=np.uint64)) | 1
        self.hashes = (
            mix64(self.sums(self.word_hashes, weights)) >> (64 - HASH_BITS)
        ).view(np.int64)

    def sums(self, word_values: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the sum of each shingle's word values, weighted by position in the shingle."""
        padded = np.zeros(self._total + self.width, word_values.dtype)
        padded[self._places] = word_values[self.words.codes]
        return sum(padded[i : i + self._total] * w for i, w in enumerate(weights))[
            self._firsts
        ]

    @property
    def counters(self) -> np.ndarray:
        return self.hashes % SHINGLE_COUNTERS

    @property
    def word_counters(self) -> np.ndarray:
        return SHINGLE_COUNTERS + self.word_hashes.view(np.int64) % WORD_COUNTERS


def build_shingle_sets(
    texts: pa.Array, width: int, classes: np.ndarray
) -> list[np.ndarray]:
    """Return each text's distinct tokens in ascending order, as signed integers."""
    shingles = Shingles(texts, width)
    mean_word_class = (
        shingles.sums(classes[shingles.word_counters], np.ones(width, np.int32))
        // width
    )
    signed_class = classes[shingles.counters].astype(np.int64) - (1 << CLASS_BITS - 1)
    tokens = (
        signed_class << WORD_BITS | mean_word_class
    ) << HASH_BITS | shingles.hashes
    offsets = shingles.offsets
    for start, end in pairwise(offsets.tolist()):
        tokens[start:end].sort()
    is_first = np.ones(len(tokens) + 1, bool)
    is_first[1:-1] = tokens[1:] != tokens[:-1]
    is_first[offsets] = True
    return [
        tokens[start:end][is_first[start:end]]
        for start, end in pairwise(offsets.tolist())
    ]


def compute_frequency_classes(docs: DataFrame, width: int) -> np.ndarray:
    """Count all shingles and words in a fixed-size table and return each counter's frequency class.

    Classes are log-scaled counts relative to the median counter. Tasks emit their tables in slices,
    which are summed in a two-level aggregation so that each task handles only a small part.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(NUM_COUNTERS, np.int64)
        for chunk in chunk_text_batches(batches, SHINGLE_BATCH_BYTES):
            shingles = Shingles(chunk["text"], width)
            np.add.at(table, shingles.counters, 1)
            np.add.at(table, shingles.word_counters, np.bincount(shingles.words.codes))
        if table.any():
            slices = [
                _pack_counts(part) for part in np.split(table, NUM_COUNTER_SLICES)
            ]
            yield pa.record_batch(
                {"slice": np.arange(NUM_COUNTER_SLICES), "counts": slices}
            )

    def merge_counts(group: pa.Table) -> pa.Table:
        total = sum(_unpack_counts(counts.as_py()) for counts in group["counts"])
        return pa.table({"slice": group["slice"][:1], "counts": [_pack_counts(total)]})

    schema = "slice long, counts binary"
    counts_df = docs.select("text").mapInArrow(count_partition, schema)
    counts_df = counts_df.withColumn(
        "group", F.floor(F.spark_partition_id() / NUM_AGGREGATION_GROUPS)
    )
    counts_df = counts_df.groupBy("slice", "group").applyInArrow(merge_counts, schema)
    table = np.zeros((NUM_COUNTER_SLICES, NUM_COUNTERS // NUM_COUNTER_SLICES), np.int64)
    for slice_id, counts in (
        counts_df.groupBy("slice").applyInArrow(merge_counts, schema).collect()
    ):
        table[slice_id] = _unpack_counts(counts)
    shingle_counts, word_counts = np.split(table.ravel(), [SHINGLE_COUNTERS])
    shingle_classes = np.ceil(
        np.log2(1 + np.maximum(shingle_counts - max(np.median(shingle_counts), 1), 0))
    )
    word_classes = CLASSES_PER_DOUBLING * np.log2(
        1 + word_counts / max(np.median(word_counts), 1)
    )
    classes = shingle_classes.clip(max=(1 << CLASS_BITS) - 1), word_classes.clip(
        max=(1 << WORD_BITS) - 1
    )
    return np.concatenate(classes).astype(np.uint8)


def _pack_counts(counts: np.ndarray) -> bytes:
    return counts.astype(np.min_scalar_type(counts.max())).tobytes()


def _unpack_counts(packed: bytes) -> np.ndarray:
    return np.frombuffer(
        packed, f"u{len(packed) * NUM_COUNTER_SLICES // NUM_COUNTERS}"
    ).astype(np.int64)
