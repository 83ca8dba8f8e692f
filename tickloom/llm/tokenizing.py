"""Encode texts as token ids, using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tickloom.llm.arrays import (
    TokenizedTexts,
    to_list_array,
    release_memory,
    to_numpy_rows,
    chunk_text_batches,
)

# Larger batches have a smaller share of new words to encode, but use more memory.
ENCODE_BATCH_BYTES = 8 << 20
# Size limit of an encoder's word cache; words that do not fit are re-encoded in each batch.
REMEMBERED_BYTES = 24 << 20
STRINGS_PER_CALL = 64
WORDS_PER_STRING = 256
LETTERS_PATTERN = "[A-Za-zß-öø-ÿ]+"
PROBE_TEXT = (
    " It's  12 o'clock,\tSHE said. Ünïcode café, (so)... <|endoftext|>\nStraße. "
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class TokenEncoder:
    """Produces the same ids as ``Tokenizer.encode`` without special tokens.

    A tokenizer that marks word ends, lower-cases and drops whitespace encodes a word the same way
    in any context. Each distinct word is then encoded once and cached, which is several times
    faster. Any other tokenizer receives the texts unchanged.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # The model's own word cache outlives it, so a reused worker would leak memory on each task.
        if hasattr(self.tokenizer.model, "_resize_cache"):
            self.tokenizer.model._resize_cache(0)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab() if suffix else {}
        self.word_ends = np.array(
            [i for token, i in vocabulary.items() if token.endswith(suffix)]
        )
        self.known = pa.array([], pa.string())
        self.known_ids = pa.array([], pa.list_(pa.int32()))
        probe = pa.array([PROBE_TEXT])
        self.by_word = bool(suffix) and self._encode_words(probe) == self._encode_each(
            probe
        )

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """Return the token ids of each text, followed by ``end_id``."""
        ids = self._encode_words(texts) if self.by_word else self._encode_each(texts)
        offsets = ids.offsets.to_numpy()
        terminated_ids = np.insert(ids.values.to_numpy(), offsets[1:], end_id)
        return to_list_array(terminated_ids, offsets + np.arange(len(offsets)))

    def _encode_each(self, strings: pa.Array) -> pa.ListArray:
        list_type = pa.list_(pa.int32())
        chunks = [pa.array([], list_type)]
        for start in range(0, len(strings), STRINGS_PER_CALL):
            batch = strings.slice(start, STRINGS_PER_CALL).to_pylist()
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(pa.array([encoding.ids for encoding in encodings], list_type))
        return pa.concat_arrays(chunks)

    def _encode_words(self, texts: pa.Array) -> pa.ListArray:
        words = TokenizedTexts.of(texts)
        release_memory()
        vocabulary_ids = self._encode_vocabulary(words.vocabulary)
        release_memory()
        return _expand_word_ids(words, vocabulary_ids)

    def _encode_vocabulary(self, vocabulary: pa.Array) -> pa.ListArray:
        # Normalise case and split off punctuation so that "Word," and "word" share a cache entry.
        is_simple_word = pc.match_substring_regex(
            vocabulary, f"^{LETTERS_PATTERN}[.,]?$"
        )
        normalized = pc.ascii_lower(vocabulary)
        for punctuation in ".,":
            normalized = pc.replace_substring(
                normalized, punctuation, f" {punctuation}"
            )
        pieces = TokenizedTexts.of(pc.if_else(is_simple_word, normalized, vocabulary))
        return _expand_word_ids(pieces, self._recall(pieces.vocabulary))

    def _recall(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct pieces, encoding only the cache misses."""
        cached = self.known.cast(pieces.type)
        # Build the hash table on the batch's pieces, which is several times smaller than the cache.
        batch_indices = pc.index_in(cached, pieces)
        hits = batch_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(pieces)), hits)
        is_alpha = pc.match_substring_regex(pieces.take(misses), f"^{LETTERS_PATTERN}$")
        is_alpha = is_alpha.to_numpy(zero_copy_only=False)
        alpha = pieces.take(misses[is_alpha])
        non_alpha = pieces.take(misses[~is_alpha])
        new_ids = self._encode_bare_words(alpha), self._encode_each(non_alpha)
        ids = pa.concat_arrays(
            [self.known_ids.filter(batch_indices.is_valid()), *new_ids]
        )
        updated_cache = (cached, alpha, non_alpha), (self.known_ids, *new_ids)
        if (
            sum(chunk.nbytes for chunks in updated_cache for chunk in chunks)
            <= REMEMBERED_BYTES
        ):
            self.known, self.known_ids = map(pa.concat_arrays, updated_cache)
        positions = np.empty(len(pieces), np.int64)
        positions[np.concatenate([hits, misses[is_alpha], misses[~is_alpha]])] = (
            np.arange(len(pieces))
        )
        return ids.take(positions)

    def _encode_bare_words(self, words: pa.Array) -> pa.ListArray:
        """Encode alphabetic words in batches, splitting the ids after each end-of-word token."""
        offsets = np.append(np.arange(0, len(words), WORDS_PER_STRING), len(words))
        strings = pc.binary_join(
            to_list_array(words, offsets), pa.scalar(" ", words.type)
        )
        ids = self._encode_each(strings).values.to_numpy()
        return to_list_array(
            ids, np.append(0, np.flatnonzero(np.isin(ids, self.word_ends)) + 1)
        )


def _expand_word_ids(
    words: TokenizedTexts, vocabulary_ids: pa.ListArray
) -> pa.ListArray:
    ids_per_word = vocabulary_ids.take(words.codes)
    return to_list_array(
        ids_per_word.values, ids_per_word.offsets.to_numpy()[words.offsets]
    )


def map_token_ids(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    func: Callable[[Iterator[tuple[pa.Array, pa.ListArray]]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Map each partition's batches of (doc ids, token ids) to rows of ``schema`` with ``func``.

    The tokenizer file is read on the driver, so executors do not need a copy.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    # A Python worker keeps its copy of a broadcast across tasks, until a task does not use it.
    # An encoder cached in that copy is reused by the worker's later tasks and freed afterwards.
    broadcast = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def encode_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Array, pa.ListArray]]:
        # Spark gives each task one core, so the library's own threads would only compete for it.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for chunk in chunk_text_batches(batches, ENCODE_BATCH_BYTES):
            if "encoder" not in broadcast.value:
                broadcast.value["encoder"] = TokenEncoder(broadcast.value["definition"])
            yield chunk["doc_id"], broadcast.value["encoder"].encode(
                chunk["text"], end_id
            )
            release_memory()

    return docs.mapInArrow(lambda batches: func(encode_partition(batches)), schema)


def compute_checksums(ids: pa.ListArray) -> pa.Array:
    """Return the CRC-32 of each list of ids, encoded as little-endian unsigned 32-bit integers."""
    return pa.array(
        [zlib.crc32(row.astype("<u4")) for row in to_numpy_rows(ids)], pa.int64()
    )
