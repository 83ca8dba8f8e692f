"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword. Each bit splits the languages into two classes and has its own binary
classifier over hashed character n-grams. The predicted language is the one whose codeword is
nearest to the classifier margins, with each bit's loss weighted by its reliability for that
language (loss-weighted decoding; Escalera, Pujol and Radeva, 2010). This tolerates some bit errors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    TokenizedTexts,
    to_code_points,
    to_list_array,
    segment_sums,
    chunk_text_batches,
)
from tickloom.llm.documents import select_texts, text_or_empty
from tickloom.llm.fitting import fit_logistic, to_matrix, sample_features
from tickloom.runtime import checkpoint

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 16
NUM_BUCKETS = 1 << BUCKET_BITS
# The model needs a bucket table per language, so high-cardinality label columns are rejected.
MAX_LANGUAGES = 512
# How strongly a language's n-gram frequencies are smoothed towards the mean of all languages.
SMOOTHING = 0.05


def build_codewords(num_languages: int) -> np.ndarray:
    """Build a code matrix with one well-separated row of +1 and -1 per language.

    Up to five languages use an exhaustive code, with one bit per possible split. More use the best
    of several seeded random codes of about 10 * log2(n) bits (Allwein, Schapire and Singer, 2000).
    """
    if num_languages <= 5:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        return 2 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    num_bits = math.ceil(10 * math.log2(num_languages))
    balanced_code = np.tile(np.resize([1, -1], (num_languages, 1)), num_bits)
    candidates = [rng.permuted(balanced_code, axis=0) for _ in range(64)]
    return min(candidates, key=lambda code: np.triu(code @ code.T + num_bits, 1).max())


@dataclass(frozen=True)
class LanguageModel:
    """An ECOC model: the ``code`` matrix for ``languages`` and one binary classifier per bit.

    ``weights`` has shape (buckets, bits), ``calibration`` maps each bit's features to log odds, and
    ``reliability`` has shape (languages, bits), with each row summing to 1.
    """

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    calibration: np.ndarray
    reliability: np.ndarray

    @classmethod
    def fit(cls, train_df: DataFrame, sample_rows: int = 20_000) -> LanguageModel:
        """Train on ``text`` and ``lang``, ignoring rows with a null language or no letters.

        N-grams are counted over all rows. Per-bit calibration and reliability are estimated from a
        sample of at most ``sample_rows`` rows.
        """
        label = F.col("lang").cast("string").alias("label")
        train_df = train_df.where(F.isnotnull("lang")).select(
            text_or_empty().alias("text"), label
        )
        languages, counts = _count_ngrams(train_df)
        code = build_codewords(len(languages))
        num_bits = code.shape[1]
        weights = _log_likelihood_ratios(counts, code)
        prior = np.array([1.0, 0, 0])
        model = cls(
            languages, code, weights, np.tile(prior, (num_bits, 1)), np.ones(code.shape)
        )
        if not num_bits:
            return model

        def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in chunk_text_batches(batches):
                features, has_letters = _extract_features(chunk["text"], weights)
                vectors = to_list_array(
                    features.ravel(), 3 * num_bits * np.arange(len(features) + 1)
                )
                yield chunk.drop_columns("text").append_column(
                    "evidence", vectors
                ).filter(has_letters)

        schema = "label string, draw double, evidence array<double>"
        sample = sample_features(
            train_df, lambda df: df.mapInArrow(featurize, schema), sample_rows
        )
        features = to_matrix(sample["evidence"], 3 * num_bits).reshape(-1, num_bits, 3)
        label_indices = pc.index_in(sample["label"], pa.array(languages)).to_numpy()
        targets = code[label_indices] > 0
        coefficients = [
            fit_logistic(features[:, b], targets[:, b], prior, pull=1)
            for b in range(num_bits)
        ]
        model = replace(model, calibration=np.array(coefficients))
        correct_counts = np.ones(code.shape)
        np.add.at(
            correct_counts, label_indices, (model.margins(features) > 0) == targets
        )
        return replace(
            model,
            reliability=correct_counts / correct_counts.sum(axis=1, keepdims=True),
        )

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of each bit being +1, for each text."""
        return (features * self.calibration).sum(axis=2)

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return language probabilities: a softmax over negated weighted logistic losses."""
        positive_loss = np.logaddexp(0, -margins)
        negative_loss = np.logaddexp(0, margins)
        losses = positive_loss @ (self.reliability * (self.code > 0)).T
        losses += negative_loss @ (self.reliability * (self.code < 0)).T
        scores = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return scores / scores.sum(axis=1, keepdims=True)

    def predict(self, docs: DataFrame, min_score_gap: float = 0.5) -> DataFrame:
        """Return one row per input row: ``doc_id``, ``lang_pred``, ``score`` and ``ambiguous``.

        ``score`` is the predicted language's probability. A text is ambiguous if that exceeds the
        runner-up by less than ``min_score_gap``. Ties are broken by language name. Null texts,
        texts without letters, and all texts if the model is empty are "und": score 0, ambiguous.
        """

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            labels = pa.array([*self.languages, UNDETERMINED])
            for chunk in chunk_text_batches(batches):
                features, has_letters = _extract_features(chunk["text"], self.weights)
                probs = np.zeros((len(features), len(labels) + 1))
                if self.languages:
                    probs[has_letters, :-2] = self.decode(
                        self.margins(features[has_letters])
                    )
                second_best, best = np.sort(probs, axis=1)[:, -2:].T
                label_indices = np.where(
                    best > 0, probs.argmax(axis=1), len(self.languages)
                )
                columns = [
                    chunk["doc_id"],
                    labels.take(label_indices),
                    best,
                    best - second_best < min_score_gap,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "lang_pred", "score", "ambiguous"]
                )

        schema = "doc_id long, lang_pred string, score double, ambiguous boolean"
        return select_texts(docs).mapInArrow(predict_batches, schema)


def _ngram_buckets(vocabulary: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the n-gram hash bucket at every character position for each n, and the word offsets.

    Any non-letter is a word boundary, which may only appear at either end of an n-gram. Bucket 0 is
    reserved for positions without a valid n-gram.
    """
    space = pa.scalar(" ", vocabulary.type)
    empty = pa.scalar("", vocabulary.type)
    padded_words = pc.binary_join_element_wise(space, pc.utf8_lower(vocabulary), empty)
    code_points, offsets = to_code_points(padded_words)
    size = len(code_points)
    is_letter = np.append(
        np.strings.isalpha(code_points.view("U1")), [False] * MAX_NGRAM_LENGTH
    )
    code_points = np.pad(code_points, (0, MAX_NGRAM_LENGTH)) * is_letter

    buckets = []
    hashes = np.ones(size, np.uint32)
    within_word = np.ones(size, bool)
    for last in range(MAX_NGRAM_LENGTH):
        hashes = (hashes ^ hashes >> 15 ^ code_points[last : last + size]) * np.uint32(
            0x9E3779B1
        )
        if last >= 2:
            within_word &= is_letter[last - 1 : last - 1 + size]
        is_valid = (
            within_word
            if last >= 2
            else is_letter[:size] | is_letter[last : last + size]
        )
        buckets.append(
            np.maximum(hashes >> (32 - BUCKET_BITS), 1).astype(np.intp) * is_valid
        )
    return buckets, offsets


def _extract_features(
    batch: pa.Array, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute three features per text and bit: weight sum / sqrt(letters), sqrt(letters) and 1.

    Also returns a mask of the texts that contain at least one letter.
    """
    words = TokenizedTexts.of(batch)
    buckets, offsets = _ngram_buckets(words.vocabulary)

    def sum_per_text(char_values: np.ndarray) -> np.ndarray:
        word_sums = segment_sums(char_values, offsets).astype(float)
        return segment_sums(word_sums[words.codes], words.offsets)

    letter_counts = sum_per_text((buckets[0] > 0).astype(np.int64))
    scale = np.sqrt(np.maximum(letter_counts, 1))
    features = np.ones((len(batch), weights.shape[1], 3))
    for bit, bit_weights in enumerate(np.ascontiguousarray(weights.T)):
        features[:, bit, 0] = (
            sum_per_text(sum(bit_weights[bucket_ids] for bucket_ids in buckets)) / scale
        )
        features[:, bit, 1] = scale
    return features, letter_counts > 0


def _count_ngrams(train_df: DataFrame) -> tuple[tuple[str, ...], np.ndarray]:
    """Return the sorted languages and their n-gram counts per hash bucket."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["label"].unique():
                counts = np.zeros(NUM_BUCKETS)
                for chunk in chunk_text_batches(
                    [batch.filter(pc.equal(batch["label"], language))]
                ):
                    words = TokenizedTexts.of(chunk["text"])
                    buckets, offsets = _ngram_buckets(words.vocabulary)
                    frequencies = np.repeat(
                        np.bincount(words.codes).astype(float), np.diff(offsets)
                    )
                    counts += sum(
                        np.bincount(bucket_ids, frequencies, NUM_BUCKETS)
                        for bucket_ids in buckets
                    )
                nonzero_buckets = np.flatnonzero(counts[1:]) + 1
                columns = [
                    pa.repeat(language, len(nonzero_buckets)),
                    nonzero_buckets,
                    counts[nonzero_buckets],
                ]
                yield pa.record_batch(columns, ["label", "bucket", "uses"])

    def to_dense_vector(group: pa.Table) -> pa.Table:
        vector = np.bincount(
            group["bucket"].to_numpy(), group["uses"].to_numpy(), NUM_BUCKETS
        )
        return pa.table({"label": group["label"][:1], "uses": [vector]})

    counts_df = train_df.mapInArrow(
        count_batches, "label string, bucket long, uses double"
    )
    counts_df = checkpoint(
        counts_df.groupBy("label", "bucket").agg(F.sum("uses").alias("uses"))
    )
    if counts_df.select("label").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    vectors_df = counts_df.groupBy("label").applyInArrow(
        to_dense_vector, "label string, uses array<double>"
    )
    table = vectors_df.toArrow().sort_by("label")
    return tuple(table["label"].to_pylist()), to_matrix(table["uses"], NUM_BUCKETS)


def _log_likelihood_ratios(counts: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Compute the log-likelihood ratio of the +1 class to the -1 class for each bucket and bit.

    Each class uses the maximum n-gram frequency among its languages, so that one language's signal
    is not diluted by the others in the same class.
    """
    weights = np.zeros((NUM_BUCKETS, code.shape[1]), np.float32)
    if code.size:
        frequencies = counts / counts.sum(axis=1, keepdims=True)
        log_freqs = np.log(
            frequencies + SMOOTHING * (frequencies.mean(axis=0) + 1 / NUM_BUCKETS)
        )
        for bit, signs in enumerate(code.T):
            weights[:, bit] = log_freqs[signs > 0].max(axis=0) - log_freqs[
                signs < 0
            ].max(axis=0)
    return weights
