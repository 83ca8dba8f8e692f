"""Toxicity scoring based on fuzzy lexicon matching and the context of each match.

``lexicon.LexiconMatcher`` finds the terms, and ``quotation`` scores whether each match is quoted or
reported rather than used directly, and whether it targets the reader. A logistic regression model
combines these features. Both the lexicon and the weights start from built-in defaults and can be
trained further on labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.learning.matrices import to_arrow_column
from tickloom.llm.arrays import TokenizedTexts, hash_strings, chunk_text_batches
from tickloom.llm.documents import select_keyed_texts, text_or_empty
from tickloom.llm.fitting import fit_logistic, to_matrix, sample_features
from tickloom.llm.lexicon import (
    EXACT,
    MISSPELLED,
    NO_MATCH,
    STEM,
    LexiconMatcher,
    Term,
    normalize_words,
)
from tickloom.llm.quotation import compute_context_scores
from tickloom.runtime import checkpoint

# Common English insults that seed the lexicon of an untrained model.
SEED_TERMS = (
    "asshole",
    "bastard",
    "cretin",
    "dumbass",
    "idiot",
    "imbecile",
    "moron",
    "scumbag",
)
# Model features and their prior weights. Amounts are log(1 + summed term weights); densities are
# the same with the sum normalized per hundred words.
PRIOR_WEIGHTS = {
    "bias": -3.5,
    "exact_amount": 3.0,
    "exact_density": 2.0,
    "stem_amount": 2.0,
    "stem_density": 2.0,
    "misspelled_amount": 1.0,
    "misspelled_density": 3.0,
    "aimed_amount": 2.0,
    "aimed_density": 1.0,
    "quoted_amount": 0.5,
    "quoted_density": 0.0,
}
STEM_LENGTHS = (5, 10)
# Minimum log-likelihood ratio of a term's toxic rate against the base rate over all words.
MIN_SURPRISE = 10
# Every task holds the whole lexicon in memory, so fitting fails if the learned terms exceed this.
LEXICON_BYTES = 32 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the feature weights, in the order of ``PRIOR_WEIGHTS``."""

    terms: tuple[Term, ...] = tuple(map(Term, SEED_TERMS))
    weights: tuple[float, ...] = tuple(PRIOR_WEIGHTS.values())
    max_edits: int = 1

    def fit(self, labelled_df: DataFrame, sample_rows: int = 20_000) -> ToxicityModel:
        """Return a model trained further on ``text`` and ``toxic`` (1 or 0; nulls are skipped).

        Words are counted over all labelled rows. The lexicon gains every significantly toxic word
        and stem, and every benign word that resembles one. If either set exceeds ``LEXICON_BYTES``,
        an error is raised rather than truncating it. The weights are then fitted on at most
        ``sample_rows`` rows. With no labelled rows, the model is unchanged.
        """
        label = (F.col("toxic").cast("int") != 0).alias("label")
        labelled_df = labelled_df.where(F.isnotnull("toxic")).select(
            text_or_empty().alias("text"), label
        )
        counts = checkpoint(_count_words(labelled_df))
        terms = (*self.terms, *_select_toxic_terms(counts))
        benign_terms = _find_benign_lookalikes(counts, terms, self.max_edits)
        model = replace(self, terms=(*benign_terms, *terms))

        sample = sample_features(labelled_df, model._with_evidence, sample_rows)
        features = to_matrix(sample["evidence"], len(self.weights))
        weights = fit_logistic(
            features, sample["label"].to_numpy(), np.array(self.weights), pull=1
        )
        return replace(model, weights=tuple(weights.tolist()))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc``, ``doc_id``, a ``score`` from 0 to 1 and match counts for each input row.

        The counts are ``n_hits`` and its subsets ``n_misspelled`` and ``n_quoted``. The score
        depends only on the text. A null or empty text scores the same as any text with no matches.
        """
        score = self._weigh(F.col("evidence")).alias("score")
        features_df = self._with_evidence(select_keyed_texts(docs))
        return features_df.select(
            "doc", "doc.doc_id", score, "n_hits", "n_misspelled", "n_quoted"
        )

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows of ``docs`` that score below ``threshold``, unchanged. No shuffle."""
        terms, max_edits = self.terms, self.max_edits

        @F.arrow_udf("array<double>")
        def features_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            matcher = LexiconMatcher(terms, max_edits)
            for chunk in chunk_text_batches(
                pa.record_batch({"text": texts}) for texts in batches
            ):
                yield _extract_features(chunk["text"], matcher)["evidence"]

        return docs.where(self._weigh(features_udf(text_or_empty())) < threshold)

    def _weigh(self, evidence: Column) -> Column:
        products = F.zip_with(
            evidence, F.lit(list(self.weights)), lambda x, weight: x * weight
        )
        logit = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
        return 0.5 + 0.5 * F.tanh(logit / 2)

    def _with_evidence(self, rows: DataFrame) -> DataFrame:
        terms, max_edits = self.terms, self.max_edits

        def add_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matcher = LexiconMatcher(terms, max_edits)
            for chunk in chunk_text_batches(batches):
                passthrough = {
                    name: chunk[name] for name in chunk.column_names if name != "text"
                }
                yield pa.record_batch(
                    passthrough | _extract_features(chunk["text"], matcher)
                )

        features_ddl = (
            "evidence array<double>, n_hits long, n_misspelled long, n_quoted long"
        )
        schema = StructType(
            [*rows.drop("text").schema, *StructType.fromDDL(features_ddl)]
        )
        return rows.mapInArrow(add_features, schema)


def _extract_features(
    texts: pa.Array, matcher: LexiconMatcher
) -> dict[str, pa.Array | np.ndarray]:
    tokens = TokenizedTexts.of(texts)
    match_types, weights = matcher.match(normalize_words(tokens.vocabulary))
    hits = np.flatnonzero((weights > 0)[tokens.codes])
    text_idx = np.searchsorted(tokens.offsets, hits, "right") - 1
    hit_types = match_types[tokens.codes[hits]]
    hit_weights = weights[tokens.codes[hits]]
    quoted, targeted = compute_context_scores(tokens, hits)

    type_factors = [
        (hit_types == match_type) * (1 - quoted)
        for match_type in (EXACT, STEM, MISSPELLED)
    ]
    columns = [np.ones(len(texts))]
    for factor in (*type_factors, targeted * (1 - quoted), quoted):
        amount = np.bincount(text_idx, hit_weights * factor, len(texts))
        columns += [
            np.log1p(amount),
            np.log1p(100 * amount / np.maximum(tokens.counts, 50)),
        ]
    return {
        "evidence": to_arrow_column(np.stack(columns, axis=1)),
        "n_hits": np.bincount(text_idx, minlength=len(texts)),
        "n_misspelled": np.bincount(
            text_idx[hit_types == MISSPELLED], minlength=len(texts)
        ),
        "n_quoted": np.bincount(text_idx[quoted >= 0.5], minlength=len(texts)),
    }


def _count_words(labelled_df: DataFrame) -> DataFrame:
    """Count ``toxic`` and ``clean`` occurrences per ``word``, with a bitmask of toxic ``contexts``.

    A context is the pair of neighbouring words, hashed to one bit. Duplicate texts repeat the same
    contexts, so the bitmask distinguishes a word used in many toxic texts from one used in a
    single, heavily duplicated text.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            tokens = TokenizedTexts.of(chunk["text"])
            normalized = normalize_words(tokens.vocabulary).dictionary_encode()
            codes = normalized.indices.to_numpy()[tokens.codes]
            vocab_size = len(normalized.dictionary)
            is_toxic = np.repeat(
                chunk["label"].to_numpy(zero_copy_only=False), tokens.counts
            )
            hashes = hash_strings(normalized.dictionary)[codes]
            prev_hashes = np.append(np.uint64(0), hashes)
            next_hashes = np.append(hashes, np.uint64(0))
            prev_hashes[tokens.offsets] = next_hashes[tokens.offsets] = 0
            context_bits = np.uint64(1) << (
                (prev_hashes[:-1] + 3 * next_hashes[1:])[is_toxic] >> 58
            )
            context_masks = np.zeros(vocab_size, np.uint64)
            np.bitwise_or.at(context_masks, codes[is_toxic], context_bits)
            yield pa.record_batch(
                {
                    "word": normalized.dictionary,
                    "toxic": np.bincount(codes[is_toxic], minlength=vocab_size),
                    "clean": np.bincount(codes[~is_toxic], minlength=vocab_size),
                    "contexts": context_masks.view(np.int64),
                }
            )

    counts = labelled_df.mapInArrow(
        count_batches, "word string, toxic long, clean long, contexts long"
    )
    return counts.where(F.col("word") != "").groupBy("word").agg(*_count_aggregations())


def _count_aggregations() -> list[Column]:
    sums = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    return [*sums, F.bit_or("contexts").alias("contexts")]


def _select_toxic_terms(counts: DataFrame) -> list[Term]:
    """Select the words and stems whose toxic rate is significantly and far above the base rate."""
    min_length, max_length = STEM_LENGTHS
    prefix_lengths = F.sequence(
        F.lit(min_length), F.least(F.length("word") - 1, F.lit(max_length))
    )
    stems = counts.where(F.length("word") > min_length).withColumn(
        "letters", F.explode(prefix_lengths)
    )
    stems = stems.groupBy(F.left("word", "letters").alias("word"))
    stems = stems.agg(*_count_aggregations(), F.max("toxic").alias("commonest"))
    # A stem must generalize over several words, not be dominated by one that is a term by itself.
    stems = stems.where("2 * commonest <= toxic").drop("commonest")
    words = counts.withColumn("is_stem", F.lit(False))
    candidates = words.union(stems.withColumn("is_stem", F.lit(True))).where(
        "toxic > 0"
    )

    total_toxic, total_clean = (
        counts.agg(F.sum("toxic"), F.sum("clean")).fillna(0).first()
    )
    base_rate = (total_toxic + 1) / (total_toxic + total_clean + 2)
    # Scale down to an effective sample size in which each toxic context counts once.
    toxic_rate = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    effective_n = F.bit_count("contexts") / toxic_rate
    clean_llr = F.coalesce(
        (1 - toxic_rate) * F.log((1 - toxic_rate) / (1 - base_rate)), F.lit(0.0)
    )
    llr = effective_n * (toxic_rate * F.log(toxic_rate / base_rate) + clean_llr)
    significant = candidates.where(
        (llr >= MIN_SURPRISE) & (toxic_rate >= (1 + base_rate) / 2)
    )
    # A term's weight is the lower bound of the Wilson score interval with z = 2.
    margin = 2 * F.sqrt(
        toxic_rate * (1 - toxic_rate) / effective_n + 1 / effective_n**2
    )
    lower_bound = (
        (toxic_rate + 2 / effective_n - margin) / (1 + 4 / effective_n)
    ).alias("sureness")
    return _collect_terms(significant.select("word", lower_bound, "is_stem"))


def _find_benign_lookalikes(
    counts: DataFrame, terms: Sequence[Term], max_edits: int
) -> list[Term]:
    """Find words in clean texts that would falsely match a term as a misspelling or by stem."""

    def filter_inexact_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matcher = LexiconMatcher(terms, max_edits)
        for batch in batches:
            yield batch.filter(
                ~np.isin(matcher.match(batch["word"])[0], (NO_MATCH, EXACT))
            )

    # Exclude words seen only once, so training sees the same false positive rate as unseen texts.
    benign_df = counts.where("clean > 1 AND clean > toxic").select("word")
    return _collect_terms(
        benign_df.mapInArrow(filter_inexact_matches, benign_df.schema).select(
            "word", F.lit(0.0)
        )
    )


def _collect_terms(terms: DataFrame) -> list[Term]:
    """Collect the rows as sorted terms, after checking that they fit in ``LEXICON_BYTES``."""
    terms = checkpoint(terms)
    size_bytes = terms.agg(F.sum(F.octet_length("word"))).first()[0] or 0
    if size_bytes > LEXICON_BYTES:
        raise ValueError(
            f"the labels yield a lexicon of {size_bytes} bytes; the most is {LEXICON_BYTES}"
        )
    return sorted(Term(*row) for row in terms.collect())
