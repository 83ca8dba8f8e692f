"""Phrases whose words belong together, from exact counts by Toivonen's algorithm (1996).

A sample of the documents, with a lowered threshold, proposes the phrases that may be frequent. One
pass over all documents then counts these and their negative border: the phrases that were not
proposed, although they are once their first word, or their last, is dropped. A frequent phrase in
the border is a failure of the sample. It is proposed too, and a further pass counts just what that
adds to the border, until a pass has no failure. The sample only decides which pass counts what.

Proposals travel as Bloom filters of bounded size, and the border is never written down: a task
counts a phrase if both its shortened forms pass. A false positive, like a proposal that was made in
another language, only has a few more phrases counted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.documents import text_or_empty
from tickloom.llm.joins import JoinSide
from tickloom.llm.phrases import (
    PhraseBloomFilter,
    PhraseBatch,
    count_phrases,
    any_filter_contains,
    hash_phrases,
)
from tickloom.operators.salting import skewed_join
from tickloom.runtime import checkpoint, get_parallelism
from tickloom.sources.tables import union_all

UNDETERMINED_LANGUAGE = "und"
# Phrases are summed in one bucket for every so many bytes of text, which bounds a task's memory.
BUCKET_BYTES = 4 << 20
# The sample's threshold is this share of what would be proportional, so that it misses less.
THRESHOLD_DECAY = 0.8
SCORE_SCALE = 1_000_000
# How many lanes of a ranking merge into one at each step.
LANES_MERGED = 8

# The phrases that were proposed together: for each length, the bits of a ``PhraseFilter``. They are
# broadcast as a plain array, which executors can read without having this package.
CandidateBroadcasts = dict[int, Broadcast]


@dataclass(frozen=True)
class FrequentPhrases:
    """``counts`` holds each ``lang`` and ``phrase``, of one word or more, with its ``count``.

    ``totals`` holds the number ``n`` of all words of each such ``lang``, and ``failures`` how many
    phrases of the border each full pass found frequent.
    """

    counts: DataFrame
    totals: DataFrame
    failures: tuple[int, ...]


def find_frequent_phrases(
    docs: DataFrame,
    min_count: int = 10,
    max_words: int = 3,
    sample_share: float = 0.25,
    filter_bytes: int = 32 << 20,
) -> FrequentPhrases:
    """Every phrase of up to ``max_words`` that occurs ``min_count`` times within a ``lang``.

    A to Z are lower-cased. Blanks and tabs part words, and no phrase crosses a line end or one of
    ``.,;:!?``. Overlapping occurrences all count, as do those in repeated rows. A null text is
    empty, and a null language is "und". ``sample_share`` and ``filter_bytes`` change no result.
    """
    if min_count < 1 or max_words < 1 or not 0 <= sample_share <= 1:
        raise ValueError(
            "min_count and max_words must be positive, and sample_share a share"
        )
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED_LANGUAGE)).alias(
        "lang"
    )
    corpus = docs.select(lang, text_or_empty().alias("text"))
    buckets = (
        corpus.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // BUCKET_BYTES + 1

    # A longest phrase is counted whether it is proposed or in the border, and leads to no other.
    def all_shorter(phrases: PhraseBatch) -> Iterator[tuple[int, np.ndarray]]:
        return ((length, phrases.firsts(length)) for length in range(1, max_words))

    lowered = max(1, int(THRESHOLD_DECAY * sample_share * min_count))
    sampled = count_phrases(
        corpus.sample(float(sample_share), 0), all_shorter, lowered, buckets
    )
    proposals = [_build_candidates(sampled, filter_bytes)[0]]

    passes = []
    failures = []
    is_total = F.col("phrase") == ""
    while not failures or failures[-1]:
        uncounted = partial(_select_uncounted_phrases, tuple(proposals))
        passes.append(checkpoint(count_phrases(corpus, uncounted, min_count, buckets)))
        extensible = passes[-1].where(~is_total & (F.size(_words()) < max_words))
        proposal, failed = _build_candidates(
            _exclude_candidates(extensible, tuple(proposals)), filter_bytes
        )
        proposals.append(proposal)
        failures.append(failed)

    found = union_all(passes)
    totals = found.where(is_total).select("lang", F.col("count").alias("n"))
    return FrequentPhrases(found.where(~is_total), totals, tuple(failures))


def score_collocations(
    phrases: FrequentPhrases, absorbed_percent: int = 50
) -> DataFrame:
    """Score every frequent phrase of several words by its weakest cut.

    With counts ``a`` of the phrase, and ``l`` and ``r`` of the parts before and after a cut, the
    ``score`` is a million times a * a / (l * r), exactly, rounded down. Of equally weak cuts the
    first counts. A phrase is dropped if a longer frequent one accounts for ``absorbed_percent`` of
    its occurrences. Returns ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.
    """
    words, keys = F.col("words"), ["lang", "phrase"]

    def part(skipped: Column | int, length: Column) -> Column:
        return F.array_join(F.slice(words, skipped + 1, length), " ")

    def counts_as(phrase: str, count: str) -> DataFrame:
        return phrases.counts.toDF("lang", phrase, count)

    several = (
        counts_as("phrase", "a").withColumn("words", _words()).where(F.size(words) > 1)
    )
    # No phrase occurs more often than its parts, so the phrases one word longer decide.
    shortened = F.explode(
        F.array(part(0, F.size(words) - 1), part(1, F.size(words) - 1))
    )
    inner = several.where(F.size(words) > 2).select(
        "lang", shortened.alias("phrase"), "a"
    )
    inner = inner.groupBy(keys).agg(F.max("a").alias("longer"))
    absorbed = 100 * F.col("longer") >= absorbed_percent * F.col("a")
    standing = several.join(inner.hint("merge"), keys, "left").where(
        F.isnull("longer") | ~absorbed
    )

    cuts = standing.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.size(words) - 1))
    )
    halves = {"head": part(0, F.col("cut")), "tail": part(F.col("cut"), F.size(words))}
    cuts = checkpoint(cuts.withColumns(halves).drop("words", "longer"))
    cuts = checkpoint(skewed_join(cuts, counts_as("head", "l"), ["lang", "head"]))
    cuts = skewed_join(cuts, counts_as("tail", "r"), ["lang", "tail"])
    weakest = F.min(F.struct(split_score().alias("score"), "cut", "l", "r")).alias(
        "weakest"
    )
    scored = cuts.groupBy(*keys, "a").agg(weakest).select(*keys, "a", "weakest.*")
    return (
        JoinSide.of(phrases.totals)
        .join(scored, ["lang"])
        .select(*keys, "a", "l", "r", "n", "score")
    )


def split_score() -> Column:
    """The score of the columns ``a``, ``l`` and ``r``; exact for counts below 10 ** 16."""
    a, left, right = (f"cast({name} AS decimal(16, 0))" for name in "alr")
    return F.expr(f"({a} * {a} * {SCORE_SCALE}) DIV ({left} * {right})")


def top_collocations(scored: DataFrame, top: int) -> DataFrame:
    """Each language's first ``top`` collocations, with their ``rank`` by score, count and phrase.

    A language's phrases are first ranked in many lanes, whose best then meet in ever fewer.
    """

    def leaders(rows: DataFrame, lanes: int) -> DataFrame:
        lane = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), lanes))
        rank = F.row_number().over(lane.orderBy(F.desc("score"), F.desc("a"), "phrase"))
        best = rows.withColumn("rank", rank).where(F.col("rank") <= top)
        return best if lanes == 1 else leaders(best, -(-lanes // LANES_MERGED))

    ranked = leaders(scored, get_parallelism(scored.sparkSession))
    return ranked.select(
        "lang", F.col("rank").cast("long"), *scored.drop("lang").columns
    )


def _words() -> Column:
    return F.split("phrase", " ")


def _build_candidates(
    phrases: DataFrame, filter_bytes: int
) -> tuple[CandidateBroadcasts, int]:
    """The proposal of these phrases, and their number."""
    phrases = checkpoint(phrases.select("phrase", F.size(_words()).alias("length")))
    sizes = dict(phrases.groupBy("length").count().collect())
    proposal = {}
    for length, count in sizes.items():
        held = PhraseBloomFilter.of(
            phrases.where(f"length = {length}"), length, count, filter_bytes
        )
        proposal[length] = phrases.sparkSession.sparkContext.broadcast(held.words)
    return proposal, sum(sizes.values())


def _filters_for_length(
    proposals: Sequence[CandidateBroadcasts], length: int
) -> list[PhraseBloomFilter]:
    return [
        PhraseBloomFilter(proposal[length].value)
        for proposal in proposals
        if length in proposal
    ]


def _select_uncounted_phrases(
    proposals: Sequence[CandidateBroadcasts], phrases: PhraseBatch
) -> Iterator[tuple[int, np.ndarray]]:
    """Select the proposals and their border, less what the proposals before the last had counted.

    Every single word is proposed or in the border from the start.
    """
    *earlier, latest = proposals
    if not earlier:
        yield from ((length, phrases.firsts(length)) for length in (0, 1))
    for length, newest in latest.items():
        is_new = np.zeros(len(phrases.words_left), bool)
        places = phrases.firsts(length)
        is_new[places] = PhraseBloomFilter(newest.value).holds(
            phrases.hashes(length, places)
        )
        firsts = phrases.firsts(length + 1)
        firsts = firsts[is_new[firsts] | is_new[firsts + 1]]
        known = _filters_for_length(earlier, length)
        head, tail = (
            any_filter_contains(known, phrases.hashes(length, firsts + i))
            for i in (0, 1)
        )
        both_proposed = (head | is_new[firsts]) & (tail | is_new[firsts + 1])
        yield length + 1, firsts[both_proposed & ~(head & tail)]


def _exclude_candidates(
    counts: DataFrame, proposals: Sequence[CandidateBroadcasts]
) -> DataFrame:
    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length in batch["length"].unique().to_pylist():
                own = batch.filter(pc.equal(batch["length"], length))
                hashes = hash_phrases(own["phrase"], length)
                yield own.filter(
                    ~any_filter_contains(_filters_for_length(proposals, length), hashes)
                )

    measured = counts.select("phrase", F.size(_words()).alias("length"))
    return measured.mapInArrow(sift, measured.schema)
