"""Test phrase counts and collocations against a brute-force Python reference."""

import pickle
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    LOWER_ASCII,
    to_sorted_tuples,
    frame,
    make_edge_case_documents,
)
from tickloom.llm.collocations import (
    score_collocations,
    split_score,
    find_frequent_phrases,
    top_collocations,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"


def documents(spark, rows):
    extra_columns = dict.fromkeys(
        [*CONFLICTING_COLUMNS, "phrase", "a", "n", "rank"], F.lit("extra")
    )
    return frame(spark, rows, DOCUMENT_SCHEMA).withColumns(extra_columns)


def generate_phrase_documents():
    """Generate small-vocabulary documents with fixed phrases and every type of separator."""
    rng = random.Random(3)
    words = [
        *"abcdefgh",
        "A",
        "É",
        "é",
        "漢",
        "x\xa0y",
        "New York",
        "new york city",
        "la la la la",
    ]
    words += [f"rare{n} long-word-{n}-with-equal-ends" for n in range(30)]
    separators = [" "] * 30 + ["\t", "  ", ". ", *",;:!?\n\v\f\r"]

    def random_text():
        sampled_words = rng.choices(words, [8] * 16 + [1] * 30, k=rng.randrange(40))
        return "".join(word + rng.choice(separators) for word in sampled_words).rstrip(
            " "
        )

    rows = [
        (n, random_text(), rng.choice(["en", "en", "fr", "und", "", None]))
        for n in range(300)
    ]
    return (
        rows
        + rows[:3]
        + [(doc_id, text, "odd") for doc_id, text in make_edge_case_documents()]
    )


def count_ngrams_reference(rows, max_words):
    counts, totals = Counter(), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            "[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER_ASCII)
        ):
            words = re.findall("[^ \t]+", segment)
            totals[lang] += len(words)
            for start in range(len(words)):
                for end in range(start + 1, min(start + max_words, len(words)) + 1):
                    counts[lang, " ".join(words[start:end])] += 1
    return counts, +totals


def rank_collocations_reference(rows, min_count, max_words, top):
    counts, totals = count_ngrams_reference(rows, max_words)
    candidates = {
        key: count
        for key, count in counts.items()
        if count >= min_count and " " in key[1]
    }
    scored = []
    for (lang, phrase), count in candidates.items():
        containing_keys = (
            key
            for key in candidates
            if key[0] == lang and f" {phrase} " in f" {key[1]} "
        )
        if all(2 * counts[key] < count for key in containing_keys if key[1] != phrase):
            words = phrase.split(" ")
            splits = [(words[:k], words[k:]) for k in range(1, len(words))]
            split_counts = [
                [counts[lang, " ".join(part)] for part in split] for split in splits
            ]
            scores = [
                10**6 * count * count // (left * right) for left, right in split_counts
            ]
            min_score_counts = split_counts[scores.index(min(scores))]
            scored.append(
                (lang, phrase, count, *min_score_counts, totals[lang], min(scores))
            )
    ranks = Counter()
    for lang, *rest in sorted(
        scored, key=lambda row: (-row[-1], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        if ranks[lang] <= top:
            yield lang, ranks[lang], *rest


@pytest.mark.parametrize(
    ("sample_share", "filter_bytes", "passes"),
    [(1, 1 << 20, 1), (0, 1 << 20, 3), (0.5, 8, 1)],
    ids=["whole sample", "empty sample", "saturated filter"],
)
def test_counts_are_exact_regardless_of_sampling(
    spark, sample_share, filter_bytes, passes
):
    rows = generate_phrase_documents()
    result = find_frequent_phrases(
        documents(spark, rows), 3, 3, sample_share, filter_bytes
    )
    counts, totals = count_ngrams_reference(rows, 3)
    assert to_sorted_tuples(result.counts.collect()) == to_sorted_tuples(
        (*key, n) for key, n in counts.items() if n >= 3
    )
    assert to_sorted_tuples(result.totals.collect()) == to_sorted_tuples(totals.items())
    assert [bool(num_failures) for num_failures in result.failures] == [True] * (
        passes - 1
    ) + [False]


@pytest.mark.parametrize(
    ("min_count", "max_words", "huge"), [(10, 3, False), (4, 4, True)]
)
def test_ranking_matches_brute_force(spark, request, min_count, max_words, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    rows = generate_phrase_documents()
    phrases = find_frequent_phrases(
        documents(spark, rows), min_count, max_words, sample_share=0.02
    )
    expected = to_sorted_tuples(
        rank_collocations_reference(rows, min_count, max_words, top=40)
    )
    assert (
        to_sorted_tuples(top_collocations(score_collocations(phrases), 40).collect())
        == expected
    )
    assert len(expected) > 50 and phrases.failures[0] > 0


def test_broadcast_values_unpickle_without_tickloom(spark, monkeypatch):
    broadcast = spark.sparkContext.broadcast
    broadcast_values = []
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda v: broadcast_values.append(v) or broadcast(v),
    )
    find_frequent_phrases(
        documents(spark, [(1, "a b a b", "en")]), 2, 2, sample_share=1
    )
    assert broadcast_values and b"tickloom" not in pickle.dumps(broadcast_values)


def test_score_is_exact_when_products_overflow_int64(spark):
    large_count = 9_007_199_254_740_993
    cases = [
        (large_count, large_count, large_count),
        (large_count - 1, large_count, large_count),
        (4 * 10**9, 4 * 10**9 + 1, 8 * 10**9),
        (1, 7, 9),
    ]
    scores = (
        frame(spark, cases, "a long, l long, r long")
        .select("*", split_score())
        .collect()
    )
    assert all(
        score == 10**6 * count * count // (left * right)
        for count, left, right, score in scores
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, "", "en"), (3, " .", "en")]]
)
def test_table_without_words(spark, rows):
    assert (
        top_collocations(
            score_collocations(find_frequent_phrases(documents(spark, rows))), 5
        ).collect()
        == []
    )
