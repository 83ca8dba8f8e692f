"""Test that winnowing matches exactly the same words as a brute-force n-gram search."""

import random
import re

from tests.llm.corpora import (
    LOWER_ASCII,
    to_sorted_tuples,
    create_corpus_df,
    frame,
    make_edge_case_documents,
    generate_text,
    has_python_udf,
)
from tickloom.llm.decontamination import WORD_PATTERN, detect_contamination

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return tuple(re.findall(WORD_PATTERN, (text or "").translate(LOWER_ASCII)))


def check_contamination_reference(text, items, span):
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize_words(item)
        width = min(span, len(item))
        ngrams = {item[i : i + width] for i in range(len(item) - width + 1)} - {()}
        for start in range(len(words) - width + 1):
            if words[start : start + width] in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(matched_ids - {None}),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def test_matches_brute_force(spark, either_join):
    rng = random.Random(3)
    items = [(n, generate_text(n, n)) for n in range(1, 30)]
    items += [
        (40, "a " * 30),
        (41, None),
        (42, "?!"),
        (None, generate_text("x", 20)),
        (29, generate_text("y", 15)),
    ]
    items += [(50 + n, " ".join(rng.choices("ab", k=25))) for n in range(4)]
    rows = [(500 + n, " ".join(rng.choices("ab", k=600))) for n in range(6)]
    rows += [(510, "a " * 200), *make_edge_case_documents()]
    for doc_id in range(150):
        parts = []
        for _, text in rng.sample(items, 3):
            words = (text or "").split()
            start = rng.choice([0, 0, 1, 4])
            parts += [generate_text((doc_id, text), rng.choice([0, 3, 200]))]
            parts += [", ".join(words[start : start + rng.randint(11, 16)]).upper()]
        rows.append((doc_id, "\n".join(parts)))

    result = detect_contamination(
        create_corpus_df(spark, rows), frame(spark, items, BENCHMARK_SCHEMA)
    )
    actual = result.select(
        "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, *check_contamination_reference(text, items, 13))
        for doc_id, text in rows
    )
    assert not has_python_udf(result)


def test_spans_and_case_folding(spark):
    benchmark_df = frame(
        spark, [(1, "one two three four"), (2, "élan vital")], BENCHMARK_SCHEMA
    )
    docs = create_corpus_df(
        spark, [(1, "One, TWO three; x two three four ÉLAN vital élan Vital")]
    )
    spans = detect_contamination(docs, benchmark_df, span=3).first().spans
    assert list(map(tuple, spans)) == [(0, 3), (4, 7), (9, 11)]


def test_empty_tables(spark):
    assert (
        detect_contamination(
            create_corpus_df(spark, []), frame(spark, [(1, "a")], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    row = detect_contamination(
        create_corpus_df(spark, [(1, "a b")]), frame(spark, [], BENCHMARK_SCHEMA)
    ).first()
    assert (row.n_words, row.n_hit, row.contaminated) == (2, 0, False)
