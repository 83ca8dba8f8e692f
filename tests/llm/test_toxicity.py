"""Tests for lexicon matching, context-aware scoring and training. All toxic text is synthetic."""

import math
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    to_sorted_tuples,
    create_corpus_df,
    edit_distance,
    frame,
    make_edge_case_documents,
    generate_text,
)
from tickloom.llm import toxicity
from tickloom.llm.lexicon import EXACT, MISSPELLED, NO_MATCH, STEM, LexiconMatcher, Term
from tickloom.llm.toxicity import PRIOR_WEIGHTS, ToxicityModel

LABELLED_SCHEMA = "text string, toxic int"
WORDS = st.text("abé", min_size=1, max_size=12)
DIRECT_TOXIC_TEXTS = [
    "I said you idiot",
    "'tis you, idiot",
    "'tis the work of an idiot, and the boys' fault",
    'a stray " mark, idiot',
    '"never closed by this idiot',
    'you are an "idiot"',
    '"you are an idiot"',
    'the sign read "stop" and this idiot read "go"',
    "So they said. Idiot!",
]
QUOTED_TOXIC_TEXTS = [
    'The letter read "we all think that the new manager is an idiot" and nothing more',
    'The caller shouted "you idiot" and hung up',
    "The note read ‘it's clear that the boss is an idiot’, and no more",
    "La lettre : « le directeur de cette maison est un idiot » et rien de plus",
    "Im Brief stand „der neue Leiter der Abteilung ist ein Idiot“ und sonst nichts",
    "you called me an idiot",
]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(WORDS, max_size=8),
    st.lists(WORDS, max_size=2),
    st.data(),
    st.integers(0, 2),
)
def test_lexicon_matcher_agrees_with_brute_force(terms, stems, data, max_edits):
    words = data.draw(st.lists(WORDS, max_size=10)) + [""]
    words += [
        variant
        for term in terms
        for variant in (term[1:], f"a{term}", f"b{term[1:-1]}", term)
    ]

    def get_match_type(word):
        if word in terms:
            return EXACT
        if any(word.startswith(stem) and word != stem for stem in stems):
            return STEM
        is_fuzzy_match = any(
            edit_distance(word, term) <= min(max_edits, len(term) // 5)
            for term in terms
        )
        return MISSPELLED if is_fuzzy_match else NO_MATCH

    lexicon = [*map(Term, terms), *(Term(stem, is_stem=True) for stem in stems)]
    assert LexiconMatcher(lexicon, max_edits).match(pa.array(words))[
        0
    ].tolist() == list(map(get_match_type, words))


def test_flags_direct_and_misspelled_abuse_but_not_quotations(spark):
    toxic_texts = [
        "you are an idiot",
        "What a M0R0N!",
        "you idiott",
        "such an imbecil, such a moran",
    ]
    benign_texts = [
        'the sign read "idiot" in red',
        "someone called the clerk an idiot",
        "a fine day",
    ]
    scores_df = ToxicityModel().score(
        create_corpus_df(spark, list(enumerate(toxic_texts + benign_texts)))
    )
    rows = scores_df.orderBy("doc_id").collect()
    assert [row.score >= 0.3 for row in rows] == [True] * 4 + [False] * 3
    assert [row.n_misspelled for row in rows] == [0, 0, 1, 2, 0, 0, 0]
    assert [row.n_quoted for row in rows] == [0, 0, 0, 0, 1, 1, 0]


def test_ignores_unpaired_quotes_and_prioritizes_direct_address_over_reported_speech(
    spark,
):
    texts = DIRECT_TOXIC_TEXTS + QUOTED_TOXIC_TEXTS
    scores = (
        ToxicityModel()
        .score(create_corpus_df(spark, list(enumerate(texts)), parts=1))
        .collect()
    )
    assert sorted(texts[row.doc_id] for row in scores if row.score >= 0.3) == sorted(
        DIRECT_TOXIC_TEXTS
    )


def score_word_by_word(words):
    quote_positions = [i for i, word in enumerate(words) if word in "«»"]
    quote_spans = [
        (a, b)
        for a, b in zip(quote_positions, quote_positions[1:])
        if words[a] + words[b] == "«»"
    ]
    in_quotes = {
        i for a, b in quote_spans if b - a + 1 < len(words) for i in range(a, b + 1)
    }

    def compute_proximity(match_pos, cue, window):
        cue_positions = [
            i
            for i in window
            if 0 <= i < len(words) and words[i] == cue and i not in in_quotes
        ]
        cue_positions = [
            i
            for i in cue_positions
            if "end." not in words[min(i, match_pos) : max(i, match_pos)]
        ]
        return max((0.9 ** (abs(i - match_pos) - 1) for i in cue_positions), default=0)

    amounts = dict.fromkeys(["exact", "stem", "misspelled", "aimed", "quoted"], 0)
    for match_pos in (i for i, word in enumerate(words) if word in ("idiot", "idiat")):
        direct_weight = compute_proximity(
            match_pos, "you", range(match_pos - 4, match_pos + 5)
        )
        reported_weight = compute_proximity(
            match_pos, "said", range(match_pos - 4, match_pos)
        )
        quoted_weight = max(
            (match_pos in in_quotes) * (1 - direct_weight),
            reported_weight * (reported_weight > direct_weight),
        )
        amounts["exact" if words[match_pos] == "idiot" else "misspelled"] += (
            1 - quoted_weight
        )
        amounts["aimed"] += direct_weight * (1 - quoted_weight)
        amounts["quoted"] += quoted_weight
    logit = PRIOR_WEIGHTS["bias"]
    for name, amount in amounts.items():
        logit += PRIOR_WEIGHTS[f"{name}_amount"] * math.log1p(amount)
        logit += PRIOR_WEIGHTS[f"{name}_density"] * math.log1p(
            100 * amount / max(len(words), 50)
        )
    return 1 / (1 + math.exp(-logit))


def test_scores_match_word_by_word_reference(spark):
    rng = random.Random(8)
    vocabulary = ["idiot", "idiat", "you", "said", "«", "»", "end.", *"abcde"]
    word_lists = [
        rng.choices(vocabulary, k=rng.choice([0, 3, 8, 70])) for _ in range(600)
    ]
    scores_df = ToxicityModel().score(
        create_corpus_df(spark, list(enumerate(map(" ".join, word_lists))))
    )
    actual = [row.score for row in scores_df.orderBy("doc_id").collect()]
    assert actual == pytest.approx(list(map(score_word_by_word, word_lists)))


def test_fit_keeps_all_predictive_terms_or_raises_when_lexicon_is_too_large(
    spark, monkeypatch
):
    rng = random.Random(9)
    insults = sorted(set(generate_text("insults", 9000, "qvwxyzj").split()))
    labelled = [(" ".join(rng.sample(insults, len(insults))), 1) for _ in range(16)]
    labelled = frame(spark, [*labelled, ("mild words " * 200_000, 0)], LABELLED_SCHEMA)
    assert len(insults) > 5000
    assert set(insults) <= {
        term.text for term in ToxicityModel(max_edits=0).fit(labelled).terms
    }
    monkeypatch.setattr(toxicity, "LEXICON_BYTES", 1000)
    with pytest.raises(ValueError, match="a lexicon of"):
        ToxicityModel().fit(labelled)


def test_fit_learns_new_terms_but_ignores_words_from_duplicated_text(spark):
    rng = random.Random(6)
    insults = ["zorblax", "quixnar", "vexwomp"]

    def make_text(n):
        words = generate_text(n, 60).split() + ["zorblat"] * (n % 3 == 0)
        words += rng.choices(insults, k=3 * (n % 5 == 0))
        return " ".join(rng.sample(words, len(words)))

    duplicated_text = generate_text("copied", 40, "wxyz")
    labelled_rows = [(make_text(n), int(n % 5 == 0)) for n in range(300)] + [
        (f"{duplicated_text} zorblax", 1)
    ] * 30
    labelled_rows += [(None, 1), ("", 0), ("x", None)]
    model = ToxicityModel().fit(frame(spark, labelled_rows, LABELLED_SCHEMA))
    learned_terms = {
        term.text for term in model.terms if term.weight and not term.is_stem
    }
    assert set(insults) <= learned_terms and not learned_terms & {
        "zorblat",
        *duplicated_text.split(),
    }

    held_out_rows = [(n, make_text(n)) for n in range(300, 500)]
    filtered_df = model.drop_toxic(
        create_corpus_df(
            spark, [*held_out_rows, (500, "you vexwompp"), *make_edge_case_documents()]
        ),
        0.3,
    )
    expected = [row for row in held_out_rows if row[0] % 5] + make_edge_case_documents()
    assert to_sorted_tuples(
        filtered_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples(expected)


def test_drop_toxic_matches_scores_in_one_pass_without_shuffle(spark, tmp_path):
    create_corpus_df(
        spark, [(1, "you idiot"), *make_edge_case_documents()]
    ).write.parquet(f"{tmp_path}/docs")
    docs_df = spark.read.parquet(f"{tmp_path}/docs")
    model = ToxicityModel()
    filtered_df = model.drop_toxic(docs_df, 0.3)
    low_score_df = model.score(docs_df).where("score < 0.3")
    assert filtered_df.schema == docs_df.schema and filtered_df.count() == len(
        make_edge_case_documents()
    )
    assert to_sorted_tuples(filtered_df.select("doc_id").collect()) == to_sorted_tuples(
        low_score_df.select("doc_id").collect()
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_handles_empty_inputs(spark):
    assert ToxicityModel().fit(frame(spark, [], LABELLED_SCHEMA)) == ToxicityModel()
    assert ToxicityModel().score(create_corpus_df(spark, [])).collect() == []
