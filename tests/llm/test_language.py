"""Tests for language identification, using synthetic languages with different alphabets."""

import math
import random

import numpy as np
import pytest

from tests.llm.corpora import (
    create_corpus_df,
    frame,
    make_edge_case_documents,
    generate_text,
)
from tickloom.llm.language import NUM_BUCKETS, LanguageModel, build_codewords

LABELLED_SCHEMA = "text string, lang string"
ALPHABET = "abcdefghijklmnoprstuéñжя"
ALPHABET_BY_LANGUAGE = {
    f"l{n}": "".join(random.Random(n).sample(ALPHABET, 10)) for n in range(7)
}


def test_predicts_held_out_mixed_language_and_edge_case_texts(spark):
    labelled_rows = [
        (generate_text((n, lang), 40, ALPHABET_BY_LANGUAGE[lang]), lang)
        for lang in ALPHABET_BY_LANGUAGE
        for n in range(30)
    ]
    labelled_rows += [(None, "l0"), ("123", "digits"), ("abc", None)]
    model = LanguageModel.fit(
        frame(spark, labelled_rows, LABELLED_SCHEMA), sample_rows=150
    )
    assert model.languages == tuple(ALPHABET_BY_LANGUAGE)

    labels = list(ALPHABET_BY_LANGUAGE) * 20
    rows = [
        (n, generate_text(n, 15, ALPHABET_BY_LANGUAGE[lang]).title())
        for n, lang in enumerate(labels)
    ]
    rows += [
        (
            500,
            f"{generate_text(1, 200, ALPHABET_BY_LANGUAGE['l1'])} {generate_text(2, 200, ALPHABET_BY_LANGUAGE['l2'])}",
        )
    ]
    rows += [(501, "12 ?!")]
    result = model.predict(
        create_corpus_df(spark, rows + make_edge_case_documents())
    ).collect()
    predictions = {row.doc_id: row for row in result}
    assert len(result) == len(rows + make_edge_case_documents()) and all(
        0 <= r.score <= 1 for r in result
    )
    assert [predictions[n].lang_pred for n in range(len(labels))] == labels
    assert predictions[500].lang_pred in ("l1", "l2") and predictions[-9007].ambiguous
    assert sum(predictions[n].ambiguous for n in range(len(labels))) <= 7
    assert {tuple(predictions[n])[1:] for n in (501, 9001, 9002, 9003)} == {
        ("und", 0.0, True)
    }


@pytest.mark.parametrize("languages", [4, 5, 12, 100])
def test_decode_corrects_bit_errors_and_splits_probability_between_tied_codewords(
    languages,
):
    codewords = build_codewords(languages)
    num_bits = codewords.shape[1]
    min_distance = ((num_bits - codewords @ codewords.T) // 2)[
        np.triu_indices(languages, 1)
    ].min()
    assert min_distance >= max(4, num_bits // 4)
    model = LanguageModel(
        (), codewords, np.zeros(0), np.zeros(0), np.full(codewords.shape, 1 / num_bits)
    )
    margins = 20.0 * codewords
    margins[:, : (min_distance - 1) // 2] *= -1
    assert model.decode(margins).argmax(axis=1).tolist() == list(range(languages))
    tied_probs = model.decode(20.0 * (codewords[:1] + codewords[1:2]))[0]
    assert tied_probs[0] == pytest.approx(tied_probs[1]) and tied_probs[0] > 0.4


def test_decode_matches_softmax_of_negated_weighted_logistic_losses():
    codewords = build_codewords(9)
    rng = np.random.default_rng(0)
    reliability = rng.random(codewords.shape)
    margins = rng.normal(0, 3, (50, codewords.shape[1]))
    probs = LanguageModel((), codewords, np.zeros(0), np.zeros(0), reliability).decode(
        margins
    )
    for actual, row_margins in zip(probs, margins, strict=True):
        losses = [
            sum(
                weight * math.log1p(math.exp(-bit * m))
                for bit, weight, m in zip(codeword, weights, row_margins)
            )
            for codeword, weights in zip(codewords, reliability, strict=True)
        ]
        likelihoods = np.exp(np.negative(losses))
        assert actual == pytest.approx(likelihoods / likelihoods.sum())


def test_breaks_ties_by_language_name(spark):
    neutral_params = np.zeros((NUM_BUCKETS, 1)), np.zeros((1, 3)), np.ones((2, 1))
    model = LanguageModel(("a", "b"), build_codewords(2), *neutral_params)
    assert model.predict(create_corpus_df(spark, [(1, "text")])).first() == (
        1,
        "a",
        0.5,
        True,
    )


@pytest.mark.parametrize(
    ("labelled", "expected"), [([], "und"), ([("abc", "only")], "only")]
)
def test_handles_fewer_than_two_languages_and_empty_input(spark, labelled, expected):
    model = LanguageModel.fit(frame(spark, labelled, LABELLED_SCHEMA))
    assert (
        model.predict(create_corpus_df(spark, [(1, "text")])).first().lang_pred
        == expected
    )
    assert model.predict(create_corpus_df(spark, [])).collect() == []


def test_fit_rejects_too_many_distinct_labels(spark, monkeypatch):
    monkeypatch.setattr(
        "tickloom.llm.language.MAX_LANGUAGES", len(ALPHABET_BY_LANGUAGE) - 1
    )
    labelled_df = frame(
        spark,
        [(alphabet, lang) for lang, alphabet in ALPHABET_BY_LANGUAGE.items()],
        LABELLED_SCHEMA,
    )
    with pytest.raises(ValueError, match="more than 6 values"):
        LanguageModel.fit(labelled_df)
