"""Test fill-in-the-middle examples against a Python reference and check that they round-trip."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    to_sorted_tuples,
    create_corpus_df,
    make_edge_case_documents,
    generate_text,
)
from tickloom.llm.infilling import Sentinels, apply_fill_in_middle, reconstruct_text
from tickloom.llm.text_units import TextUnits

UNIT_PATTERNS = {
    "code_point": r"(?s).",
    "word": r"(?a)\S*\s+|\S+",
    "line": r"[^\n]*\n|[^\n]+",
}
# UTF-8 characters of 1-4 bytes; some contain a byte whose low 7 bits match a space or line feed.
TEXTS = st.text("ab \t\n\r\x00\x08\x0e\x1f!\x7fé\x8a\xa0漢🙂", max_size=40)


def infill_reference(doc_id, text, unit):
    text = text or ""
    hash_key = "" if doc_id is None else doc_id
    units = re.findall(UNIT_PATTERNS[unit], text)
    hash_values = np.frombuffer(
        hashlib.sha256(f"1:{hash_key}".encode()).digest(), ">u4"
    ).tolist()
    if not text or re.search("<[PSM]>", text) or hash_values[2] % 100 >= 90:
        return doc_id, "plain", text, len(units), None, None
    start, end = sorted(value % (len(units) + 1) for value in hash_values[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    form = "spm" if hash_values[3] % 100 < 20 else "psm"
    context = f"<S>{suffix}<P>{prefix}" if form == "spm" else f"<P>{prefix}<S>{suffix}"
    return doc_id, form, f"{context}<M>{middle}", len(units), start, end - start


@settings(max_examples=400, deadline=None)
@given(
    st.lists(TEXTS, min_size=1, max_size=6),
    st.sampled_from(list(UNIT_PATTERNS)),
    st.data(),
)
def test_text_units_match_regex_split_of_decoded_text(texts, unit, data):
    expected_units = [re.findall(UNIT_PATTERNS[unit], text) for text in texts]
    cut_points = [data.draw(st.integers(0, len(parts))) for parts in expected_units]
    units = TextUnits(pa.array(["é before", *texts, "after"])[1:-1], unit)
    head, tail = units.cut(np.array(cut_points))
    assert units.counts.tolist() == list(map(len, expected_units))
    assert head.to_pylist() == [
        "".join(parts[:k]) for parts, k in zip(expected_units, cut_points, strict=True)
    ]
    assert tail.to_pylist() == [
        "".join(parts[k:]) for parts, k in zip(expected_units, cut_points, strict=True)
    ]


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_examples_match_reference_and_round_trip(spark, unit):
    rows = [
        (n, generate_text(n, n % 30, "ab<>PSMé漢🙂\n")) for n in range(600)
    ] + make_edge_case_documents()
    rows += [(700, "holds <M> itself"), (701, "<"), (702, "🙂")]
    examples_df = apply_fill_in_middle(create_corpus_df(spark, rows), unit)
    actual = examples_df.withColumn("original", reconstruct_text()).collect()
    assert to_sorted_tuples(row[:-1] for row in actual) == to_sorted_tuples(
        infill_reference(*row, unit) for row in rows
    )
    assert to_sorted_tuples(
        (row.doc_id, row.original) for row in actual
    ) == to_sorted_tuples((doc_id, text or "") for doc_id, text in rows)
    assert {row.form for row in actual} == {"plain", "psm", "spm"}


def test_rates_seed_and_sentinels_are_configurable_and_plan_has_no_shuffle(spark):
    docs = spark.range(50).selectExpr("id AS doc_id", "'one <P> two three' AS text")
    sentinels = Sentinels("<|pre|>", "<|mid|>", "<|suf|>")
    seed1_df, seed2_df = (
        apply_fill_in_middle(docs, "word", 100, 100, seed, sentinels) for seed in (1, 2)
    )
    assert to_sorted_tuples(
        seed1_df.select("form", reconstruct_text(sentinels)).distinct().collect()
    ) == [("spm", "one <P> two three")]
    assert (
        seed1_df.first().text.startswith("<|suf|>")
        and seed1_df.collect() != seed2_df.collect()
    )
    assert "Exchange" not in seed1_df._jdf.queryExecution().executedPlan().toString()


def test_empty_table_and_invalid_arguments(spark):
    assert apply_fill_in_middle(create_corpus_df(spark, [])).collect() == []
    assert apply_fill_in_middle(create_corpus_df(spark, [(1, None)])).collect() == [
        (1, "plain", "", 0, None, None)
    ]
    with pytest.raises(ValueError, match="a unit from"):
        apply_fill_in_middle(create_corpus_df(spark, []), "token")
    for tokens in (
        ("<a>", "<a>", "<b>"),
        ("ab", "bc", "d"),
        ("||", "m", "s"),
        ("", "m", "s"),
    ):
        with pytest.raises(ValueError, match="overlap"):
            Sentinels(*tokens)
