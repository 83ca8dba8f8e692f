"""Test exact deduplication against a brute-force Python reference."""

import hashlib
from collections import Counter

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.llm.corpora import (
    to_sorted_tuples,
    create_corpus_df,
    make_edge_case_documents,
)
from tickloom.llm import exact_dedup
from tickloom.llm.exact_dedup import find_exact_duplicates

ROWS = [
    *((i - 100, "hot" if i % 3 == 0 else f"text {i % 70}") for i in range(600)),
    (None, "hot"),
    (2**63 - 1, "extreme"),
    (-(2**63), "extreme"),
    (700, "Hot"),
    (701, "hot "),
    *make_edge_case_documents(),
]


@pytest.mark.parametrize(
    ("keep", "choose", "fan_in"), [("smallest", min, 2), ("largest", max, 5)]
)
def test_groups_match_brute_force_with_multilevel_merge(spark, keep, choose, fan_in):
    result = find_exact_duplicates(
        create_corpus_df(spark, ROWS, 7), keep, fan_in, node_entries=50
    ).collect()
    expected = []
    for doc_id, text in ROWS:
        group_ids = [
            other_id
            for other_id, other_text in ROWS
            if (other_text or "") == (text or "")
        ]
        keep_id = choose(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        expected.append(
            (
                doc_id,
                keep_id,
                len(group_ids),
                hashlib.sha256((text or "").encode()).digest(),
            )
        )
    actual = [
        (row.doc_id, row.keep_id, row.group_size, bytes(row.digest)) for row in result
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    retained_rows = [row for row in result if row.kept]
    assert Counter(bytes(row.digest) for row in retained_rows) == Counter(
        {row[3] for row in expected}
    )
    assert all(row.doc_id == row.keep_id for row in retained_rows)


def test_hash_collision_raises_instead_of_dropping_text(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "sha256", lambda text: F.unhex(F.sha2(F.lower(text), 256))
    )
    with pytest.raises(PythonException, match="share a digest"):
        find_exact_duplicates(create_corpus_df(spark, [(1, "a"), (2, "A")]))


def test_empty_table(spark):
    assert find_exact_duplicates(create_corpus_df(spark, [])).collect() == []
