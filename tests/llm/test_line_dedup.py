"""Tests for line deduplication against a brute-force pairwise comparison."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    to_sorted_tuples,
    create_corpus_df,
    edit_distance,
    frame,
    make_edge_case_documents,
    generate_text,
)
from tickloom.llm.edit_distance import within_edit_distance
from tickloom.llm.line_dedup import (
    dedup_lines,
    drop_duplicate_lines,
    find_duplicate_lines,
    get_pre_dedup_texts,
)
from tickloom.llm.segment_join import SegmentJoin


def add_typos(rng, line, num_edits, alphabet):
    """Return ``line`` deliberately corrupted with up to ``num_edits`` random character edits."""
    for _ in range(num_edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos] + rng.choice(["", *alphabet]) + line[pos + rng.randint(0, 1) :]
        )
    return line


def deduplicate_lines_reference(rows, max_edits, min_length):
    def is_near_duplicate(left, right):
        comparable = min(len(left), len(right)) >= min_length
        comparable &= abs(len(left) - len(right)) <= max_edits
        return comparable and edit_distance(left, right) <= max_edits

    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        lines = [] if text is None else text.split("\n")
        kept_lines = []
        exact_indices = []
        near_indices = []
        for index, line in enumerate(lines):
            if line.strip() and line in seen:
                exact_indices.append(index)
            elif line.strip() and any(
                is_near_duplicate(line, seen_line) for seen_line in seen
            ):
                near_indices.append(index)
            else:
                kept_lines.append(line)
            seen.add(line)
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(kept_lines),
            len(lines),
            exact_indices,
            near_indices,
        )
    return [results[row] for row in rows]


@pytest.mark.parametrize(
    ("max_edits", "block_lines", "huge"), [(2, 2048, False), (3, 6, True)]
)
def test_matches_brute_force(spark, request, max_edits, block_lines, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    rng = random.Random(max_edits)
    base_lines = [
        "",
        " ",
        "ok",
        *(generate_text(n, 2 + n % 4, "abé🙂") for n in range(12)),
    ]
    lines = [add_typos(rng, rng.choice(base_lines), n % 6, "abé") for n in range(400)]
    rows = [
        (n, "\n".join(lines[4 * n : 4 * n + 4])) for n in range(100)
    ] + make_edge_case_documents()
    match_options = {"max_edits": max_edits, "min_length": 10}
    result = dedup_lines(
        create_corpus_df(spark, rows), block_lines=block_lines, **match_options
    ).collect()
    assert to_sorted_tuples(result) == to_sorted_tuples(
        deduplicate_lines_reference(rows, **match_options)
    )
    assert sum(len(row.near_lines) for row in result) > 50


def test_repartitioning_oversized_blocks_preserves_all_matches(spark):
    rng = random.Random(11)
    templates = [
        "order %s has left the warehouse today",
        "-" * 24 + "%s--------",
        "%s" * 2,
    ]

    def generate_line(n):
        field = "".join(rng.choices("0123456789-", k=rng.choice([3, 7, 8])))
        return add_typos(rng, templates[n % 3].replace("%s", field), n % 50 == 0, "x🙂")

    docs_df = create_corpus_df(spark, [(n, generate_line(n)) for n in range(1500)])
    first_occurrences_df = (
        docs_df.groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"))
        .where("length(text) >= 16")
    )
    join_condition = F.expr(
        "early.doc_id < late.doc_id AND levenshtein(early.text, late.text, 2) >= 0"
    )
    expected = (
        first_occurrences_df.alias("late")
        .join(first_occurrences_df.alias("early"), join_condition, "left_semi")
        .collect()
    )
    actual = (
        find_duplicate_lines(docs_df, block_lines=24)
        .where("NOT exact")
        .select("doc.doc_id")
        .collect()
    )
    assert (
        to_sorted_tuples(actual) == to_sorted_tuples((row.doc_id,) for row in expected)
        and len(actual) > 100
    )


def test_candidate_pairs_scale_linearly_with_templated_lines(spark, monkeypatch):
    rng = random.Random(12)
    original_matches = SegmentJoin.matches
    pair_counts = []

    def count_pairs(join, late, early):
        pair_counts[-1] += (
            late.select("key", "tile").join(early, ["key", "tile"]).count()
        )
        return original_matches(join, late, early)

    monkeypatch.setattr(SegmentJoin, "matches", count_pairs)
    for num_lines in (2000, 8000):
        template = "Your parcel with the tracking code {:016x} is on its way"
        rows = [(n, template.format(rng.getrandbits(64))) for n in range(num_lines)]
        pair_counts.append(0)
        assert find_duplicate_lines(create_corpus_df(spark, rows)).isEmpty()
    assert 3 * pair_counts[0] < pair_counts[1] < 5 * pair_counts[0]


def test_pre_dedup_texts_include_only_documents_with_removed_lines(spark):
    original_rows = [
        (1, "a\nb"),
        (2, "same"),
        (3, "other"),
        (4, "a\nc"),
        (4, "a\nd"),
        (None, "a\ne"),
    ]
    cleaned_rows = [
        (1, "b"),
        (1, "b"),
        (2, "same"),
        (3, "new"),
        (4, "c"),
        (None, "e"),
        (5, None),
    ]
    pre_dedup_df = get_pre_dedup_texts(
        create_corpus_df(spark, cleaned_rows), create_corpus_df(spark, original_rows)
    )
    assert pre_dedup_df.select("doc.doc_id", "text").collect() == [original_rows[0]]
    assert get_pre_dedup_texts(
        create_corpus_df(spark, cleaned_rows),
        create_corpus_df(spark, original_rows),
        0.3,
    ).isEmpty()


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5])
def test_bit_parallel_edit_distance_matches_builtin_levenshtein(spark, max_edits):
    rng, pairs = random.Random(max_edits), []
    for n in range(3000):
        line = "".join(rng.choices("ab🙂", k=rng.choice([0, 1, 3, 8, 90])))
        pairs.append((line, add_typos(rng, line, n % 10, "ab")))
    pairs_df = frame(spark, pairs, "a string, b string")
    is_within_distance = within_edit_distance(F.col("a"), F.col("b"), max_edits)
    assert (
        pairs_df.where(
            ~is_within_distance.eqNullSafe(F.levenshtein("a", "b") <= max_edits)
        ).collect()
        == []
    )


def test_drops_documents_only_when_all_lines_are_duplicates(spark):
    rows = [
        (1, "first\nsecond"),
        (2, "second\n\nfirst"),
        (3, "first\nthird"),
        (4, None),
        (5, " "),
    ]
    docs_df = create_corpus_df(spark, rows)
    deduped_df = drop_duplicate_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_sorted_tuples(deduped_df.select("doc_id", "text").collect()) == [
        rows[0],
        (3, "third"),
        *rows[3:],
    ]


def test_handles_empty_input(spark):
    assert dedup_lines(create_corpus_df(spark, [])).collect() == []
