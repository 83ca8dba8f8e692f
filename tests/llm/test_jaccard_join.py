"""Test that the Jaccard join finds the same connected components as an all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    LOWER_ASCII,
    to_sorted_tuples,
    create_corpus_df,
    make_edge_case_documents,
    generate_text,
)
from tickloom.llm.jaccard_join import find_similar_components
from tickloom.llm.set_skipping import OverlapCache, BitmapFilter, PrefixIndex, link_sets


def find_components_reference(sets, threshold, sides=None):
    labels = list(range(len(sets)))
    for i, j in combinations(range(len(sets)), 2):
        overlap = 0 if sides and sides[i] == sides[j] else len(sets[i] & sets[j])
        if overlap and overlap >= threshold * (len(sets[i]) + len(sets[j]) - overlap):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def get_shingles(text, width):
    words = (text or "").translate(LOWER_ASCII).encode().split()
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
    } - {()}


def generate_near_duplicates():
    """Generate clusters in which each text is a small edit of an earlier one, near the threshold."""
    rng = random.Random(5)
    texts = ["a", "A", "a b", "a  B\n", "a b c", "x " * 9, "x " * 30]
    for cluster_id, (cluster_size, num_words) in enumerate(
        [(120, 70), (40, 40), (20, 200), (2, 90), (2, 25)]
    ):
        members = [generate_text(cluster_id, num_words).split()]
        while len(members) < cluster_size:
            words = list(rng.choice(members))
            for _ in range(rng.randint(0, 3)):
                pos = rng.randrange(len(words))
                words[pos : pos + rng.randint(0, 1)] = rng.sample(
                    "pqr", rng.randint(0, 1)
                )
            members.append(words)
        texts += map(" ".join, members)
    return list(zip(rng.sample(range(1000), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    ("width", "threshold", "block_load", "huge"),
    [(3, "0.9", 12_000, False), (5, "0.8", 10**6, True)],
)
def test_components_match_all_pairs(spark, request, width, threshold, block_load, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    rows = [*generate_near_duplicates(), (None, "a b"), *make_edge_case_documents()]
    sets = [get_shingles(text, width) for _, text in rows]
    labels = find_components_reference(sets, Fraction(threshold))
    expected = []
    for (doc_id, _), shingles, label in zip(rows, sets, labels, strict=True):
        member_ids = [
            row[0]
            for row, other_label in zip(rows, labels, strict=True)
            if other_label == label
        ]
        expected.append(
            (
                doc_id,
                len(shingles),
                min(set(member_ids) - {None}, default=None),
                len(member_ids),
            )
        )
    result = find_similar_components(
        create_corpus_df(spark, rows), width, float(threshold), block_load
    )
    actual = result.select(
        "doc_id", "n_shingles", "component_id", "component_size"
    ).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.frozensets(st.integers(0, 11), min_size=1), min_size=1, max_size=25),
    st.sampled_from(["1/2", "2/3", "4/5", "9/10", "1"]).map(Fraction),
)
def test_candidate_pruning_has_no_false_negatives(sets, threshold):
    sets.sort(key=len)
    actual = link_sets(
        [np.array(sorted(tokens)) for tokens in sets], np.arange(len(sets)), threshold
    )
    assert actual.tolist() == find_components_reference(sets, threshold)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.frozensets(st.integers(0, 200), max_size=4), min_size=2, max_size=25)
)
def test_bitmap_upper_bounds_and_bipartite_join_on_similar_sets(changes):
    sets = sorted((set(range(60)) ^ change for change in changes), key=len)
    threshold = Fraction(19, 20)
    arrays = [np.array(sorted(tokens)) for tokens in sets]
    set_ids = np.arange(len(sets))
    upper_bounds = BitmapFilter(PrefixIndex(arrays, Fraction(1))).most_shared(
        0, set_ids[1:]
    )
    assert (upper_bounds >= [len(sets[0] & other) for other in sets[1:]]).all()
    assert link_sets(arrays, set_ids, threshold).tolist() == find_components_reference(
        sets, threshold
    )
    bipartite_labels = link_sets(arrays, set_ids, threshold, set_ids % 2 == 1)
    assert bipartite_labels.tolist() == find_components_reference(
        sets, threshold, list(set_ids % 2)
    )


def test_overlap_cache_derives_matches_from_similar_set_below_threshold():
    sets = [np.arange(start, start + 40) for start in (7, 4, 3, 0)]
    index = PrefixIndex(sets, Fraction(9, 10))
    candidates = np.arange(3)
    cache = OverlapCache(index, base=3)
    assert index.reaching(3, candidates, cache.overlaps(candidates)).tolist() == []
    assert 2 in cache.similar(candidates) and cache.derived_links(
        2, candidates[:2]
    ).tolist() == [1]


def test_finds_rare_matches_among_many_pairs_below_threshold(spark):
    """200-word templated documents with 39 binary fields match if at most three fields differ."""
    template = [f"word{pos}" for pos in range(200)]
    rng = np.random.default_rng(1)
    bitmasks = rng.integers(1 << 39, size=8000)
    bitmasks[:60] = bitmasks[60:120] ^ np.resize([0b111, 0b1111, 0b101 << 30], 60)

    def render_text(bitmask):
        fields = {4 + 5 * bit: str(bitmask >> bit & 1) for bit in range(39)}
        return " ".join(
            f"{word}={fields.get(pos)}" for pos, word in enumerate(template)
        )

    expected = np.arange(len(bitmasks))
    for bitmask in bitmasks:
        matched_labels = expected[np.bitwise_count(bitmasks ^ bitmask) <= 3]
        expected[np.isin(expected, matched_labels)] = matched_labels.min()
    result = find_similar_components(
        create_corpus_df(spark, list(enumerate(map(render_text, bitmasks.tolist())))),
        3,
        0.9,
    )
    assert [
        row.component_id for row in result.orderBy("doc_id").collect()
    ] == expected.tolist()
    assert 40 <= len(bitmasks) - len(set(expected)) < 50


def test_positional_filter_prunes_candidates():
    common = list(range(100, 117))
    sets = [[1, 2, 50, *common], [50, 60, 61, *common], [50, *common, *range(200, 206)]]
    index = PrefixIndex([np.array(tokens) for tokens in sets], Fraction(4, 5))
    assert index.candidates(2).tolist() == [1]


def test_empty_table(spark):
    assert find_similar_components(create_corpus_df(spark, [])).collect() == []
