"""Tests that packing places every token exactly once in a near-minimal number of sequences."""

import os
import subprocess
import sys
import zlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    to_sorted_tuples,
    create_corpus_df,
    make_edge_case_documents,
    generate_text,
)
from tickloom.llm.linear_grouping import best_fit_decreasing, pack_histogram
from tickloom.llm.packing import pack_documents


def test_every_chunk_is_recoverable_from_packed_sequences(spark, word_tokenizer):
    rows = [
        (i, generate_text(i, 12 if i % 3 else i % 90)) for i in range(400)
    ] + make_edge_case_documents()
    packing = pack_documents(
        create_corpus_df(spark, rows), word_tokenizer, 1, capacity=128, groups=16
    )
    sequences = {row.sequence_id: row.ids for row in packing.sequences().collect()}

    tokenizer, expected, actual = Tokenizer.from_file(word_tokenizer), [], []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "").ids, 1]
        expected += [
            (doc_id, start // 128, start, ids[start : start + 128])
            for start in range(0, len(ids), 128)
        ]
    for row in packing.placements.collect():
        ids = sequences[row.sequence_id][row.offset : row.offset + row.length]
        assert zlib.crc32(np.array(ids, "<u4")) == row.ids_crc32
        actual.append((row.doc_id, row.piece, row.start, ids))
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)

    total_tokens = sum(len(chunk[3]) for chunk in expected)
    assert (
        sum(map(len, sequences.values())) == total_tokens
        and max(map(len, sequences.values())) == 128
    )
    assert sorted(sequences) == list(range(len(sequences)))
    assert len(sequences) <= 1.01 * total_tokens / 128


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**9), max_size=30),
    st.sampled_from([0.1, 0.25, 1 / 3, 1]),
    st.integers(1, 20),
)
def test_plan_places_every_item_within_capacity(
    histogram, large_item_fraction, num_groups
):
    placed_counts = Counter()
    for num_bins, free_space, contents in pack_histogram(
        histogram, 60, large_item_fraction, num_groups
    ):
        assert (
            0
            <= free_space
            == 60 - sum(length * num_items for length, num_items in contents)
            < 60
        )
        for length, num_items in contents:
            placed_counts[length] += num_bins * num_items
    assert placed_counts == histogram


def test_plan_outperforms_best_fit_decreasing_on_its_worst_case():
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert sum(bins.count for bins in best_fit_decreasing([], histogram, 100)) == 11_000
    assert sum(bins.count for bins in pack_histogram(histogram, 100, 0.2, 10)) == 9000


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=9))
def test_plan_is_within_one_bin_of_brute_force_optimum(lengths):
    def find_min_bins(unplaced, free_spaces):
        if not unplaced:
            return len(free_spaces)
        first, *rest = unplaced
        candidate_bins = [
            i for i, free_space in enumerate(free_spaces) if free_space >= first
        ]
        next_states = [
            [*free_spaces[:i], free_spaces[i] - first, *free_spaces[i + 1 :]]
            for i in candidate_bins
        ]
        return min(
            find_min_bins(rest, state)
            for state in [*next_states, [*free_spaces, 30 - first]]
        )

    num_bins = sum(
        bins.count for bins in pack_histogram(Counter(lengths), 30, 1 / 3, 256)
    )
    assert num_bins - find_min_bins(sorted(lengths, reverse=True), []) in (0, 1)


def test_packs_many_distinct_lengths_after_fork():
    script = """
import os
from tickloom.llm.linear_grouping import pack_histogram
if not os.fork():
    os._exit(0)
histogram = dict.fromkeys(range(1400, 2697), 9)
print(sum(bins.count for bins in pack_histogram(histogram, 4096, 1 / 3, 256)))
"""
    env = {
        name: value for name, value in os.environ.items() if "NUM_THREADS" not in name
    }
    env["PYTHONPATH"] = os.pathsep.join(sys.path)
    num_bins = int(
        subprocess.check_output([sys.executable, "-c", script], env=env, timeout=120)
    )
    assert num_bins <= 1.01 * 9 * 1297 / 2


def test_handles_empty_input(spark, word_tokenizer):
    assert (
        pack_documents(create_corpus_df(spark, []), word_tokenizer, 1)
        .sequences()
        .collect()
        == []
    )
