"""Test salted joins, connected components and the array helpers."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import to_sorted_tuples, frame
from tickloom.llm import joins
from tickloom.llm.arrays import TokenizedTexts, chunk_text_batches
from tickloom.llm.components import connected_components
from tickloom.llm.fitting import fit_logistic, sigmoid
from tickloom.llm.joins import JoinSide
from tickloom.operators.salting import skewed_join


def test_salted_join_spreads_hot_key_without_losing_rows(spark, as_if_huge, configure):
    configure("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(0, 60_000, numPartitions=12).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS key"
    )
    lookup = JoinSide.of(spark.range(60_000).selectExpr("id AS key", "-id AS value"))
    joined_df = lookup.join(skewed_df, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    partition_counts = (
        joined_df.groupBy("task").agg(F.count_if(F.expr("value = -key"))).collect()
    )
    assert sum(count for _, count in partition_counts) == 60_000
    assert max(count for _, count in partition_counts) < 20_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_matches_regular_join_and_shuffles_few_rows(
    spark, as_if_huge, monkeypatch, how
):
    shuffled_counts = []

    def spy_skewed_join(df, *args):
        shuffled_counts.append(df.count())
        return skewed_join(df, *args)

    monkeypatch.setattr(joins, "skewed_join", spy_skewed_join)
    left_df = spark.range(4000).selectExpr("id", "nullif(id % 2000, 7) AS key")
    lookup_rows = [(key, -key) for key in range(0, 2000, 20)] + [(20, 1), (None, 2)]
    lookup_df = frame(spark, lookup_rows, "key int, value long")
    actual_df = JoinSide.of(lookup_df).sparse_join(left_df, ["key"], how)
    expected_df = left_df.join(lookup_df, "key", how)
    assert actual_df.dtypes == expected_df.dtypes and to_sorted_tuples(
        actual_df.collect()
    ) == to_sorted_tuples(expected_df.collect())
    assert 200 <= shuffled_counts[0] < 400


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [*pairwise(chain), *((200, leaf) for leaf in range(100, 150)), (7, 7)]
    roots = connected_components(frame(spark, edges, "node long, other long")).collect()
    expected = [(n, 0) for n in range(1, 40)] + [
        (n, 100) for n in (*range(101, 150), 200)
    ]
    assert sorted(map(tuple, roots)) == expected


@given(st.lists(st.text("ab é \t\n\v\f\r", max_size=12), min_size=1, max_size=8))
def test_chunking_and_tokenization_preserve_all_words(texts):
    actual = []
    for chunk in chunk_text_batches([pa.record_batch({"text": texts})], chunk_bytes=10):
        tokenized = TokenizedTexts.of(chunk["text"])
        decoded_words = tokenized.vocabulary.take(tokenized.codes).to_pylist()
        actual += [
            decoded_words[start:end] for start, end in pairwise(tokenized.offsets)
        ]
    assert actual == [
        [word.decode() for word in text.encode().split()] for text in texts
    ]


def test_logistic_fit_recovers_weights_and_falls_back_to_prior():
    rng = np.random.default_rng(0)
    prior = np.array([5.0, 5.0])
    features = rng.normal(size=(20_000, 2))
    labels = rng.random(20_000) < sigmoid(features @ [1.0, -2.0])
    assert np.allclose(fit_logistic(features, labels, prior, 1), [1, -2], atol=0.1)
    assert fit_logistic(features[:0], labels[:0], prior, 1).tolist() == [5, 5]
