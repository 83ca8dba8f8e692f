"""Tests for source mixing against exactly computed targets and a pure-Python sampling reference."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import cycle, groupby

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    to_sorted_tuples,
    frame,
    make_edge_case_documents,
    generate_text,
)
from tickloom.llm.mixing import (
    mix_sources,
    named_weights,
    prose_quality,
    cyclic_weights,
)
from tickloom.llm.prefix_sums import with_exclusive_prefix_sum

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def documents(spark, rows, parts=3):
    extra_columns = dict.fromkeys(
        [*CONFLICTING_COLUMNS, "size", "lot", "origin", "target", "col"], F.lit("extra")
    )
    return frame(spark, rows, DOCUMENT_SCHEMA, parts).withColumns(extra_columns)


def make_skewed_rows():
    rng = random.Random(1)
    sources = rng.choices(
        ["hot", "a", "B", "é", "🙂", "ａ", "", None], [9, 8, *[1] * 6], k=900
    )
    rows = [
        (n, generate_text(n, rng.randrange(400)), source)
        for n, source in enumerate(sources)
    ]
    return [
        *rows,
        (1000, None, "hollow"),
        *((*row, "odd") for row in make_edge_case_documents()),
    ]


def compute_targets_reference(sizes, weights, budget, max_epochs):
    targets, uncapped_sources = {}, set(sizes)
    while uncapped_sources:
        budget_per_weight = Fraction(
            budget - sum(targets.values()), sum(map(weights.get, uncapped_sources))
        )
        capped_sources = {
            s
            for s in uncapped_sources
            if budget_per_weight * weights[s] > max_epochs * sizes[s]
        }
        if not capped_sources:
            return targets | {
                source: budget_per_weight * weights[source]
                for source in uncapped_sources
            }
        targets |= {source: max_epochs * sizes[source] for source in capped_sources}
        uncapped_sources -= capped_sources
    return targets


def test_mix_matches_reference_sorted_by_sampling_key(spark, either_join):
    rows, sizes = make_skewed_rows(), Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    weights = dict(zip([*sorted(set(sizes) - {None}), None], cycle((3, 1, 2))))
    targets = compute_targets_reference(
        sizes, weights, Fraction(3, 2) * sizes.total(), 2
    )
    mix = mix_sources(documents(spark, rows), cyclic_weights((3, 1, 2)), 1.5, 2)

    expected, sorted_rows = [], mix.measured.orderBy("origin", "lot").collect()
    for (source,), source_rows in groupby(sorted_rows, key=lambda row: row.origin):
        epochs, remaining = divmod(targets[source], sizes[source] or 1)
        for row, duplicates in groupby(source_rows):
            copies = epochs + (remaining > row.size / 2)
            duplicates = len(list(duplicates))
            expected += [
                (row.doc_id, source, row.size, sizes[source], epochs, copies)
            ] * duplicates
            remaining -= duplicates * row.size
    allotments_df = mix.allotments()
    assert to_sorted_tuples(allotments_df.drop("target").collect()) == to_sorted_tuples(
        expected
    )
    assert {row[4] for row in expected} == {0, 1, 2} and len(expected) == len(rows)
    totals_df = allotments_df.groupBy("source", "target").agg(
        F.expr("sum(size * copies)"), F.max("size")
    )
    for source, target, sampled_size, max_doc_size in totals_df.collect():
        assert (
            target == pytest.approx(targets[source])
            and abs(sampled_size - target) <= max_doc_size / 2
        )


def test_mix_repeats_rows_per_epoch_regardless_of_row_order_and_partitioning(spark):
    rows = make_skewed_rows()
    weights = named_weights({"hot": 1, None: 1, "a": 0, "absent": 5})
    mix = mix_sources(documents(spark, rows), weights, total_share=0.3)
    mixed_df = mix.documents()
    expected = [
        (row.doc_id, n) for row in mix.allotments().collect() for n in range(row.copies)
    ]
    assert mixed_df.columns == [*mix.docs.columns, "epoch"]
    assert to_sorted_tuples(
        mixed_df.select("doc_id", "epoch").collect()
    ) == to_sorted_tuples(expected)
    assert dict(mixed_df.groupBy("source").max("epoch").collect()) == {
        "hot": 0,
        None: 3,
    }

    repartitioned_mix = mix_sources(
        documents(spark, rows[::-1], parts=11), weights, total_share=0.3
    )
    assert to_sorted_tuples(
        repartitioned_mix.documents().select("doc_id", "epoch").collect()
    ) == to_sorted_tuples(expected)


def test_exclusion_probability_decays_exponentially_with_quality(spark):
    docs_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "'' AS text", "'s' AS source"
    )
    quality = F.expr("array(1, 3, 0, NULL)[int(doc_id % 4)]")
    mix = mix_sources(
        docs_df, named_weights({"s": 1}), 0.2, size=F.lit(1), quality=quality
    )
    sample_rates = dict(mix.allotments().groupBy(quality).avg("copies").collect())
    assert sample_rates[0] == sample_rates[None] == 0 and sample_rates[
        1
    ] + sample_rates[3] == pytest.approx(0.8)
    assert math.log(1 - sample_rates[3]) / math.log(
        1 - sample_rates[1]
    ) == pytest.approx(3, rel=0.08)


def test_symbols_lower_default_quality_score(spark):
    rows = [
        ("It's plain, well-made prose: é漢.",),
        (None,),
        ("page 1 of 20",),
        ("{#}=[$1]",),
    ]
    quality_by_text = dict(
        frame(spark, rows, "text string").select("text", prose_quality()).collect()
    )
    prose_score, null_score, digits_score, symbols_score = (
        quality_by_text[text] for (text,) in rows
    )
    assert 1 == prose_score == null_score > digits_score > symbols_score > 0


def test_prefix_sum_spans_partitions_of_a_skewed_group(spark):
    df = spark.range(3000).selectExpr("id", "int(id >= 2900) AS part")
    result = with_exclusive_prefix_sum(
        df, "part", ["id"], F.col("id"), "before"
    ).collect()
    assert all(row.before == sum(range(2900 * row.part, row.id)) for row in result)


def test_handles_empty_input_and_out_of_range_budgets(spark):
    weights = cyclic_weights((1, 2))
    assert mix_sources(documents(spark, []), weights).allotments().collect() == []
    docs_df = documents(spark, [(1, "a b", "x"), (2, "c", "y")])
    assert [
        row.copies for row in mix_sources(docs_df, weights, 9, 2).allotments().collect()
    ] == [2, 2]
    with pytest.raises(ValueError, match="total_share"):
        mix_sources(docs_df, weights, -1)
