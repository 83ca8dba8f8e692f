"""Test that each pipeline stage drops its target rows and that edge-case rows pass through."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    to_sorted_tuples,
    create_corpus_df,
    frame,
    make_edge_case_documents,
    generate_text,
)

BENCHMARK_TEXT = generate_text("benchmark item", 30)
FOOTER = "this footer stands under many pages"


@pytest.fixture
def folder(spark, tmp_path):
    labels = [(1, 0), (1, 0), (2, None), (None, 1), (9001, 0)]
    frame(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark_df = frame(spark, [(1, BENCHMARK_TEXT)], "item_id long, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_expected_documents(spark, folder):
    rows = [
        (1, f"{generate_text(1, 100)}\n{FOOTER}"),
        (2, f"{generate_text(2, 100)}\n{FOOTER}!"),
        (3, f"{generate_text(3, 20)} you idiot, you m0ron"),  # Synthetic toxic text.
        (4, generate_text(1, 100)),
        (5, f"{generate_text(2, 100)} with some more words"),
        (6, f"{generate_text(6, 100)} {BENCHMARK_TEXT}"),
        (7, f"{generate_text(7, 1000)} {BENCHMARK_TEXT}"),
        *make_edge_case_documents(),
    ]
    docs, dropped_by_stage = (
        create_corpus_df(spark, rows).withColumn(
            "n_chars", F.length("text").cast("long")
        ),
        [],
    )
    ids, expected_dtypes = [doc_id for doc_id, _ in rows], docs.dtypes
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        remaining_ids = [row.doc_id for row in docs.collect()]
        dropped_by_stage.append(
            {
                doc_id
                for doc_id in ids
                if remaining_ids.count(doc_id) < ids.count(doc_id)
            }
        )
        ids = remaining_ids
        assert docs.dtypes == expected_dtypes
    assert dropped_by_stage == [{3}, {4}, {5, 9005}, {6}] and ids.count(9005) == 1
    second_doc = docs.where("doc_id = 2").first()
    assert (second_doc.text, second_doc.n_chars) == (
        generate_text(2, 100),
        len(generate_text(2, 100)),
    )
    packed_df = pack(spark, docs, folder).where("piece = 0").select("doc_id")
    assert to_sorted_tuples(packed_df.collect()) == to_sorted_tuples(
        (doc_id,) for doc_id in ids
    )


def test_near_duplicate_with_edited_lines_is_dropped_entirely(spark, folder):
    def make_article(topic, *edited_lines):
        lines = [
            generate_text((topic, n), 40) + " with words added" * (n in edited_lines)
            for n in range(8)
        ]
        return "\n".join([*lines, FOOTER])

    rows = [
        (1, make_article("a")),
        (2, make_article("a", 1, 5)),
        (3, make_article("a", 2)),
    ]
    rows += [
        (4, make_article("b", 0)),
        (5, make_article("b", 3, 4)),
        (6, make_article("c")),
    ]
    rows += [
        (
            7,
            f"{generate_text(('a', 0), 40)}\n{generate_text('comment on a quoted line', 60)}",
        )
    ]
    pq.write_table(
        create_corpus_df(spark, rows).toArrow(), f"{folder}/documents.parquet"
    )
    packed_rows = corpus_pipeline.run(spark, folder).collect()
    assert sorted(row.doc_id for row in packed_rows) == [1, 4, 6, 7]


def test_empty_table(spark, folder):
    create_corpus_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
