"""Test the built-in corpus jobs on the sample tables, using reference SQL or held-out accuracy."""

import re
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import to_sorted_tuples, create_corpus_df, frame
from tests.llm.test_toxicity import QUOTED_TOXIC_TEXTS, DIRECT_TOXIC_TEXTS
from tickloom.llm import jobs
from tickloom.llm.pseudonyms import depseudonymize


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.exact_dedup, jobs.EXACT_DEDUP_SQL),
        (jobs.benchmark_contamination, jobs.BENCHMARK_CONTAMINATION_SQL),
        (jobs.jaccard_components, jobs.JACCARD_COMPONENTS_SQL),
        (jobs.infilling_examples, jobs.INFILLING_EXAMPLES_SQL),
        (jobs.phrase_collocations, jobs.PHRASE_COLLOCATIONS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, sample_data, job, sql):
    sf_dir = f"{sample_data}/sf0.01"
    conn = duckdb.connect()
    for table in ("documents", "benchmark"):
        conn.read_parquet(f"{sf_dir}/{table}.parquet").create_view(table)
    result = job(spark, sf_dir)
    expected = conn.sql(sql)
    assert result.columns == expected.columns
    assert to_sorted_tuples(result.collect()) == to_sorted_tuples(expected.fetchall())


@pytest.fixture(scope="module")
def smallest(sample_data):
    """Return the directory of the smallest scale factor and its texts keyed by document id."""
    sf_dir = f"{sample_data}/sf0.001"
    table = pq.read_table(f"{sf_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    return sf_dir, dict(zip(table["doc_id"], table["text"], strict=True))


def test_token_files_and_packing_preserve_all_token_ids(
    spark, smallest, word_tokenizer
):
    def checksum(token_ids):
        return zlib.crc32(np.array(token_ids, "<u4"))

    (sf_dir, texts), tokenizer = smallest, Tokenizer.from_file(word_tokenizer)
    expected_docs, expected_chunks, start = [], [], 0
    for doc_id, text in texts.items():
        token_ids = [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            jobs.EOS_TOKEN_ID,
        ]
        expected_docs.append((doc_id, start, len(token_ids), checksum(token_ids)))
        expected_chunks += [
            (doc_id, offset, checksum(token_ids[offset : offset + 4096]))
            for offset in range(0, len(token_ids), 4096)
        ]
        start += len(token_ids)
    assert to_sorted_tuples(
        jobs.token_files(spark, sf_dir).collect()
    ) == to_sorted_tuples(expected_docs)
    packed_df = jobs.sequence_packing(spark, sf_dir).select(
        "doc_id", "start", "ids_crc32"
    )
    assert to_sorted_tuples(packed_df.collect()) == to_sorted_tuples(expected_chunks)


def test_pseudonymized_texts_can_be_restored(spark, smallest):
    sf_dir, texts = smallest
    pseudonymized_df = jobs.pseudonymized_texts(spark, sf_dir).checkpoint()
    changed_ids = {
        row.doc_id
        for row in pseudonymized_df.collect()
        if row.text != texts[row.doc_id]
    }
    assert (
        changed_ids
        >= {doc_id for doc_id, text in texts.items() if "@" in text}
        != set()
    )
    assert dict(depseudonymize(pseudonymized_df, jobs.DEMO_SECRET).collect()) == texts


def test_line_dedup_removes_all_duplicate_lines(spark, smallest):
    sf_dir, texts = smallest
    rows = jobs.line_dedup(spark, sf_dir).collect()
    input_lines = {
        line for text in texts.values() for line in text.split("\n") if line.strip()
    }
    output_lines = [
        line for row in rows for line in row.text.split("\n") if line.strip()
    ]
    assert (
        len(output_lines)
        == len(set(output_lines))
        == len(input_lines) - sum(len(row.near_lines) for row in rows)
    )


def test_license_scan_flags_documents_that_mention_a_license(spark, smallest):
    sf_dir, texts = smallest
    flagged_ids = {
        row.doc_id for row in jobs.license_scan(spark, sf_dir).collect() if row.licenses
    }
    expected_ids = {
        doc_id
        for doc_id, text in texts.items()
        if re.search("(?i)license|rights reserved", text)
    }
    assert flagged_ids == expected_ids != set()


def test_source_mix_meets_targets(spark, sample_data):
    sources_df = (
        jobs.source_mix(spark, f"{sample_data}/sf0.01")
        .groupBy("source", "target")
        .agg(
            F.sum("size").alias("size"),
            F.expr(
                "abs(sum(taken) - target) <= max(size) / 2 AND every(taken <= 2 * size) AS met"
            ),
        )
    )
    target_ratio, all_targets_met = sources_df.selectExpr(
        "sum(target) / sum(size)", "every(met)"
    ).first()
    assert all_targets_met and target_ratio == pytest.approx(1.5)


def test_toxicity_accuracy_on_held_out_labels(spark, sample_data):
    sf_dir = f"{sample_data}/sf0.1"
    scores_df = jobs.toxicity_scores(spark, sf_dir).where("held_out")
    labelled_df = scores_df.join(
        jobs.read_corpus_table(spark, sf_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        labelled_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.85 and positive_rate_by_label[0] < 0.02


def test_fitted_model_distinguishes_quoted_from_direct_toxicity(spark, sample_data):
    sf_dir = f"{sample_data}/sf0.1"
    texts = DIRECT_TOXIC_TEXTS + QUOTED_TOXIC_TEXTS
    tables = (
        jobs.read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    scores = (
        jobs.fit_toxicity(*tables)
        .score(create_corpus_df(spark, list(enumerate(texts))))
        .collect()
    )
    assert {
        texts[row.doc_id] for row in scores if row.score >= jobs.TOXICITY_THRESHOLD
    } == set(DIRECT_TOXIC_TEXTS)


def test_conflicting_labels_resolve_to_toxic(spark):
    def fit(*labels):
        labels_df = frame(
            spark, [(1, label) for label in labels], "doc_id long, toxic int"
        )
        return jobs.fit_toxicity(
            create_corpus_df(spark, [(1, "some words")]), labels_df
        )

    assert fit(0, 1, 0) == fit(1) != fit(0)


def test_held_out_labels_do_not_leak_into_toxicity_model(spark, sample_data):
    docs = jobs.read_corpus_table(spark, f"{sample_data}/sf0.001")
    labels_df = jobs.read_corpus_table(spark, f"{sample_data}/sf0.001", "labels")
    flipped_df = labels_df.withColumn(
        "toxic", F.col("toxic").bitwiseXOR(jobs.held_out().cast("int"))
    )
    assert jobs.fit_toxicity(docs, labels_df) == jobs.fit_toxicity(
        docs.repartition(5), flipped_df
    )


def test_language_id_accuracy_on_held_out_documents(spark, sample_data):
    sf_dir = f"{sample_data}/sf0.01"
    predictions_df = jobs.language_id(spark, sf_dir).where("held_out")
    labelled_df = predictions_df.join(jobs.read_corpus_table(spark, sf_dir), "doc_id")
    assert labelled_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98
