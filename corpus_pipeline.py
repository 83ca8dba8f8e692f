"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` is the directory containing the ``documents``, ``labels`` and ``benchmark`` tables. All
stages except the last preserve the input columns, regardless of their names. Null or empty texts
pass every filter and are packed as a single EOS token, rows with a null id are filtered on their
text like any other row, duplicate rows are retained until near-duplicate removal, and empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.decontamination import drop_contaminated
from tickloom.llm.jaccard_join import drop_near_duplicates
from tickloom.llm.jobs import (
    TOXICITY_THRESHOLD,
    fit_toxicity,
    get_packing_placements,
    read_corpus_table,
)
from tickloom.llm.line_dedup import drop_duplicate_lines, get_pre_dedup_texts
from tickloom.runtime import new_output_path
from tickloom.sources.files import matching_paths, write_and_read

SIMILARITY_THRESHOLD = 0.8


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents and drop documents classified as toxic."""
    model = fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    return model.drop_toxic(docs, TOXICITY_THRESHOLD)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop lines within edit distance 2 of an earlier line, and documents with no lines left.

    Recomputes ``n_chars`` if the column is present.
    """
    deduped_df = drop_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster linked by 5-word-shingle Jaccard similarity >= 0.8.

    Line deduplication reduces a near duplicate to its edited lines, which no longer resemble the
    original. Documents that lost too much content to be representative are therefore also matched
    on their full text from ``documents``.
    """
    pre_dedup_df = None
    if matching_paths(spark, sf_dir, "documents.parquet"):
        pre_dedup_df = get_pre_dedup_texts(
            docs, read_corpus_table(spark, sf_dir), SIMILARITY_THRESHOLD
        )
    return drop_near_duplicates(
        docs, shingle_words=5, threshold=SIMILARITY_THRESHOLD, earlier=pre_dedup_df
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark items."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a training sequence."""
    return get_packing_placements(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in shared storage."""
    output_dir = new_output_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
