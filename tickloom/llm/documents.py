"""Document keys, and helpers for filtering the source table by those keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.joins import JoinSide


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key() -> Column:
    """Build the ``doc`` join key from the id and text hash. Safe for null or duplicate ids."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(text_or_empty()).alias("text_hash")).alias("doc")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``doc`` key and a non-null ``text``."""
    return docs.select(document_key(), text_or_empty().alias("text"))


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the ``doc`` key and the full row, nested in ``original`` to avoid name collisions."""
    return docs.select(document_key(), F.struct("*").alias("original"))


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected`` on the ``doc`` key, preserving all original columns."""
    rejected_keys = JoinSide.of(rejected.select("doc").distinct())
    return rejected_keys.sparse_join(
        select_keyed_rows(docs), ["doc"], "left_anti"
    ).select("original.*")
