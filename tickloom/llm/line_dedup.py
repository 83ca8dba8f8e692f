"""Exact and near-duplicate line removal by edit distance, using only DataFrame operations.

The corpus is scanned three times. The first pass stores each line's hashes: a whole-line hash for
exact duplicates, and the ``segment_join`` keys. Only first occurrences probe with their keys, and
this step shuffles only hashes. The second pass fetches the few lines that share a key for
verification, and the third removes the duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.documents import select_keyed_rows, select_keyed_texts
from tickloom.llm.edit_distance import MAX_SUPPORTED_EDITS
from tickloom.llm.expressions import indices, let
from tickloom.llm.joins import JoinSide
from tickloom.llm.segment_join import SegmentJoin, explode_keys
from tickloom.runtime import checkpoint, new_output_path
from tickloom.sources.files import write_and_read

WHITESPACE_CHARS = " \t\r\n"


def find_duplicate_lines(
    docs: DataFrame, max_edits: int = 2, min_length: int = 16, block_lines: int = 256
) -> DataFrame:
    """Return ``doc``, ``line_no`` and ``exact`` for lines that duplicate an earlier corpus line.

    Lines are split on line feeds, numbered from 0, and ordered by ``doc_id`` and then line number.
    Null IDs sort first, and documents sharing an ID are ordered by text hash. Two lines are
    duplicates if they are equal, or if both have at least ``min_length`` characters and differ by
    at most ``max_edits`` insertions, deletions or substitutions; shorter lines would match by
    chance. Blank lines are ignored. Duplicate rows count as one document and do not match each
    other.

    Lines that share a key are compared in blocks of about ``block_lines``, which does not affect
    the result.
    """
    if not 0 <= max_edits <= MAX_SUPPORTED_EDITS or min_length <= max_edits:
        raise ValueError(
            f"max_edits must be 0 to {MAX_SUPPORTED_EDITS}, and below min_length"
        )
    corpus = select_keyed_texts(docs)
    segment_join = SegmentJoin(max_edits, block_lines)
    lines = corpus.select(
        "doc", F.posexplode(_split_lines("text")).alias("line_no", "line")
    )
    hashed = lines.where(_is_non_blank(F.col("line"))).select(
        F.struct("doc", "line_no").alias("place"),
        F.struct(F.xxhash64("line"), F.xxhash64(F.lit(1), "line")).alias("line_id"),
        segment_join.keys(F.col("line"), min_length).alias("keys"),
    )
    hashed = write_and_read(hashed, new_output_path(docs.sparkSession, "line-hashes"))

    first_seen = hashed.groupBy("line_id").agg(
        F.min("place").alias("first"), F.count("*").alias("n")
    )
    annotated = JoinSide.of(first_seen.where("n > 1").drop("n")).sparse_join(
        hashed, ["line_id"], "left"
    )
    is_exact_duplicate = F.expr("first IS NOT NULL AND place != first")

    probes = explode_keys(annotated.where(~is_exact_duplicate).select("place", "keys"))
    shared_keys = JoinSide.of(segment_join.shared_keys(probes).select("key"))
    candidates = checkpoint(
        shared_keys.sparse_join(probes, ["key"], "left_semi").distinct()
    )
    near_duplicates = segment_join.near_an_earlier_line(
        candidates, _fetch_lines(corpus, candidates)
    )

    exact_duplicates = annotated.where(is_exact_duplicate).select(
        "place.*", F.lit(True).alias("exact")
    )
    return exact_duplicates.union(near_duplicates.select("place.*", F.lit(False)))


def dedup_lines(docs: DataFrame, **match_options) -> DataFrame:
    """Remove the lines reported by ``find_duplicate_lines`` from every text.

    Returns one row per input row: ``doc_id``, the deduplicated ``text``, the original line count
    ``n_lines``, and the removed line numbers in ``exact_lines`` and ``near_lines``. Null text stays
    null and has zero lines.
    """
    deduped = _remove_duplicate_lines(docs.select("doc_id", "text"), match_options)
    empty_array = F.array().cast("array<int>")
    return deduped.select(
        "doc.doc_id",
        "text",
        F.coalesce(F.array_size(_split_lines("original.text")), F.lit(0)).alias(
            "n_lines"
        ),
        F.coalesce("exact_lines", empty_array).alias("exact_lines"),
        F.coalesce("near_lines", empty_array).alias("near_lines"),
    )


def drop_duplicate_lines(docs: DataFrame, **match_options) -> DataFrame:
    """Deduplicate lines in ``docs``, preserving all columns and dropping documents left blank.

    Documents whose text was already null or blank are kept unchanged.
    """
    deduped = _remove_duplicate_lines(docs, match_options).where(
        F.isnull("exact_lines") | _is_non_blank(F.col("text"))
    )
    rows = deduped.select(
        F.col("original").withField("text", F.col("text")).alias("original")
    )
    return rows.select("original.*")


def get_pre_dedup_texts(
    deduped: DataFrame, originals: DataFrame, retention_threshold: float = 1.0
) -> DataFrame:
    """Return ``doc`` and the original ``text`` of documents below the retention threshold.

    Retention is the deduplicated text length as a fraction of the original. An original is matched
    by ID and must contain every line of the deduplicated document. Null IDs, and IDs shared by
    different texts, are excluded. Matching compares line hashes, so it shuffles no text.
    """

    def fingerprint_docs(docs: DataFrame) -> DataFrame:
        line_hashes = F.transform(
            _split_lines("text"), lambda line: F.hash(line)
        ).alias("lines")
        fingerprint = F.struct(
            "doc", F.length("text").alias("length"), line_hashes
        ).alias("own")
        by_id = select_keyed_texts(docs).select(fingerprint).groupBy("own.doc.doc_id")
        aggregated = by_id.agg(
            F.min("own").alias("own"), F.max("own.doc").alias("last")
        )
        return aggregated.where("own.doc = last").select("doc_id", "own.*")

    joined = (
        fingerprint_docs(deduped)
        .alias("now")
        .join(fingerprint_docs(originals).alias("before"), "doc_id")
    )
    shortened = joined.where(
        F.col("now.length") < retention_threshold * F.col("before.length")
    )
    shortened = shortened.where("size(array_except(now.lines, before.lines)) = 0")
    key_mapping = JoinSide.of(shortened.selectExpr("before.doc", "now.doc AS cleaned"))
    texts = key_mapping.sparse_join(select_keyed_texts(originals), ["doc"]).selectExpr(
        "cleaned AS doc", "text"
    )
    return write_and_read(texts, new_output_path(deduped.sparkSession, "earlier-texts"))


def _split_lines(col_name: str) -> Column:
    return F.split(col_name, "\n")


def _is_non_blank(text: Column) -> Column:
    return F.ltrim(text, F.lit(WHITESPACE_CHARS)) != ""


def _fetch_lines(corpus: DataFrame, candidates: DataFrame) -> DataFrame:
    """Fetch the ``line`` at each candidate ``place``, splitting only the documents involved."""
    line_numbers = candidates.groupBy("place.doc").agg(
        F.collect_set("place.line_no").alias("numbers")
    )

    def select_lines(lines: Column) -> Column:
        return F.transform("numbers", lambda line_no: F.struct(line_no, lines[line_no]))

    fetched = JoinSide.of(line_numbers).sparse_join(corpus, ["doc"])
    fetched = fetched.select(
        "doc",
        F.inline(let(_split_lines("text"), select_lines)).alias("line_no", "line"),
    )
    # Duplicate input rows would otherwise emit the same line more than once.
    return fetched.select(
        F.struct("doc", "line_no").alias("place"), "line"
    ).dropDuplicates(["place"])


def _remove_duplicate_lines(docs: DataFrame, match_options: dict) -> DataFrame:
    def collect_line_numbers(condition: Column) -> Column:
        return F.sort_array(F.collect_set(F.when(condition, F.col("line_no"))))

    removals = find_duplicate_lines(docs, **match_options).groupBy("doc")
    removals = removals.agg(
        collect_line_numbers(F.col("exact")).alias("exact_lines"),
        collect_line_numbers(~F.col("exact")).alias("near_lines"),
    )

    def rebuild_text(lines: Column) -> Column:
        kept_indices = F.array_except(
            indices(F.size(lines)), F.concat("exact_lines", "near_lines")
        )
        return F.array_join(
            F.transform(kept_indices, lambda line_no: lines[line_no]), "\n"
        )

    unchanged_text = F.when(F.isnull("exact_lines"), F.col("original.text"))
    text = unchanged_text.otherwise(let(_split_lines("original.text"), rebuild_text))
    return (
        JoinSide.of(removals)
        .sparse_join(select_keyed_rows(docs), ["doc"], "left")
        .withColumn("text", text)
    )
