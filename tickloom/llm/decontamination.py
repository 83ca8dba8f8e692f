"""Benchmark decontamination by winnowing, using only native DataFrame operations.

Documents and benchmark items are fingerprinted by the minimum-hash k-gram in each sliding window
(Schleimer, Wilkerson and Aiken, 2003). A window covers exactly the number of words required for a
match, so two texts that share such a span select the same k-gram from it. Fingerprints are joined,
and each match is extended word by word in both directions. No shared span is missed, and hash
collisions cannot cause false positives.
"""

from __future__ import annotations

import string
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.documents import select_keyed_texts, text_or_empty, exclude_documents
from tickloom.llm.expressions import indices, let
from tickloom.llm.joins import JoinSide
from tickloom.runtime import checkpoint

# A word is a run of digits, lowercase ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A ``mark`` packs a k-gram's hash, position and k into one integer, sorting by hash, then position.
GRAM_BITS, POSITION_BITS = 6, 30
STRETCH = 8


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, span: int = 13, min_share: float = 0.05
) -> DataFrame:
    """Find the words of each document that lie in ``span`` consecutive words of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. An item of fewer words counts where all of it
    occurs; one without words matches nothing; one without an id marks words but is not listed; and
    items that share an id are listed once. Only A to Z are lower-cased.

    Returns one row per input row: ``doc``, ``doc_id``, ``n_words``, ``n_hit``, ``spans`` (of hit
    words, from ``start`` to before ``end``), the sorted ``item_ids``, and ``contaminated``: whether
    any word, and at least ``min_share`` of the words, were hit. A null text has no words.
    """
    if not 1 <= span < 1 << GRAM_BITS:
        raise ValueError(f"span must be between 1 and {(1 << GRAM_BITS) - 1}")
    index, guarantees = _build_benchmark_index(benchmark, span)

    tokenized = select_keyed_texts(docs).select(
        "doc", _words(F.col("text")).alias("words")
    )
    winnowed = _winnow(tokenized, dict.fromkeys(guarantees, F.lit(True)))
    n_words = F.when(F.isnull("stretch"), F.size("words")).cast("long").alias("n_words")
    fingerprints = winnowed.select("doc", n_words, *_fingerprint_columns(span))
    joined = index.join(fingerprints, ["fingerprint"], "left")
    joined = joined.where(F.isnotnull("needed") | F.isnotnull("n_words"))

    left = _common_prefix_length("before", "item_before")
    right = _common_prefix_length("after", "item_after")
    extended = joined.withColumns({"left": left, "right": right})
    is_match = F.col("left") + F.col("right") >= F.col("needed")
    covered = F.sequence(
        F.col("position") - F.col("left"), F.col("position") + F.col("right") - 1
    )
    doc_matches = extended.groupBy("doc").agg(
        F.count("n_words").alias("copies"),
        F.max("n_words").alias("n_words"),
        F.sort_array(
            F.array_distinct(F.flatten(F.collect_set(F.when(is_match, covered))))
        ).alias("hit"),
        F.sort_array(F.collect_set(F.when(is_match, F.col("item_id")))).alias(
            "item_ids"
        ),
    )

    threshold = Fraction(str(min_share))
    n_hit = F.size("hit").cast("long")
    meets_threshold = (
        n_hit * threshold.denominator >= F.col("n_words") * threshold.numerator
    )
    return doc_matches.withColumn("copy", F.explode(indices(F.col("copies")))).select(
        "doc",
        "doc.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        let(F.col("hit"), _positions_to_spans).alias("spans"),
        "item_ids",
        ((n_hit > 0) & meets_threshold).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``detect_contamination``, leaving the rest unchanged."""
    return exclude_documents(
        docs, detect_contamination(docs, benchmark, **kwargs).where("contaminated")
    )


def _build_benchmark_index(
    benchmark: DataFrame, span: int
) -> tuple[JoinSide, list[int]]:
    """Return the benchmark fingerprints and the guarantee thresholds to winnow documents with.

    A short item's threshold is its length rounded down to a power of two, so documents need only a
    few extra passes however much the item lengths vary.
    """
    items = benchmark.select("item_id", _words(text_or_empty()).alias("words"))
    items = items.withColumn("needed", F.least(F.size("words"), F.lit(span))).where(
        "needed > 0"
    )
    power_of_two = F.expr("shiftleft(1, length(bin(needed)) - 1)")
    guarantee = F.when(F.col("needed") == span, span).otherwise(power_of_two)
    items = checkpoint(items.withColumn("guarantee", guarantee))
    guarantees = sorted(items.agg(F.collect_set("guarantee")).first()[0]) or [span]

    winnowed = _winnow(
        items, {length: F.col("guarantee") == length for length in guarantees}
    )
    winnowed = winnowed.where(F.isnotnull("mark"))
    fingerprints = winnowed.select(
        "item_id", "needed", *_fingerprint_columns(span)
    ).drop("position")
    fingerprints = fingerprints.withColumnsRenamed(
        {"before": "item_before", "after": "item_after"}
    )
    return JoinSide.of(fingerprints.distinct()), guarantees


def _words(text: Column) -> Column:
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # lower() is equivalent on ASCII-only text and much faster.
    lowered = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )
    return F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0)


def _winnow(texts: DataFrame, guarantees: dict[int, Column]) -> DataFrame:
    """Emit a row with the ``mark`` of each k-gram that is the minimum of a window over ``words``.

    ``guarantees`` maps each window length, in words, to a predicate for the texts it applies to.
    Every text also gets a sentinel row with a null ``stretch``, so the same scan reports texts
    without a match.

    Windows are processed in blocks of ``STRETCH`` with one column per hash instead of array
    lambdas. This keeps the scan in whole-stage codegen, where the words are not copied per mark.
    """
    words = F.col("words")
    block_start = F.col("stretch")
    block_starts = F.array_append(
        F.sequence(F.lit(0), F.size(words), F.lit(STRETCH)), None
    )
    blocks = texts.withColumn("stretch", F.explode(block_starts))
    offsets = range(STRETCH + max(guarantees) - 1)
    hash_cols = [f"hash{i}" for i in offsets]
    blocks = blocks.withColumns(
        {hash_cols[i]: F.xxhash64(F.get(words, block_start + i)) for i in offsets}
    )

    marks, minima = {}, []
    for guarantee, predicate in guarantees.items():
        k = (guarantee + 1) // 2
        window = guarantee - k + 1
        mark_cols = [f"mark{guarantee}_{i}" for i in range(STRETCH + window - 1)]
        for i, name in enumerate(mark_cols):
            hashed = F.shiftleft(F.xxhash64(*hash_cols[i : i + k]), POSITION_BITS)
            marks[name] = F.shiftleft(
                hashed.bitwiseOR(block_start + i), GRAM_BITS
            ).bitwiseOR(k)
        for i in range(STRETCH):
            window_min = (
                F.least(*mark_cols[i : i + window])
                if window > 1
                else F.col(mark_cols[i])
            )
            minima.append(
                F.when(
                    predicate & (block_start + (i + guarantee) <= F.size(words)),
                    window_min,
                )
            )
    selected_mark = F.explode(F.array_distinct(F.array(*minima))).alias("mark")
    return blocks.withColumns(marks).select(*texts.columns, "stretch", selected_mark)


def _fingerprint_columns(span: int) -> list[Column]:
    """Unpack ``mark`` into its position, k-gram hash, and backward and forward context words."""
    mark, words = F.col("mark"), F.col("words")
    k = mark.bitwiseAND((1 << GRAM_BITS) - 1).cast("int")
    position = (
        F.shiftright(mark, GRAM_BITS).bitwiseAND((1 << POSITION_BITS) - 1).cast("int")
    )
    lookback = F.least(position, span - k)
    return [
        position.alias("position"),
        F.xxhash64(F.slice(words, position + 1, k)).alias("fingerprint"),
        F.reverse(F.slice(words, position - lookback + 1, lookback)).alias("before"),
        F.slice(words, position + 1, span).alias("after"),
    ]


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the length of the common prefix of two word arrays."""
    equal = F.zip_with(left_col, right_col, lambda a, b: a.eqNullSafe(b))
    return (F.array_position(F.array_append(equal, False), False) - 1).cast("int")


def _positions_to_spans(positions: Column) -> Column:
    """Collapse sorted, distinct positions into half-open spans of consecutive positions."""
    starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        starts, ends, lambda a, b: F.struct(a.alias("start"), (b + 1).alias("end"))
    )
