"""Mix sources to target weights using weighted sampling (Efraimidis and Spirakis, 2006).

A source whose target exceeds its size is first repeated for as many full epochs as fit. For the
remaining fraction, each document gets an exponentially distributed sampling key divided by its
quality. Sorting by this key gives a weighted sample without replacement, and documents are selected
until their cumulative size reaches the budget. Each source's sample thus reduces to an epoch count
and a cutoff key, so the mix can be applied without shuffling the texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.documents import document_key, text_or_empty
from tickloom.llm.expressions import indices
from tickloom.llm.joins import JoinSide
from tickloom.llm.prefix_sums import with_exclusive_prefix_sum
from tickloom.runtime import checkpoint, create_small_df

# Takes one row per ``source``, with its ``source_size``, and adds a ``weight`` column.
WeightFunction = Callable[[DataFrame], DataFrame]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[\x21-\x40\x5B-\x60\x7B-\x7E&&[^.,;:!?'-]]"


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))


def prose_quality() -> Column:
    """Score quality in (0, 1]: 1 for plain prose, 0.5 at one digit or symbol per 8 bytes."""
    symbol_count = F.regexp_count(text_or_empty(), F.lit(SYMBOL_PATTERN))
    return 1 / (1 + 8.0 * symbol_count / (F.octet_length(text_or_empty()) + 1))


def named_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Return a function that looks up weights by source name; unlisted sources count as 0."""
    rows = [
        {"named": source, "weight": float(weight)} for source, weight in weights.items()
    ]

    def add_weights(sources: DataFrame) -> DataFrame:
        weights_df = create_small_df(
            sources.sparkSession, rows, "named string, weight double"
        )
        return sources.join(weights_df, F.expr("source <=> named"), "left").drop(
            "named"
        )

    return add_weights


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Return a function that repeats ``cycle`` over sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        single_group = sources.withColumn("list", F.lit(0))
        order = [F.asc_nulls_last("source")]
        ranked = with_exclusive_prefix_sum(
            single_group, "list", order, F.lit(1), "rank"
        )
        weight = F.lit([*map(float, cycle)])[(F.col("rank") % len(cycle)).cast("int")]
        return ranked.withColumn("weight", weight).drop("list", "rank")

    return add_weights


@dataclass(frozen=True)
class SourceMix:
    """A sampling plan that determines how many copies of each document to emit.

    ``sources`` holds each ``source`` with its ``weight``, ``source_size``, ``target``, full
    ``epochs``, and ``last_lot``: the cutoff sampling key of its partial epoch, or null if that
    epoch selects no documents.
    """

    docs: DataFrame
    lot: Column
    measured: DataFrame
    sources: JoinSide

    def allotments(self) -> DataFrame:
        """Return ``doc_id``, ``source``, ``size``, source stats and ``copies`` per input row."""
        rows = self.sources.join(self.measured, ["origin"]).withColumn(
            "copies", _copy_count()
        )
        return rows.select(
            "doc_id", "source", "size", "source_size", "target", "epochs", "copies"
        )

    def documents(self, epoch_col: str = "epoch") -> DataFrame:
        """Return the mixed corpus with one row per copy, numbered from 0 in ``epoch_col``.

        An existing column with that name is overwritten.
        """
        rows = self.docs.select(
            _source_join_key(), self.lot, F.struct("*").alias("row")
        )
        copies = self.sources.join(rows, ["origin"]).select(
            "row", F.explode(indices(_copy_count()))
        )
        row_with_epoch = F.col("row").withField(f"`{epoch_col}`", F.col("col"))
        return copies.select(row_with_epoch.alias("row")).select("row.*")


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    total_share: float = 1.0,
    max_epochs: float = math.inf,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 0,
) -> SourceMix:
    """Allocate ``total_share`` times the corpus size across ``source`` values by weight.

    Each target is capped at ``max_epochs`` times its source's size, and the excess is redistributed
    by weight to sources still below their cap. Documents are never split, so a source misses its
    target by at most half a document. ``size`` defaults to ``word_count`` and can also be a column
    of token counts; ``quality`` defaults to ``prose_quality``.

    A null source is treated like any other. A null text or size counts as 0. Documents with null or
    non-positive quality are sampled last. Duplicate rows each count toward the size, and are
    selected or skipped together. The result depends on the rows and ``seed``, not on partitioning
    or row order.
    """
    if not (0 <= total_share < math.inf and max_epochs > 0):
        raise ValueError(
            "total_share must be finite and not negative, and max_epochs positive"
        )
    sampling_key = _sampling_key(prose_quality() if quality is None else quality, seed)
    size = F.greatest((word_count() if size is None else size).cast("long"), F.lit(0))
    doc_id = F.col("doc_id").cast("long")
    doc_stats = checkpoint(
        docs.select(doc_id, _source_join_key(), size.alias("size"), sampling_key)
    )

    source_sizes = doc_stats.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = weight_fn(checkpoint(source_sizes.select("origin.source", "source_size")))
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0)).alias("weight")
    sources = checkpoint(
        sources.select(_source_join_key(), "source", "source_size", weight)
    )
    epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    sources = JoinSide.of(
        _with_targets(sources, total_share, max_epochs).withColumn("epochs", epochs)
    )

    budget = F.expr("target - epochs * source_size AS budget")
    candidates = sources.join(doc_stats, ["origin"]).select(
        "origin", "lot", "size", budget
    )
    candidates = with_exclusive_prefix_sum(
        candidates.where("budget > 0"), "origin", ["lot"], F.col("size"), "before"
    )
    cutoffs = candidates.where("before + size / 2 < budget").groupBy("origin")
    cutoffs = cutoffs.agg(F.max("lot").alias("last_lot"))
    return SourceMix(
        docs,
        sampling_key,
        doc_stats,
        JoinSide.of(sources.rows.join(cutoffs, "origin", "left")),
    )


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _sampling_key(quality: Column, seed: int) -> Column:
    """Return a document's exponential ``key``, with its hash (``draw``) as a tiebreaker."""
    doc_hash = F.xxhash64(F.lit(seed), document_key())
    uniform = (F.shiftrightunsigned(doc_hash, 12) + 0.5) / 2**52
    key = F.when(quality > 0, -F.log(uniform) / quality).otherwise(math.inf)
    return F.struct(key.alias("key"), doc_hash.alias("draw")).alias("lot")


def _copy_count() -> Column:
    return F.expr("epochs + if(lot <= last_lot, 1, 0)")


def _with_targets(
    sources: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` by water-filling: each source's weight times a common level, up to its cap.

    A source capped at one level stays capped at any higher level, so the level is raised to
    redistribute the excess until no more sources reach their cap. Only aggregates are collected to
    the driver.
    """
    weight = F.col("weight")
    size = F.col("source_size")
    cap = F.when((size > 0) & (weight > 0), size * float(max_epochs)).otherwise(0.0)
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        sum_cols = size, F.when(is_capped, cap), F.when(~is_capped, weight)
        total_size, capped_size, uncapped_weight = sources.agg(
            *(F.zeroifnull(F.sum(c)) for c in sum_cols)
        ).first()
        next_level = (
            (total_share * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", F.least(weight * level, cap))
        level = next_level
