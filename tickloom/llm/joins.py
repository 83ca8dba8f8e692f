"""Skew-tolerant joins for when both sides scale with the corpus and one hot key may dominate."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.lookups import BROADCAST_BYTES_SETTING, DEFAULT_BROADCAST_BYTES
from tickloom.operators.salting import find_hot_keys, salted_join, skewed_join
from tickloom.runtime import checkpoint

# Maximum Bloom filter size in 64-bit words, so it can be broadcast regardless of corpus size.
BLOOM_FILTER_WORDS = 1 << 21
BLOOM_FILTER_HASHES = 3
# The false positive rate is about 1% at 4 keys per word and about 50% at 32.
KEYS_PER_WORD, MOST_KEYS_PER_WORD = 4, 32


def join_group_summaries(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], size: str
) -> DataFrame:
    """Join rows to their materialized group summary, where ``size`` names its row count column."""
    return salted_join(rows, groups, keys, find_hot_keys(groups, keys, size))


@dataclass(frozen=True)
class JoinSide:
    """A checkpointed DataFrame with size statistics: broadcast if small, otherwise salted."""

    rows: DataFrame
    count: int
    size_bytes: int

    @classmethod
    def of(cls, rows: DataFrame) -> JoinSide:
        """Checkpoint and count ``rows``, estimating their size from their JSON length."""
        rows = checkpoint(rows)
        count, size_bytes = rows.selectExpr(
            "count(*)", "sum(octet_length(to_json(struct(*))))"
        ).first()
        return cls(rows, count, size_bytes or 0)

    @property
    def is_small(self) -> bool:
        """Whether the rows fit within the broadcast threshold."""
        conf = self.rows.sparkSession.conf
        threshold = conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
        return self.size_bytes <= int(threshold)

    def join(
        self, large_df: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join with ``large_df`` as the left side. Both join strategies return the same rows."""
        if self.is_small:
            return large_df.join(F.broadcast(self.rows), list(keys), how)
        return skewed_join(large_df, self.rows, keys, how)

    def sparse_join(
        self, large_df: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Like ``join``, but for a ``large_df`` that is expensive to shuffle and rarely matches.

        If this side is too large to broadcast, a Bloom filter of its keys is broadcast instead and
        only rows that pass it are shuffled. Left and anti joins get the other rows from a second
        scan, without a shuffle. The filter is skipped if there are too many keys for it to help.
        """
        if self.is_small or self.count > BLOOM_FILTER_WORDS * MOST_KEYS_PER_WORD:
            return self.join(large_df, keys, how)
        # Cast the join keys first: equal values only hash the same if their types match.
        key_hash = F.xxhash64(
            *(F.col(key).try_cast(dict(large_df.dtypes)[key]) for key in keys)
        )
        word_index, mask = _bloom_word_and_mask(
            key_hash, min(BLOOM_FILTER_WORDS, self.count // KEYS_PER_WORD + 1)
        )
        bloom_filter = checkpoint(
            self.rows.groupBy(word_index.alias("_word")).agg(
                F.bit_or(mask).alias("_set")
            )
        )
        probed_df = large_df.withColumn("_word", word_index).join(
            F.broadcast(bloom_filter), "_word", "left"
        )
        might_match = F.col("_set").bitwiseAND(mask).eqNullSafe(mask)

        joined_df = skewed_join(
            probed_df.where(might_match).drop("_word", "_set"), self.rows, keys, how
        )
        if how in ("inner", "left_semi"):
            return joined_df
        unmatched_cols = [
            name if name in large_df.columns else F.lit(None)
            for name in joined_df.columns
        ]
        return joined_df.union(probed_df.where(~might_match).select(unmatched_cols))


def _bloom_word_and_mask(key_hash: Column, num_words: int) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for a hash."""
    positions = [
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BLOOM_FILTER_HASHES)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    ]
    return F.pmod(F.shiftright(key_hash, 6 * BLOOM_FILTER_HASHES), num_words), reduce(
        Column.bitwiseOR, bits
    )
