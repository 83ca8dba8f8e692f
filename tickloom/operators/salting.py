"""Skew-aware shuffle joins between two large DataFrames, salting only the hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.runtime import checkpoint, get_parallelism

SHARES_PER_TASK = 2
KEY_SAMPLE_FRACTION = 0.01


def find_hot_keys(
    key_counts: DataFrame, keys: Sequence[str], count_column: str
) -> DataFrame:
    """Return the keys whose row count exceeds one share, with their salt count in ``_salts``.

    A share is the total row count divided by ``SHARES_PER_TASK`` times the parallelism. There are
    always fewer hot keys than shares, so the result is safe to broadcast. ``key_counts`` is
    evaluated twice.
    """
    num_shares = SHARES_PER_TASK * get_parallelism(key_counts.sparkSession)
    total_rows = key_counts.agg(F.sum(count_column)).first()[0] or 1
    num_salts = F.ceil(F.col(count_column) * (num_shares / total_rows)).cast("int")
    return key_counts.select(*keys, num_salts.alias("_salts")).where("_salts > 1")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Sort-merge join, salting ``hot_keys`` to spread their ``left`` rows across several tasks.

    The salt is derived from the input partition ID, so it distributes even identical rows and is
    stable across task retries. Only the hot-key rows of ``right`` are replicated.
    """
    num_salts = F.coalesce("_salts", F.lit(1))
    salted = left.withColumn("_salt", F.spark_partition_id())
    salted = salted.join(F.broadcast(hot_keys), list(keys), "left")
    salted = salted.withColumn("_salt", F.col("_salt") % num_salts).drop("_salts")
    replicated = right.join(F.broadcast(hot_keys), list(keys), "left")
    replicated = replicated.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).drop("_salts")
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def skewed_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``salted_join`` with hot keys estimated from a sample of ``left``.

    Sampling does not affect the join result.
    """
    sampled_keys = left.select(*keys).sample(KEY_SAMPLE_FRACTION, seed=0)
    key_counts = checkpoint(sampled_keys.groupBy(*keys).count())
    return salted_join(left, right, keys, find_hot_keys(key_counts, keys, "count"), how)
