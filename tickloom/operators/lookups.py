"""Join a large, skewed table to a lookup table with few rows per key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.runtime import checkpoint

BROADCAST_BYTES_SETTING = "spark.tickloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20
NUM_SALTS = 64


@dataclass(frozen=True)
class LookupTable:
    """A lookup table of known size, such as the symbol-days that a job has to process.

    It is broadcast if it fits within the broadcast threshold. Otherwise the join is salted, so
    that the rows of a hot key are still spread over many tasks.
    """

    rows: DataFrame
    keys: Sequence[str]
    count: int
    size_bytes: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> LookupTable:
        """Checkpoint ``df``, count its rows and estimate its size from their JSON length."""
        df = checkpoint(df)
        count, size_bytes = df.selectExpr(
            "count(*)", "sum(octet_length(to_json(struct(*))))"
        ).first()
        return cls(df, keys, count, size_bytes or 0)

    def join(
        self, large_df: DataFrame, how: str = "inner", spread_by: str = "seq"
    ) -> DataFrame:
        """Join with ``large_df`` on the left, salting by ``spread_by``, which varies per key's rows."""
        threshold = large_df.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
        if self.size_bytes <= int(threshold):
            return large_df.join(F.broadcast(self.rows), list(self.keys), how)
        salted = large_df.withColumn("_salt", F.pmod(F.hash(spread_by), NUM_SALTS))
        replicated = self.rows.withColumn(
            "_salt", F.expr(f"explode(sequence(0, {NUM_SALTS - 1}))")
        )
        return salted.join(replicated.hint("merge"), [*self.keys, "_salt"], how).drop(
            "_salt"
        )
