"""Exact nearest-neighbor search of a symbol's history for the buckets of its latest day."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.learning.matrices import (
    Batches,
    MatrixBlocks,
    cast_timestamps_to_utc,
    pairwise_squared_distances,
    deserialize_matrix,
)
from tickloom.learning.network import squared_error
from tickloom.operators.lookups import LookupTable
from tickloom.sources.schemas import BUCKET_KEY, DAY_KEY

TIE_DECIMALS = 9
# Number of earlier days per group. The symbol's latest day is replicated to each group.
GROUP_DAYS = 32

_MATCH_SCHEMA = (
    "symbol string, date_string string, timed timestamp,"
    " match_date string, match_timed timestamp, distance2 double"
)


def _find_nearest_neighbors(
    queries: np.ndarray, candidates: np.ndarray, top: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query index, candidate index and squared distance for each query's ``top`` matches.

    A matrix product shortlists candidates, and exact distances are computed only for those.
    Ties are broken by the lowest candidate index.
    """
    approx_distances = pairwise_squared_distances(queries, candidates)
    kth = min(top, len(candidates)) - 1
    cutoff = (
        np.partition(approx_distances, kth, axis=1)[:, [kth]] + 2 * 10.0**-TIE_DECIMALS
    )
    query_idx, candidate_idx = np.nonzero(approx_distances <= cutoff)
    distances = squared_error(queries[query_idx], candidates[candidate_idx])
    order = np.lexsort((candidate_idx, distances.round(TIE_DECIMALS), query_idx))
    top_idx = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < top]
    return query_idx[top_idx], candidate_idx[top_idx], distances[top_idx]


def find_similar_historical_buckets(days: MatrixBlocks, top: int = 3) -> DataFrame:
    """For each bucket of a symbol's latest day, find the ``top`` nearest buckets of earlier days.

    The latest day's matrix is compared with each earlier day's once, and each comparison emits only
    the ``top`` matches per bucket. Work grows with the history and is parallelized across days.
    """
    width = days.width

    def match_day_pair(latest: pa.RecordBatch, earlier: pa.RecordBatch) -> Batches:
        queries, candidates = (
            deserialize_matrix(day["matrix"][0], width) for day in (latest, earlier)
        )
        # Buckets forward-filled over an inactive period all tie, so the shortlist can be large.
        chunk_size = max(1, 50_000 // len(candidates))
        for start in range(0, len(queries), chunk_size):
            query_idx, candidate_idx, distances = _find_nearest_neighbors(
                queries[start : start + chunk_size], candidates, top
            )
            yield pa.record_batch(
                {
                    "symbol": pa.repeat(latest["symbol"][0], len(query_idx)),
                    "date_string": pa.repeat(latest["date_string"][0], len(query_idx)),
                    "timed": latest["times"][0].values.take(start + query_idx),
                    "match_date": pa.repeat(earlier["date_string"][0], len(query_idx)),
                    "match_timed": earlier["times"][0].values.take(candidate_idx),
                    "distance2": distances,
                }
            )

    def match_group(group: pa.Table) -> pa.Table:
        *earlier_days, latest = group.sort_by("place").to_batches(max_chunksize=1)
        return cast_timestamps_to_utc(
            pa.Table.from_batches(
                [m for day in earlier_days for m in match_day_pair(latest, day)]
            )
        )

    date_window = Window.partitionBy("symbol").orderBy("date_string")
    own_group = f"array(place DIV {GROUP_DAYS})"
    all_groups = f"sequence(0, (place - 1) DIV {GROUP_DAYS})"
    assignments_df = (
        days.frame.select(*DAY_KEY)
        .dropna()
        .withColumn("place", F.row_number().over(date_window) - 1)
        .withColumn("latest", F.lead("date_string").over(date_window).isNull())
        .where("place > 0 OR NOT latest")
        .selectExpr(
            *DAY_KEY, "place", f"explode(if(latest, {all_groups}, {own_group})) AS part"
        )
    )
    joined_df = LookupTable.of(assignments_df, DAY_KEY).join(
        days.frame, spread_by="date_string"
    )
    grouped = joined_df.repartition(days.partitions, "symbol", "part").groupBy(
        "symbol", "part"
    )
    rank_window = Window.partitionBy(*BUCKET_KEY).orderBy(
        F.round("distance2", TIE_DECIMALS), "match_date", "match_timed"
    )
    return (
        grouped.applyInArrow(match_group, _MATCH_SCHEMA)
        .withColumn("rank_no", F.row_number().over(rank_window))
        .where(F.col("rank_no") <= top)
        .select(*BUCKET_KEY, "rank_no", "match_date", "match_timed", "distance2")
    )
