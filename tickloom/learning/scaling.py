"""Impute missing features and min-max scale them to [-1, 1], the output range of a tanh decoder."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.catalog import STANDARD_FEATURES, FeatureSpec
from tickloom.functions.vectors import array_literal, lookup_name
from tickloom.learning.matrices import (
    Batches,
    MatrixBlocks,
    extend_schema,
    assign_random_split,
    sum_matrices,
    to_matrix,
)
from tickloom.runtime import checkpoint, create_small_df
from tickloom.sources.files import read_existing
from tickloom.sources.schemas import BUCKET_KEY

RANGE_STRUCT_TYPE = (
    "struct<name: string, fill: double, low: double, high: double, centre: double>"
)
RANGES_COLUMN_DDL = f"ranges array<{RANGE_STRUCT_TYPE}>"
# Aggregate functions that merge a feature's partial statistics.
_MERGE_FUNCTIONS = {
    "rows": F.sum,
    "present": F.sum,
    "total": F.sum,
    "smallest": F.min,
    "largest": F.max,
}


def _compute_feature_stats(vectors: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each feature's counts, sum, min and max per group, pre-aggregating by Arrow batch."""

    def aggregate_batches(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            matrix = to_matrix(batch["features"])
            row_indices = pa.table(
                {name: batch[name] for name in group_cols}
                | {"row": np.arange(len(batch))}
            )
            grouped = row_indices.append_column(
                "batch", [np.zeros(len(batch))]
            ).group_by([*group_cols, "batch"])
            for group in grouped.aggregate([("row", "list")]).to_batches(
                max_chunksize=1
            ):
                x = matrix[group["row_list"][0].values]
                width, missing_counts = x.shape[1], np.isnan(x).sum(axis=0)
                yield pa.record_batch(
                    {name: pa.repeat(group[name][0], width) for name in group_cols}
                    | {
                        "feature_idx": np.arange(width, dtype=np.int32),
                        "rows": np.full(width, len(x)),
                        "present": len(x) - missing_counts,
                        "total": np.nansum(x, axis=0),
                        "smallest": pa.array(
                            np.fmin.reduce(x), mask=missing_counts == len(x)
                        ),
                        "largest": pa.array(
                            np.fmax.reduce(x), mask=missing_counts == len(x)
                        ),
                    }
                )

    count_fields = "feature_idx int, rows long, present long"
    schema = extend_schema(
        vectors,
        group_cols,
        f"{count_fields}, total double, smallest double, largest double",
    )
    partial_stats = vectors.select(*group_cols, "features").mapInArrow(
        aggregate_batches, schema
    )
    agg_exprs = (
        merge_fn(name).alias(name) for name, merge_fn in _MERGE_FUNCTIONS.items()
    )
    return partial_stats.groupBy(*group_cols, "feature_idx").agg(*agg_exprs)


def compute_feature_ranges(
    vectors: DataFrame,
    group_cols: Sequence[str] = (),
    spec: FeatureSpec = STANDARD_FEATURES,
) -> DataFrame:
    """Return each group's row count (``rows``) and array of per-feature ``ranges``.

    A missing count or volume is imputed with 0 and any other feature with its mean. ``low`` and
    ``high`` bound the imputed feature, and ``centre`` is its mean after scaling.
    """
    return _ranges_from_stats(
        _compute_feature_stats(vectors, group_cols), group_cols, spec
    )


def compute_cumulative_ranges(
    vectors: DataFrame, spec: FeatureSpec = STANDARD_FEATURES
) -> DataFrame:
    """Compute feature ranges for each ``date_string`` over that date and all earlier dates.

    The vectors are scanned once; only the per-date statistics are merged.
    """
    cumulative_window = Window.partitionBy("feature_idx").orderBy("date_string")
    running_stats = {
        name: merge_fn(name).over(cumulative_window)
        for name, merge_fn in _MERGE_FUNCTIONS.items()
    }
    return _ranges_from_stats(
        _compute_feature_stats(vectors, ["date_string"]).withColumns(running_stats),
        ["date_string"],
        spec,
    )


def _ranges_from_stats(
    stats: DataFrame, group_cols: Sequence[str], spec: FeatureSpec
) -> DataFrame:
    stats = stats.withColumn("mean", F.try_divide("total", "present"))
    is_activity = array_literal(
        [feature.counts_activity for feature in spec.features], "boolean"
    )
    # Clamp the mean: rounding error could otherwise give a constant feature a nonzero range.
    clamped_mean = F.expr("least(greatest(mean, smallest), largest)")
    fill_value = F.when(F.get(is_activity, "feature_idx"), 0.0).otherwise(clamped_mean)
    ranges = stats.withColumns(
        {"name": lookup_name(spec.names), "fill": fill_value}
    ).selectExpr(
        "*",
        "least(smallest, if(present < rows, fill, NULL)) AS low",
        "greatest(largest, if(present < rows, fill, NULL)) AS high",
        "fill + coalesce(mean - fill, 0) * present / rows AS filled_mean",
        "if(high > low, 2 * (filled_mean - low) / (high - low) - 1, 0) AS centre",
    )
    entries_sql = "collect_list(struct(feature_idx, struct(name, fill, low, high, centre) AS range))"
    return ranges.groupBy(*group_cols).agg(
        F.expr("max(rows) AS rows"),
        F.expr(f"sort_array({entries_sql}).range AS ranges"),
    )


def _scale_value(value: Column, span: Column) -> Column:
    low = span["low"]
    normalized = F.try_divide(F.coalesce(value, span["fill"]) - low, span["high"] - low)
    return F.coalesce(2 * normalized - 1, F.lit(0.0))


def _unscale_value(value: Column, span: Column) -> Column:
    return span["low"] + (value + 1) * (span["high"] - span["low"]) / 2


@dataclass(frozen=True)
class FeatureScaler:
    """A min-max scaler with one ``compute_feature_ranges`` entry per feature, in vector order.

    A feature that is constant or entirely missing is scaled to 0.
    """

    ranges: list[dict]

    @staticmethod
    def fit(vectors: DataFrame, spec: FeatureSpec = STANDARD_FEATURES) -> FeatureScaler:
        """Fit a scaler to all ``vectors`` in a single pass."""
        return ModelInputs.of_stored(vectors, spec).scaling

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the scaler as Parquet to a new directory."""
        create_small_df(
            spark, [{"ranges": self.ranges}], RANGES_COLUMN_DDL
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureScaler:
        """Load a saved scaler, or the scaler of a saved model."""
        (ranges,) = read_existing(spark, RANGES_COLUMN_DDL, path).first()
        return cls([feature_range.asDict() for feature_range in ranges])

    def _each(self, key: str) -> np.ndarray:
        return np.array(
            [feature_range[key] for feature_range in self.ranges], dtype=float
        )

    @property
    def names(self) -> list[str]:
        return [feature_range["name"] for feature_range in self.ranges]

    @property
    def centre(self) -> np.ndarray:
        """The mean scaled vector of the rows that the scaler was fitted on."""
        return self._each("centre")

    @property
    def _column(self) -> Column:
        return array_literal(self.ranges, RANGE_STRUCT_TYPE)

    def apply(self, vectors: DataFrame) -> DataFrame:
        """Replace the ``features`` column with the imputed and scaled column ``x``."""
        x = F.zip_with("features", self._column, _scale_value)
        return vectors.withColumn("x", x).drop("features")

    def apply_by_value(self, vectors: DataFrame) -> DataFrame:
        """Like ``apply``, but explode to one row per ``feature_idx`` with its scaled ``value``."""
        exploded = vectors.selectExpr(
            "*", "posexplode(features) AS (feature_idx, value)"
        )
        scaled_value = _scale_value(F.col("value"), F.get(self._column, "feature_idx"))
        return exploded.withColumn("value", scaled_value).drop("features")

    def apply_to(self, features: np.ndarray) -> np.ndarray:
        """Like ``apply``, but for a NumPy matrix inside a task. NaN marks a missing value."""
        fill, low, high = map(self._each, ("fill", "low", "high"))
        x = np.where(np.isnan(features), fill, features)
        non_constant = high > low
        x -= low
        x *= 2
        x /= np.where(non_constant, high - low, 1)
        x -= 1
        x[..., ~non_constant] = 0
        return x

    def undo(self, x: Column | str) -> Column:
        """Convert a scaled vector back to its original units. A feature without a range is null."""
        return F.zip_with(x, self._column, _unscale_value)


@dataclass(frozen=True)
class ScaledVectors:
    """Unscaled feature ``vectors`` and the scaler that turns them into model input."""

    vectors: DataFrame
    scaling: FeatureScaler

    @property
    def rows(self) -> DataFrame:
        """One row per bucket, with its scaled vector ``x``."""
        return self.scaling.apply(self.vectors)

    @property
    def cells(self) -> DataFrame:
        """One row per bucket and ``feature_idx``, with its scaled ``value``."""
        return self.scaling.apply_by_value(self.vectors)

    @property
    def width(self) -> int:
        return len(self.scaling.ranges)


@dataclass(frozen=True)
class ModelInputs(ScaledVectors):
    """The materialized vectors of ``count`` buckets, and the scaler fitted to them."""

    count: int

    @classmethod
    def fit(
        cls, vectors: DataFrame, spec: FeatureSpec = STANDARD_FEATURES
    ) -> ModelInputs:
        """Checkpoint ``vectors`` so they are computed once, and fit a scaler to all their rows."""
        return cls.of_stored(checkpoint(vectors.select(*BUCKET_KEY, "features")), spec)

    @classmethod
    def of_stored(
        cls, vectors: DataFrame, spec: FeatureSpec = STANDARD_FEATURES
    ) -> ModelInputs:
        """Like ``fit``, but for vectors read directly from storage, which need no checkpoint."""
        row_count, ranges = compute_feature_ranges(vectors, spec=spec).first()
        if not row_count:
            raise ValueError("there are no feature rows to scale")
        return cls(
            vectors,
            FeatureScaler([feature_range.asDict() for feature_range in ranges]),
            row_count,
        )

    def where(self, condition: Column) -> ModelInputs:
        """Filter the buckets without refitting the scaler."""
        vectors = self.vectors.where(condition)
        return ModelInputs(vectors, self.scaling, vectors.count())

    def mean(self, sum_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Compute a statistic's per-row mean in one pass and return it as a flat array.

        ``sum_fn`` must return the statistic summed over the rows of a scaled matrix.
        """
        scale = self.scaling.apply_to
        return (
            sum_matrices(self.vectors, "features", lambda m: sum_fn(scale(m)))
            / self.count
        )

    def shuffled(
        self, waves: int = 1, block_rows: int = 4096, wave: Column | None = None
    ) -> MatrixBlocks:
        """Split the scaled vectors into ``waves`` of random blocks of about ``block_rows`` rows.

        Rows are assigned to waves at random unless a ``wave`` column is given.
        """
        wave = assign_random_split("wave", waves) if wave is None else wave
        num_shards = math.ceil(self.count / (waves * block_rows))
        shard = assign_random_split("shard", num_shards)
        scale = self.scaling.apply_to
        return MatrixBlocks.dealt(
            self.vectors, self.width, wave, shard, num_shards, scale
        )
