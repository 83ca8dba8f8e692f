"""Conversion between array columns and NumPy, for matrix operations that Spark SQL lacks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.runtime import checkpoint, new_output_path, get_parallelism
from tickloom.sources.files import matching_paths, read_existing
from tickloom.sources.schemas import BUCKET_KEY, DAY_KEY

Batches = Iterator[pa.RecordBatch]
Matrices = Iterator[np.ndarray]
MatrixFunction = Callable[[np.ndarray], np.ndarray]
# A sum of arrays, or the integer 0 for empty input.
Total = np.ndarray | int

# Approximate maximum number of partial results summed by one task or by the driver.
FAN_IN = 64
# Approximate maximum number of values that one task sorts when building daily blocks.
MAX_VALUES_PER_TASK = 1 << 24
# Arrow's default level, 1, misses many of the individual values repeated across a block's rows.
_ZSTD_LEVEL = 3


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length arrays to matrix rows; null elements become NaN."""
    values = pc.list_flatten(column).to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def to_arrow_column(values: np.ndarray) -> pa.Array:
    """Convert a vector to a scalar column, or a matrix to a column with one array per row."""
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))


def pairwise_squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute squared distances between all row pairs; fast, but accurate only to about 1e-14."""
    distances = left @ (-2 * right.T)
    distances += np.square(right).sum(axis=1)
    distances += np.square(left).sum(axis=1)[:, None]
    return distances


def cast_timestamps_to_utc(table: pa.Table) -> pa.Table:
    """Cast timestamps to UTC. Spark passes them in the session time zone but expects UTC back."""
    utc = pa.timestamp("us", "UTC")
    fields = [
        f.with_type(utc) if pa.types.is_timestamp(f.type) else f for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def extend_schema(
    frame: DataFrame, base_cols: Sequence[str], extra_ddl: str
) -> StructType:
    """Return a schema of ``base_cols`` from ``frame`` followed by the fields in ``extra_ddl``."""
    return StructType(
        [frame.schema[name] for name in base_cols]
        + StructType.fromDDL(extra_ddl).fields
    )


def map_matrices(
    frame: DataFrame,
    input_cols: Sequence[str],
    compute: Callable[..., Mapping[str, np.ndarray]],
    output_ddl: str,
) -> DataFrame:
    """Replace the array columns ``input_cols`` with those in ``output_ddl``, per Arrow batch.

    ``compute`` takes one matrix per input column and returns the output columns by name.
    """
    passthrough_cols = [name for name in frame.columns if name not in input_cols]
    schema = extend_schema(frame, passthrough_cols, output_ddl)
    output_cols = schema.names[len(passthrough_cols) :]

    def transform_batches(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            results = compute(*(to_matrix(batch[name]) for name in input_cols))
            columns = [batch[name] for name in passthrough_cols] + [
                to_arrow_column(results[name]) for name in output_cols
            ]
            yield pa.record_batch(columns, names=passthrough_cols + output_cols)

    return frame.mapInArrow(transform_batches, schema)


def _aggregate_per_partition(
    frame: DataFrame, agg_fn: Callable[[Batches], Total]
) -> DataFrame:
    def aggregate_partition(batches: Batches) -> Batches:
        if isinstance(vector := agg_fn(batches), np.ndarray):
            yield pa.record_batch({"vector": [vector.astype(np.float64).tobytes()]})

    return frame.mapInArrow(aggregate_partition, "vector binary")


def _sum_vectors(batches: Batches) -> Total:
    return sum(
        np.frombuffer(blob.as_buffer()) for batch in batches for blob in batch["vector"]
    )


def tree_sum_partitions(
    frame: DataFrame, agg_fn: Callable[[Batches], Total], partitions: int
) -> np.ndarray:
    """Sum one flat vector per partition, using tree aggregation with a fan-in of ``FAN_IN``."""
    partials_df = _aggregate_per_partition(frame, agg_fn)
    while partitions > FAN_IN:
        partitions = -(-partitions // FAN_IN)
        partials_df = _aggregate_per_partition(
            partials_df.repartition(partitions), _sum_vectors
        )
    # Arrow transfers the raw bytes, whereas collected rows would be pickled as text.
    vectors = partials_df.toArrow()
    if not len(vectors):
        raise ValueError("there are no rows to learn from")
    return _sum_vectors(vectors.to_batches())


def sum_matrices(frame: DataFrame, column: str, agg_fn: MatrixFunction) -> np.ndarray:
    """Return the flattened sum of ``agg_fn`` over all batches of array ``column``, in one pass."""

    def sum_partition(batches: Batches) -> Total:
        return sum(agg_fn(to_matrix(batch[column])) for batch in filter(len, batches))

    vectors = frame.select(column)
    return tree_sum_partitions(vectors, sum_partition, vectors.rdd.getNumPartitions())


def packed(matrix: np.ndarray) -> bytes:
    """Serialize a matrix for ``MatrixBlocks``: its byte length, then zstd-compressed doubles."""
    raw_bytes = np.asarray(matrix, np.float64).tobytes()
    codec = pa.Codec("zstd", _ZSTD_LEVEL)
    return len(raw_bytes).to_bytes(8, "little") + codec.compress(
        raw_bytes, asbytes=True
    )


def deserialize_matrix(blob: pa.Scalar, width: int) -> np.ndarray:
    """Deserialize a value from the ``matrix`` column of ``MatrixBlocks``."""
    buffer = blob.as_buffer()
    size = int.from_bytes(buffer[:8].to_pybytes(), "little")
    return np.frombuffer(pa.decompress(buffer[8:], size, "zstd")).reshape(-1, width)


def assign_random_split(salt: str, parts: Column | int) -> Column:
    """Hash each bucket into one of ``parts`` splits. Different salts give independent splits."""
    return F.pmod(F.xxhash64(F.lit(salt), *BUCKET_KEY), parts)


@dataclass(frozen=True)
class MatrixBlocks:
    """Vectors packed into matrices of bounded size, for iterative algorithms.

    Each row of ``frame`` holds one ``packed`` matrix, which stays compressed until a pass loads it
    into NumPy and applies ``view``. The rows are in shared storage, so losing an executor reruns
    only one task of one pass. A pass over one wave (mini-batch) has at most ``partitions`` tasks.
    """

    frame: DataFrame
    width: int
    partitions: int
    wave_numbers: Sequence[int] = (0,)
    view: MatrixFunction = np.asarray

    @classmethod
    def dealt(
        cls,
        vectors: DataFrame,
        width: int,
        wave: Column,
        shard: Column,
        shards: int,
        preprocess: MatrixFunction = np.asarray,
    ) -> MatrixBlocks:
        """Apply ``preprocess`` to ``features``, and write one block per wave and shard.

        Row order within a block depends only on the keys, not on the session or the partitioning.
        """

        def pack_block(block: pa.Table) -> pa.Table:
            matrix = packed(preprocess(to_matrix(block.sort_by("lot")["features"])))
            return (
                block.select(["wave", "shard"])
                .slice(0, 1)
                .append_column("matrix", [[matrix]])
            )

        spark = vectors.sparkSession
        output_path = new_output_path(vectors.sparkSession, "blocks")
        key_cols = wave.cast("int").alias("wave"), shard.cast("int").alias("shard")
        keyed_df = vectors.select(
            *key_cols, F.xxhash64(*BUCKET_KEY).alias("lot"), "features"
        )
        grouped = keyed_df.repartitionById(shards, "shard").groupBy("wave", "shard")
        blocks_df = grouped.applyInArrow(
            pack_block, "wave int, shard int, matrix binary"
        )
        blocks_df.write.option("parquet.enable.dictionary", False).partitionBy(
            "wave"
        ).parquet(output_path)
        waves = (
            int(path.rpartition("=")[2])
            for path in matching_paths(spark, output_path, "wave=*")
        )
        return cls(
            read_existing(spark, blocks_df.schema, output_path),
            width,
            shards,
            sorted(waves),
        )

    @classmethod
    def by_day(
        cls, frame: DataFrame, column: str, width: int, rows: int = 0
    ) -> MatrixBlocks:
        """Pack each symbol-day into a time-ordered matrix, with its keys and a ``times`` array.

        Pass an estimated row count as ``rows`` to scale the task count and keep task size bounded.
        """

        def pack_day(day: pa.Table) -> pa.Table:
            day = cast_timestamps_to_utc(day).sort_by("timed").combine_chunks()
            times = pa.ListArray.from_arrays([0, len(day)], day["timed"].chunk(0))
            matrix = pa.array([packed(to_matrix(day[column]))])
            keys = day.select(DAY_KEY).slice(0, 1)
            return keys.append_column("times", times).append_column("matrix", matrix)

        partitions = max(
            get_parallelism(frame.sparkSession), rows * width // MAX_VALUES_PER_TASK
        )
        grouped = (
            frame.select(*BUCKET_KEY, column)
            .repartition(partitions, *DAY_KEY)
            .groupBy(*DAY_KEY)
        )
        schema = extend_schema(frame, DAY_KEY, "times array<timestamp>, matrix binary")
        return cls(
            checkpoint(grouped.applyInArrow(pack_day, schema)), width, partitions
        )

    def derive(self, transform: MatrixFunction, width: int) -> MatrixBlocks:
        """Transform each day's matrix without a shuffle, keeping the original in ``source``."""
        input_width = self.width

        def transform_batches(batches: Batches) -> Batches:
            for batch in batches:
                for row in range(len(batch)):
                    matrix = pa.array(
                        [
                            packed(
                                transform(
                                    deserialize_matrix(
                                        batch["matrix"][row], input_width
                                    )
                                )
                            )
                        ]
                    )
                    yield batch.slice(row, 1).select(passthrough_cols).append_column(
                        "matrix", matrix
                    )

        days_df = self.frame
        passthrough_cols = [*DAY_KEY, "times", "source"]
        days_df = (
            days_df
            if "source" in days_df.columns
            else days_df.withColumn("source", F.col("matrix"))
        )
        transformed_df = days_df.mapInArrow(
            transform_batches, extend_schema(days_df, passthrough_cols, "matrix binary")
        )
        return replace(self, frame=checkpoint(transformed_df), width=width)

    def buckets(self, column: str) -> DataFrame:
        """Invert ``by_day``: return one row per bucket, with its vector in ``column``."""
        width = self.width

        def explode_days(batches: Batches) -> Batches:
            for batch in batches:
                for days in (
                    batch.slice(start, 8) for start in range(0, len(batch), 8)
                ):
                    matrices = [
                        deserialize_matrix(blob, width) for blob in days["matrix"]
                    ]
                    day_idx = np.repeat(np.arange(len(days)), list(map(len, matrices)))
                    keys = {name: days[name].take(day_idx) for name in DAY_KEY}
                    times = days["times"].flatten()
                    vectors = to_arrow_column(np.vstack(matrices))
                    yield pa.record_batch(keys | {"timed": times, column: vectors})

        schema = extend_schema(
            self.frame, DAY_KEY, f"timed timestamp, {column} array<double>"
        )
        return self.frame.select(*DAY_KEY, "times", "matrix").mapInArrow(
            explode_days, schema
        )

    def waves(self) -> list[MatrixBlocks]:
        """Split blocks from ``dealt`` into non-empty waves, each read with partition pruning."""
        return [
            replace(
                self, frame=self.frame.where(F.col("wave") == wave), wave_numbers=[wave]
            )
            for wave in self.wave_numbers
        ]

    def merged_waves(self, count: int) -> list[MatrixBlocks]:
        """Return the waves grouped by wave number modulo ``count``."""
        groups = (
            [w for w in self.wave_numbers if w % count == remainder]
            for remainder in range(count)
        )
        return [
            replace(
                self,
                frame=self.frame.where(F.col("wave").isin(waves)),
                wave_numbers=waves,
            )
            for waves in filter(None, groups)
        ]

    def first_shards(self, shards: int) -> MatrixBlocks:
        """Filter blocks from ``dealt`` to the first ``shards`` shards; the scan skips the rest."""
        return replace(
            self, frame=self.frame.where(F.col("shard") < shards), partitions=shards
        )

    def fold(self, agg_fn: Callable[[Matrices], Total]) -> np.ndarray:
        """Apply ``agg_fn`` to each partition's matrices in one pass; return the flattened sum."""
        return self._fold(lambda blocks: agg_fn(matrix for (matrix,) in blocks))

    def mean(self, agg_fn: MatrixFunction) -> tuple[int, np.ndarray]:
        """Return the row count and the per-row mean of ``agg_fn``, which sums over a matrix."""
        return self._mean(agg_fn)

    def random_mean(
        self,
        agg_fn: Callable[[np.ndarray, np.random.Generator], np.ndarray],
        *seeds: int,
    ) -> tuple[int, np.ndarray]:
        """Compute ``mean`` on blocks from ``dealt``, with a per-block RNG stable across retries."""

        def aggregate_with_rng(matrix: np.ndarray, wave: int, shard: int) -> np.ndarray:
            return agg_fn(
                matrix, np.random.default_rng([wave, shard, len(seeds), *seeds])
            )

        return self._mean(aggregate_with_rng, "wave", "shard")

    def _mean(
        self, agg_fn: Callable[..., np.ndarray], *key_cols: str
    ) -> tuple[int, np.ndarray]:
        def count_and_sum(blocks: Iterator[tuple]) -> Total:
            return sum(np.append(len(block[0]), agg_fn(*block)) for block in blocks)

        total = self._fold(count_and_sum, *key_cols)
        return int(total[0]), total[1:] / total[0]

    def _fold(
        self, agg_fn: Callable[[Iterator[tuple]], Total], *key_cols: str
    ) -> np.ndarray:
        width, view = self.width, self.view

        def iter_blocks(batches: Batches) -> Iterator[tuple]:
            for batch in batches:
                matrices = (
                    view(deserialize_matrix(blob, width)) for blob in batch["matrix"]
                )
                yield from zip(
                    matrices, *(batch[name].to_pylist() for name in key_cols)
                )

        blocks_df = self.frame.select("matrix", *key_cols)
        num_tasks = self.partitions * len(self.wave_numbers)
        return tree_sum_partitions(
            blocks_df, lambda batches: agg_fn(iter_blocks(batches)), num_tasks
        )
