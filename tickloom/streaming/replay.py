"""Replay of historical data through a streaming job in arrival order."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.runtime import run_concurrently
from tickloom.sources.files import matching_paths
from tickloom.streaming.jobs import StreamJob, read_file_stream


def tick_arrival_time() -> Column:
    """Return a tick's arrival time in epoch seconds: the later of its event time and load date."""
    return F.expr("greatest(unix_seconds(time), unix_date(load_date) * 86400L)")


def replay(
    job_factory: Callable[[SparkSession, str], StreamJob],
    tables: Sequence[DataFrame],
    folder: str,
    arrival: Column | None = None,
    runs: int = 2,
) -> DataFrame:
    """Replay ``tables`` through a job in ``runs`` chunks of similar size and return its result.

    The job stops after each chunk, and a new instance resumes from the checkpoint alone.
    ``arrival`` is a non-null numeric column that orders the rows; it defaults to
    ``tick_arrival_time()``.
    """
    spark = tables[0].sparkSession
    if matching_paths(spark, folder, "landing"):
        raise ValueError(
            f"{folder} already holds a replay, whose rows would be delivered twice"
        )
    arrival = tick_arrival_time() if arrival is None else arrival
    probabilities = [i / runs for i in range(1, runs)]
    cutoffs = (
        tables[0]
        .select(arrival.alias("arrival"))
        .approxQuantile("arrival", probabilities, 0.01)
    )
    chunk_index = sum(((arrival > cutoff).cast("int") for cutoff in cutoffs), F.lit(0))
    tables_by_path = {f"{folder}/landing/{i}": table for i, table in enumerate(tables)}

    for run in range(len(cutoffs) + 1):
        chunks = {
            path: table.where(chunk_index == run)
            for path, table in tables_by_path.items()
        }
        run_concurrently(
            spark,
            lambda item: item[1].write.mode("append").parquet(item[0]),
            chunks.items(),
        )
        job = job_factory(spark, folder)
        feeds = [
            read_file_stream(spark, path, table.schema)
            for path, table in tables_by_path.items()
        ]
        job.start(*feeds).awaitTermination()
    return job.result()
