"""Collect shuffle metrics from the shuffle files written by a local Spark session."""

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from pathlib import Path
from threading import Event, Thread

from pyspark.sql import SparkSession


@dataclass
class ShuffleMetrics:
    """Total shuffle bytes (``size``) and the largest shuffle partition count (``widest``)."""

    size: int = 0
    widest: int = 0


@contextmanager
def shuffles(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    """Measure the shuffles in a ``with`` block. Metrics are populated when the block exits.

    Shuffle files are polled in the background because Spark deletes them once no longer needed.
    """
    block_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = list(map(Path, block_manager.localDirsString()))
    file_sizes = {}
    stop_event = Event()

    def list_shuffle_files() -> set[Path]:
        return {
            path for local_dir in local_dirs for path in local_dir.glob("*/shuffle_*")
        }

    def record_file_sizes() -> None:
        for path in list_shuffle_files() - existing_files:
            with suppress(FileNotFoundError):
                file_sizes[path] = path.stat().st_size

    def poll() -> None:
        while not stop_event.wait(0.1):
            record_file_sizes()

    existing_files = list_shuffle_files()
    metrics = ShuffleMetrics()
    poller = Thread(target=poll)
    poller.start()
    try:
        yield metrics
    finally:
        stop_event.set()
        poller.join()
    record_file_sizes()
    metrics.size = sum(
        size for path, size in file_sizes.items() if path.suffix == ".data"
    )
    partition_counts = (
        size // 8 - 1 for path, size in file_sizes.items() if path.suffix == ".index"
    )
    metrics.widest = max(partition_counts, default=0)
