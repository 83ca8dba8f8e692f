"""A Parquet table for streaming micro-batch writes with exactly-once semantics."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.sources.files import matching_paths, read_partitions, write_clustered


class _CommittedPart(NamedTuple):
    """A committed directory holding batches ``first`` to ``last``, with its partition ``dates``."""

    first: int
    last: int
    folder: str
    dates: frozenset[str]


class ScanFilter(NamedTuple):
    """The partition ``dates`` and row ``condition`` that select the stored rows a batch may need.

    If the condition matches a row, it must also match any row that supersedes it.
    """

    dates: frozenset[str]
    condition: Column


@dataclass(frozen=True)
class BatchTable:
    """A table under ``<path>/batch_id=<n>/attempt=<id>/date_string=<date>/``, sorted by symbol.

    Each batch attempt writes to its own directory, and readers use one committed attempt per batch.
    A batch replayed after a failure is therefore never lost, duplicated or partially visible.
    With ``keys``, writes are upserts: a row supersedes rows with the same key in earlier batches.

    Committed directories are immutable, so their listings are cached. Run compaction on the
    instance that the running job uses, or while the job is stopped.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str] = ()
    _known: dict[int, list[_CommittedPart]] = field(
        default_factory=dict, repr=False, compare=False
    )

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def write(
        self,
        rows: DataFrame,
        batch_id: int,
        since: int | None = None,
        gathered: bool = False,
    ) -> None:
        """Write a batch. With ``since``, it replaces all batches from ``since`` to ``batch_id``.

        Set ``gathered`` to skip the shuffle when ``rows`` is already partitioned by date.
        """
        attempt_id = f"from{batch_id if since is None else since}-{uuid.uuid4().hex}"
        columns = self.columns
        sort_cols = [name for name in ("symbol", "time", "timed") if name in columns]
        folder = f"{self.path}/batch_id={batch_id}/attempt={attempt_id}"
        write_clustered(
            rows.selectExpr(*columns), folder, sort_by=sort_cols, gathered=gathered
        )
        self._known.pop(batch_id, None)

    def _finished(self, batch_id: int | str) -> list[str]:
        markers = matching_paths(
            self.spark, self.path, f"batch_id={batch_id}/attempt=*/_SUCCESS"
        )
        return [marker.removesuffix("/_SUCCESS") for marker in markers]

    def _parts_ending_at(self, last: int) -> list[_CommittedPart]:
        """Return the committed parts that end at batch ``last``, widest batch range first."""
        if not self._known.get(last):
            parts = []
            for folder in self._finished(last):
                first = int(re.fullmatch(r".*/attempt=from(\d+)-\w+", folder)[1])
                date_dirs = matching_paths(self.spark, folder, "date_string=*")
                parts.append(
                    _CommittedPart(
                        first,
                        last,
                        folder,
                        frozenset(map(_parse_partition_value, date_dirs)),
                    )
                )
            self._known[last] = sorted(parts)
        return self._known[last]

    def _current(self, before: int | None = None) -> list[_CommittedPart]:
        """Return parts covering each batch once, newest first, without listing superseded ones."""
        if before is None:
            batch_dirs = matching_paths(self.spark, self.path, "batch_id=*")
            before = 1 + max(
                map(int, map(_parse_partition_value, batch_dirs)), default=-1
            )
        current_parts = []
        while before:
            parts = self._parts_ending_at(before - 1)
            current_parts += parts[:1]
            before = parts[0].first if parts else before - 1
        return current_parts

    def _rows(
        self, parts: Sequence[_CommittedPart], scan_filter: ScanFilter | None = None
    ) -> DataFrame:
        partition_dirs = [
            f"{part.folder}/date_string={date}"
            for part in parts
            for date in (part.dates & scan_filter.dates if scan_filter else part.dates)
        ]
        schema = f"{self.schema}, batch_id long, attempt string"
        df = read_partitions(self.spark, schema, self.path, partition_dirs)
        df = df.where(scan_filter.condition) if scan_filter else df
        if self.keys and len(parts) > 1:
            dedup_window = Window.partitionBy(*self.keys).orderBy(F.desc("batch_id"))
            df = df.withColumn("age", F.row_number().over(dedup_window)).where(
                "age = 1"
            )
        return df.selectExpr(*self.columns)

    def read(
        self, before: int | None = None, scan_filter: ScanFilter | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot just prior to batch ``before``.

        A ``scan_filter`` prunes partitions to its dates and pushes its condition down to the scan.
        """
        return self._rows(self._current(before), scan_filter)

    def batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by a single batch."""
        return self._rows(
            [min(p for p in self._parts_ending_at(batch_id) if p.first == batch_id)]
        )

    def compact(self) -> list[str]:
        """Merge the batches written since the last compaction and return the obsolete directories.

        Older history is not rewritten, nor is the latest batch, which may still be replayed.
        """
        uncompacted = list(
            takewhile(lambda part: part.first == part.last, self._current()[1:])
        )
        if len(uncompacted) > 1:
            self.write(
                self._rows(uncompacted),
                uncompacted[0].last,
                since=uncompacted[-1].first,
            )
        return sorted(
            set(self._finished("*")) - {part.folder for part in self._current()}
        )


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
