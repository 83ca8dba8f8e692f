"""Tick feed ingestion with deduplication, however late a duplicate arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.sources.batch_table import BatchTable
from tickloom.sources.files import repartition_by_date
from tickloom.sources.schemas import SCHEMAS, TICK_KEY, conform
from tickloom.sources.tables import union_all
from tickloom.streaming.jobs import TableJob, in_reach_of


def write_new_ticks(batch: DataFrame, batch_id: int, ticks: BatchTable) -> None:
    """Deduplicate ``batch`` and write the ticks that no earlier batch has stored.

    Duplicates share a timestamp, so only stored ticks in the batch's time ranges are compared.
    A single shuffle both co-locates duplicates, new or stored, and partitions rows for the write.
    """
    candidates = batch.withColumn("_new", F.lit(True))
    if batch_id:
        stored = ticks.read(batch_id, in_reach_of(batch, "time"))
        candidates = union_all(
            [candidates, stored.select(*TICK_KEY, F.lit(False).alias("_new"))]
        )
    row_num = F.row_number().over(
        Window.partitionBy(*TICK_KEY, "_task").orderBy("_new")
    )
    ranked = repartition_by_date(candidates, TICK_KEY).withColumn("_copy", row_num)
    ticks.write(ranked.where("_copy = 1 AND _new"), batch_id, gathered=True)


class TickIngest(TableJob):
    """Ingests the feed of one tick table, keeping all columns, organized by date and symbol."""

    def __init__(self, spark: SparkSession, root: str, feed: str) -> None:
        super().__init__(spark, root)
        self.feed = feed
        self.ticks = self.table(feed, SCHEMAS[feed].toDDL())

    def prepare(self, feed: DataFrame) -> DataFrame:
        return conform(feed, self.feed)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        write_new_ticks(batch, batch_id, self.ticks)

    def result(self) -> DataFrame:
        return self.ticks.read()
