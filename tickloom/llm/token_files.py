"""Token ids stored as Parquet list columns, laid out for selective reads.

``<path>/tokens`` holds one row per document, in shards sorted by ``doc_id``. Row groups and pages
have configured sizes and every page is indexed, so a filter on ``doc_id`` decodes only the pages
that contain those documents, and reading the counts never touches the ids. ``<path>/shards`` stores
each shard's offset in the global token stream. It is written last and acts as a completion marker.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.documents import select_texts
from tickloom.llm.tokenizing import map_token_ids
from tickloom.runtime import create_small_df
from tickloom.sources.files import read_existing

ENCODED_SCHEMA = "doc_id long, start_in_shard long, n_tokens long, ids array<int>"
TOKENS_SCHEMA = f"{ENCODED_SCHEMA}, shard int"
SHARDS_SCHEMA = "shard int, first_id long, last_id long, documents long, tokens long, shard_start long"


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet encoding and size settings for token files.

    Dictionary encoding suits the ids of natural text; delta encoding suits ids that are close to
    their neighbours. The other columns are ascending or small, and always use delta encoding.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_documents: int = 256
    compression: str = "zstd"

    def __post_init__(self) -> None:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError("encoding must be 'dictionary' or 'delta'")

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return Spark's Parquet writer options. Format version 2 enables delta encoding."""
        return {
            "compression": self.compression,
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_documents,
            "parquet.page.size.row.check.min": min(16, self.page_documents),
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    layout: TokenFileLayout = TokenFileLayout(),
) -> None:
    """Tokenize every text, append ``end_id``, and write a new token dataset at ``path``.

    A null or empty text yields only the end id. Null document ids sort first, rows that share an id
    are ordered by a hash of their text, and duplicate rows are kept. Texts are shuffled once; token
    ids are never shuffled. Fails if a dataset already exists at ``path``.
    """
    spark = docs.sparkSession
    sort_keys = ["doc_id", "text_hash", "origin"]
    # Using the input partition as the last sort key lets duplicates of one row span several shards.
    keyed = select_texts(docs).withColumns(
        {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    ordered = (
        keyed.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    encoded = map_token_ids(
        ordered, tokenizer_path, end_id, _with_start_offsets, ENCODED_SCHEMA
    )
    sharded = encoded.withColumn("shard", F.spark_partition_id())
    sharded.write.options(**layout.writer_options()).parquet(f"{path}/tokens")

    shard_stats = read_existing(spark, TOKENS_SCHEMA, f"{path}/tokens").groupBy("shard")
    shard_stats = shard_stats.agg(
        F.min("doc_id").alias("first_id"),
        F.max("doc_id").alias("last_id"),
        F.count("*").alias("documents"),
        F.sum("n_tokens").alias("tokens"),
    )
    shards, start = [], 0
    # Safe to collect: there is at most one shard per shuffle partition, regardless of input size.
    for shard in sorted(shard_stats.collect()):
        shards.append(shard.asDict() | {"shard_start": start})
        start += shard.tokens
    create_small_df(spark, shards, SHARDS_SCHEMA).coalesce(1).write.parquet(
        f"{path}/shards"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` or ``n_tokens`` and column pruning are pushed down to the Parquet reader.
    """
    shards = read_existing(spark, SHARDS_SCHEMA, f"{path}/shards").select(
        "shard", "shard_start"
    )
    tokens = read_existing(spark, TOKENS_SCHEMA, f"{path}/tokens").join(
        F.broadcast(shards), "shard"
    )
    start = (F.col("shard_start") + F.col("start_in_shard")).alias("start")
    return tokens.select("doc_id", start, "n_tokens", "ids")


def _with_start_offsets(
    encoded: Iterator[tuple[pa.Array, pa.ListArray]],
) -> Iterator[pa.RecordBatch]:
    tokens_written = 0
    for doc_ids, ids in encoded:
        offsets = tokens_written + ids.offsets.to_numpy().astype(np.int64)
        tokens_written = offsets[-1]
        columns = {
            "start_in_shard": offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": ids,
        }
        yield pa.record_batch({"doc_id": doc_ids} | columns)
