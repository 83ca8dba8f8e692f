"""Bin-pack tokenised documents into a small number of fixed-capacity sequences.

Only a histogram of piece lengths, with at most one entry per length, is collected to the driver.
``linear_grouping`` turns it into a lookup table that assigns the n-th piece of each length to a
sequence. Spark numbers the pieces of each length and joins them to that table, so the packing is
global although no task or process ever holds all pieces, or all pieces of one length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.arrays import to_list_array, ranges
from tickloom.llm.documents import select_texts
from tickloom.llm.linear_grouping import BinGroup, pack_histogram
from tickloom.llm.tokenizing import compute_checksums, map_token_ids
from tickloom.runtime import new_output_path, get_parallelism, create_small_df
from tickloom.sources.files import write_and_read

PIECES_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"
)
SLOTS_SCHEMA = "length long, first long, beyond long, first_sequence long, first_offset long, per_bin long"


@dataclass(frozen=True)
class PackingResult:
    """Each piece's token ids (``pieces``) and its ``sequence_id`` and ``offset`` (``placements``)."""

    pieces: DataFrame
    placements: DataFrame

    def sequences(self) -> DataFrame:
        """Return one row per ``sequence_id`` with its ``ids``, ``doc_ids`` and piece ``offsets``."""
        joined_df = self.placements.join(
            self.pieces.select("piece_id", "ids"), "piece_id"
        )
        sorted_parts = F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "ids"))
        ).alias("parts")
        grouped_df = joined_df.groupBy("sequence_id").agg(sorted_parts)
        return grouped_df.select(
            "sequence_id",
            F.flatten("parts.ids").alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 4096,
    large_share: float = 1 / 3,
    groups: int = 256,
) -> PackingResult:
    """Tokenise each text, append ``eos_id``, and pack into sequences of up to ``capacity`` tokens.

    Only documents longer than ``capacity`` are split, into full-length pieces and a remainder.
    ``placements`` has one row per piece: ``doc_id``, ``piece``, ``start`` within the document,
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` (both contiguous from 0), and a unique
    ``piece_id``. A null or empty text becomes one piece containing only ``eos_id``. Rows with null
    or duplicate document ids are all packed.

    Pieces longer than ``large_share`` of the capacity are rounded to at most ``groups`` sizes.
    """
    if capacity < 1 or groups < 1 or not 0 < large_share <= 1:
        raise ValueError(
            "capacity and groups must be positive, and large_share in (0, 1]"
        )
    spark = docs.sparkSession

    def split_batches(
        batches: Iterator[tuple[pa.Array, pa.ListArray]],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _split_into_pieces(doc_ids, token_ids, capacity)
            for doc_ids, token_ids in batches
        )

    pieces_df = map_token_ids(
        select_texts(docs), tokenizer_path, eos_id, split_batches, PIECES_SCHEMA
    )
    pieces_df = pieces_df.withColumn("piece_id", F.monotonically_increasing_id())
    pieces_df = write_and_read(pieces_df, new_output_path(spark, "pieces"))

    histogram = dict(pieces_df.groupBy("length").count().collect())
    bin_groups = pack_histogram(histogram, capacity, large_share, groups)
    slots_df = F.broadcast(
        create_small_df(spark, list(_iter_slots(bin_groups)), SLOTS_SCHEMA)
    )
    joined_df = _number_pieces_by_length(pieces_df.drop("ids")).join(slots_df, "length")
    placements_df = joined_df.where("number >= first AND number < beyond").selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "first_sequence + (number - first) DIV per_bin AS sequence_id",
        "first_offset + (number - first) % per_bin * length AS offset",
        "piece_id",
    )
    return PackingResult(pieces_df, placements_df)


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: pa.ListArray, capacity: int
) -> pa.RecordBatch:
    offsets = token_ids.offsets.to_numpy().astype(np.int64)
    counts = -(-np.diff(offsets) // capacity)
    doc_idx = np.repeat(np.arange(len(counts)), counts)
    piece_idx = ranges(np.zeros_like(counts), counts)
    piece_offsets = np.append(offsets[doc_idx] + piece_idx * capacity, offsets[-1])
    piece_tokens = to_list_array(token_ids.values, piece_offsets)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": np.diff(piece_offsets),
            "ids_crc32": compute_checksums(piece_tokens),
            "ids": piece_tokens,
        }
    )


def _iter_slots(bin_groups: list[BinGroup]) -> Iterator[dict]:
    """Yield lookup rows that map each range of same-length pieces to its sequences and offset."""
    assigned, sequence_id = Counter(), 0
    for num_bins, _, contents in bin_groups:
        offset = 0
        for length, per_bin in contents:
            first, assigned[length] = (
                assigned[length],
                assigned[length] + num_bins * per_bin,
            )
            placement = {
                "first_sequence": sequence_id,
                "first_offset": offset,
                "per_bin": per_bin,
            }
            yield {
                "length": length,
                "first": first,
                "beyond": assigned[length],
            } | placement
            offset += length * per_bin
        sequence_id += num_bins


def _number_pieces_by_length(pieces_df: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0, salting by ``lane`` as lengths may be skewed."""
    num_salts = 2 * get_parallelism(pieces_df.sparkSession)
    pieces_df = pieces_df.withColumn(
        "lane", F.pmod(F.xxhash64("piece_id"), F.lit(num_salts))
    )
    salt_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    offsets_df = (
        pieces_df.groupBy("length", "lane").count().withColumn("earlier", salt_offset)
    )
    local_index = (
        F.row_number().over(Window.partitionBy("length", "lane").orderBy("piece_id"))
        - 1
    )
    joined_df = pieces_df.join(offsets_df.hint("merge"), ["length", "lane"])
    return joined_df.withColumn("number", F.col("earlier") + local_index)
