"""Exact deduplication by a tree merge of sorted digest runs.

Each batch of documents becomes a sorted run of digests. Runs are assigned to nodes numbered in base
``radix``. In each shuffle, nodes whose numbers differ in one digit exchange slices of their runs,
and each node merges the slices it receives, keeping one entry per text. For each digest range this
forms a binomial tree rooted at the node that owns the range. All trees are reduced concurrently, so
load stays balanced across nodes, and even a text with a billion duplicates takes at most one entry
per run.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import mix64
from tickloom.llm.documents import select_texts
from tickloom.llm.joins import JoinSide, join_group_summaries
from tickloom.runtime import checkpoint, get_parallelism

# Layout of a run entry. Fields are big-endian, so a bytewise sort orders entries field by field.
ENTRY_DTYPE = np.dtype(
    [
        ("digest", "V32"),
        ("check", ">i8"),
        ("unnamed", "u1"),
        ("rank", ">u8"),
        ("row", ">i8"),
        ("copies", ">i8"),
    ]
)
RUNS_SCHEMA = "node long, run binary"
SURVIVORS_SCHEMA = "digest binary, keep_id long, keep_row long, group_size long"
# XORing an id with its mask gives an unsigned rank that is lowest for the row to keep.
RANK_XOR_MASKS = {"smallest": np.uint64(1 << 63), "largest": np.uint64((1 << 63) - 1)}


class DigestCollision(RuntimeError):
    """Raised when two different texts have the same digest, rather than dropping one of them."""


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of ``text`` as 32 bytes."""
    return F.unhex(F.sha2(text, 256))


def find_exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    fan_in: int = 8,
    node_entries: int = 500_000,
) -> DataFrame:
    """Group identical texts and flag the row with the smallest or largest id in each group as kept.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the text's
    SHA-256 as ``digest``. Exactly one row per text is kept, even if that row is duplicated. A row
    with a null id is kept only if every id in its group is null. Null and empty texts are equal.

    Each merge verifies equal digests against an independent hash, and the texts in each group are
    compared at the end; a mismatch raises ``DigestCollision``. Each node merges runs from at most
    ``fan_in`` nodes and holds up to about ``node_entries`` entries.
    """
    if keep not in RANK_XOR_MASKS or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2")
    hashed = select_texts(docs).withColumn("digest", sha256(F.col("text")))
    row_id = F.monotonically_increasing_id().alias("row")
    checksum = F.xxhash64("text").alias("check")
    digests = checkpoint(hashed.select("doc_id", "digest", checksum, row_id))

    nodes = max(
        2, get_parallelism(docs.sparkSession), math.ceil(digests.count() / node_entries)
    )
    survivors = checkpoint(
        _tree_merge_digests(digests, nodes, fan_in, RANK_XOR_MASKS[keep])
    )
    _check_digest_collisions(hashed, survivors)

    is_kept = (F.col("row") == F.col("keep_row")).alias("kept")
    joined = join_group_summaries(digests, survivors, ["digest"], "group_size")
    return joined.select("doc_id", "keep_id", "group_size", is_kept, "digest")


def _tree_merge_digests(
    digests: DataFrame, nodes: int, fan_in: int, rank_mask: np.uint64
) -> DataFrame:
    levels = math.ceil(math.log(nodes, fan_in))
    radix = math.ceil(nodes ** (1 / levels))
    nodes = radix**levels
    leaf_partitioner, *partitioners = [
        partial(_partition_run, nodes, radix, radix**level) for level in range(levels)
    ][::-1]

    def build_leaf_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            entries = _build_entries(batch, rank_mask)
            node = int(mix64(entries["row"][:1].astype(np.uint64))[0]) % nodes
            yield from leaf_partitioner(
                node, _deduplicate_entries(entries)
            ).to_batches()

    def make_merge_fn(partitioner: partial):
        def merge(runs: pa.Table) -> pa.Table:
            return partitioner(runs["node"][0].as_py(), _merge_runs(runs))

        return merge

    def merge_at_root(runs: pa.Table) -> pa.Table:
        return _to_survivors_table(_merge_runs(runs), rank_mask)

    runs = digests.mapInArrow(build_leaf_runs, RUNS_SCHEMA)
    for partitioner in partitioners:
        runs = runs.groupBy("node").applyInArrow(
            make_merge_fn(partitioner), RUNS_SCHEMA
        )
    return runs.groupBy("node").applyInArrow(merge_at_root, SURVIVORS_SCHEMA)


def _build_entries(batch: pa.RecordBatch, rank_mask: np.uint64) -> np.ndarray:
    entries = np.empty(batch.num_rows, ENTRY_DTYPE)
    entries["digest"] = np.frombuffer(b"".join(batch["digest"].to_pylist()), "V32")
    entries["check"] = batch["check"].to_numpy()
    entries["unnamed"] = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
    entries["rank"] = (
        batch["doc_id"].fill_null(0).to_numpy().view(np.uint64) ^ rank_mask
    )
    entries["row"] = batch["row"].to_numpy()
    entries["copies"] = 1
    return entries


def _merge_runs(runs: pa.Table) -> np.ndarray:
    return _deduplicate_entries(
        np.frombuffer(b"".join(runs["run"].to_pylist()), ENTRY_DTYPE)
    )


def _deduplicate_entries(entries: np.ndarray) -> np.ndarray:
    """Return a sorted run of the first-ranked entry per digest, with ``copies`` summed per digest."""
    # NumPy's stable sort is Timsort here, which detects and merges presorted runs in its input.
    entries = np.sort(entries.view(f"S{ENTRY_DTYPE.itemsize}"), kind="stable").view(
        ENTRY_DTYPE
    )
    same_digest = entries["digest"][1:] == entries["digest"][:-1]
    if np.any(same_digest & (entries["check"][1:] != entries["check"][:-1])):
        raise DigestCollision("different texts share a digest")
    group_starts = np.flatnonzero(np.concatenate([[True], ~same_digest]))
    run = entries[group_starts]
    run["copies"] = np.add.reduceat(entries["copies"], group_starts)
    return run


def _partition_run(
    nodes: int, radix: int, place: int, node: int, run: np.ndarray
) -> pa.Table:
    """Range-partition a run across the nodes that differ from ``node`` only in the ``place`` digit."""
    prefixes = run["digest"].copy().view(">u4")[::8].astype(np.int64)
    digits, starts = np.unique(
        (prefixes * nodes >> 32) // place % radix, return_index=True
    )
    slices = [part.tobytes() for part in np.split(run, starts[1:])]
    return pa.table(
        {"node": node + (digits - node // place % radix) * place, "run": slices}
    )


def _to_survivors_table(run: np.ndarray, rank_mask: np.uint64) -> pa.Table:
    return pa.table(
        {
            "digest": pa.array(run["digest"].tolist(), pa.binary()),
            "keep_id": pa.array(
                (run["rank"] ^ rank_mask).view(np.int64), mask=run["unnamed"] == 1
            ),
            "keep_row": run["row"].astype(np.int64),
            "group_size": run["copies"].astype(np.int64),
        }
    )


def _check_digest_collisions(hashed: DataFrame, survivors: DataFrame) -> None:
    duplicate_digests = JoinSide.of(survivors.where("group_size > 1").select("digest"))
    duplicate_texts = duplicate_digests.sparse_join(
        hashed.select("digest", "text"), ["digest"], "left_semi"
    )
    if duplicate_texts.distinct().count() != duplicate_digests.count:
        raise DigestCollision("different texts share a digest")
