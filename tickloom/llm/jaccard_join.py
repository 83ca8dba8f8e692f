"""Exact Jaccard similarity self-join over word shingle sets, using set-relation skipping.

1. Documents with identical sets are collapsed into one node.
2. Each set's prefix (its rarest tokens) goes into an inverted index. Similar sets always share a
   posting list, plus one more for each token the prefixes are extended by. A set in too few shared
   lists, such as one that only quotes a passage, cannot have a match and is pruned.
3. Posting lists with the same minimum node are merged and partitioned by set size into cells, so a
   set is shuffled a few times instead of once per token. Only texts of cell members are shuffled.
4. Cells are split into bounded-size blocks, which tasks join with ``set_skipping``. Every block
   also contains its cell's pivot. Sets connected to the pivot need not be compared with each other;
   only the rest are then joined against the cell's remaining blocks, once per block pair.
5. Tasks emit one edge per set instead of all pairs, and the edges yield the connected components.

Hashes are compared in place of values. Two given shingles collide with probability 2 ** -54, which
would change one overlap by one; two cells with the same pivot collide with probability 2 ** -64.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    release_memory,
    chunk_text_batches,
)
from tickloom.llm.components import connected_components
from tickloom.llm.documents import (
    select_keyed_rows,
    select_keyed_texts,
    exclude_documents,
)
from tickloom.llm.expressions import indices
from tickloom.llm.joins import JoinSide, join_group_summaries
from tickloom.llm.set_skipping import link_sets, prefix_length
from tickloom.llm.shingles import (
    SHINGLE_BATCH_BYTES,
    compute_frequency_classes,
    build_shingle_sets,
)
from tickloom.runtime import checkpoint, get_parallelism

SetBuilder = Callable[[pa.Array], list[np.ndarray]]
TileJoin = Callable[[DataFrame], DataFrame]

# Fixed load per set on top of its token count, so that blocks of small sets are bounded too.
LOAD_PER_SET = 256
# Blocks joined pairwise are larger by this factor, since each is replicated per partner block.
PAIRED_BLOCK_FACTOR = 2
# A prefix is extended by one token for every this many tokens in its set.
TOKENS_PER_EXTRA = 40


def find_similar_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_load: int = 1 << 19,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: ``doc``, ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id in the connected component), ``component_size`` in rows, and ``keep``, which is true
    for the document with that id. Null texts and texts without words match nothing. Null ids sort
    last, and duplicate ids are ordered by text hash. Duplicate rows are treated as one document.

    ``earlier`` optionally provides each document's ``text`` before cleaning, keyed by ``doc``. The
    document then gets the edges of both versions.

    ``block_load`` caps the tokens per block, and thus task memory. It does not affect the result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError("shingle_words must be positive, and threshold in (0, 1]")
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    corpus = select_keyed_texts(docs).withColumn("current", F.lit(True))
    if earlier is not None:
        corpus = corpus.union(earlier.select("doc", "text", F.lit(False)))
    frequency_classes = docs.sparkSession.sparkContext.broadcast(
        compute_frequency_classes(corpus, shingle_words)
    )

    def build_sets(batch: pa.Array) -> list[np.ndarray]:
        return build_shingle_sets(batch, shingle_words, frequency_classes.value)

    profiles = _build_set_profiles(corpus, build_sets, exact_threshold)
    groups = profiles.where("size > 0").groupBy("digest")
    groups = groups.agg(F.min("row").alias("node"), F.count("*").alias("copies"))
    duplicate_sets = JoinSide.of(groups.where("copies > 1").drop("copies"))
    rows = duplicate_sets.join(profiles, ["digest"], "left").withColumn(
        "node", F.coalesce("node", "row")
    )
    nodes = rows.where("node = row")

    members = checkpoint(_assign_cells(nodes, exact_threshold))
    texts = _fetch_member_texts(corpus, nodes, members)
    edges = _find_edges(
        members, texts, partial(_join_tiles, build_sets, exact_threshold), block_load
    )
    if earlier is not None:
        version_edges = (
            rows.where("size > 0").groupBy("doc").agg(F.max("node"), F.min("node"))
        )
        edges = checkpoint(
            edges.union(version_edges.drop("doc")).where("node != other")
        )
    roots = JoinSide.of(connected_components(edges))

    rows = roots.join(
        rows.where("current").select("doc", "size", "node"), ["node"], "left"
    )
    rows = rows.withColumn("root", F.coalesce("root", "node"))
    sort_key = F.struct(F.isnull("doc.doc_id").alias("unnamed"), "doc")
    components = rows.groupBy("root").agg(
        F.min(sort_key)["doc"].alias("first"), F.count("*").alias("component_size")
    )
    components = JoinSide.of(components.where("component_size > 1"))
    first_doc = F.coalesce("first", "doc")
    return components.join(rows, ["root"], "left").select(
        "doc",
        "doc.doc_id",
        F.col("size").alias("n_shingles"),
        first_doc["doc_id"].alias("component_id"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
        (first_doc == F.col("doc")).alias("keep"),
    )


def drop_near_duplicates(docs: DataFrame, **similarity_options) -> DataFrame:
    """Return the first document of each component unchanged, deduplicating repeated rows."""
    row_counts = (
        find_similar_components(docs, **similarity_options)
        .groupBy("doc", "keep")
        .count()
    )
    duplicates = checkpoint(row_counts.where("NOT keep OR count > 1"))
    unique_docs = exclude_documents(docs, duplicates)
    repeated_keys = JoinSide.of(duplicates.where("keep").select("doc"))
    if not repeated_keys.count:
        return unique_docs
    deduplicated = repeated_keys.sparse_join(
        select_keyed_rows(docs), ["doc"], "left_semi"
    ).dropDuplicates(["doc"])
    return unique_docs.union(deduplicated.select("original.*"))


def _build_set_profiles(
    corpus: DataFrame, sets_of: SetBuilder, threshold: Fraction
) -> DataFrame:
    """Assign each row an id and compute the size, digest and prefix of its shingle set."""

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches, SHINGLE_BATCH_BYTES):
            sets = sets_of(chunk["text"])
            prefixes = [
                tokens[
                    : prefix_length(len(tokens), threshold)
                    + len(tokens) // TOKENS_PER_EXTRA
                ]
                for tokens in sets
            ]
            columns = {
                "size": [len(tokens) for tokens in sets],
                "digest": [
                    hashlib.blake2b(tokens, digest_size=16).digest() for tokens in sets
                ],
                "prefix": to_list_array(
                    np.concatenate(prefixes), counts_to_offsets([*map(len, prefixes)])
                ),
            }
            yield pa.record_batch(
                {"doc": chunk["doc"], "current": chunk["current"]} | columns
            )

    key_fields = "doc struct<doc_id: long, text_hash: long>, current boolean"
    profiles = corpus.mapInArrow(
        profile_batches, f"{key_fields}, size long, digest binary, prefix array<long>"
    )
    return checkpoint(profiles.withColumn("row", F.monotonically_increasing_id()))


def _assign_cells(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each cell's nodes with its pivot and load. Any two similar nodes share a cell."""
    postings = nodes.select(
        "node", "size", F.posexplode("prefix").alias("position", "token")
    )
    posting_lists = postings.groupBy("token").agg(
        F.min("node").alias("head"), F.count("*").alias("entries")
    )
    shared_postings = join_group_summaries(
        postings, checkpoint(posting_lists.where("entries > 1")), ["token"], "entries"
    )
    merged = shared_postings.groupBy("head", "node", "size").agg(
        F.min("position").alias("position"), F.count("*").alias("lists")
    )
    merged = merged.withColumn("lists", F.sum("lists").over(Window.partitionBy("node")))

    def size_band(size: Column) -> Column:
        return F.floor(
            F.log(F.greatest(size, F.lit(1))) / math.log(max(1 / threshold, 1.05))
        )

    # Assign each set to the size bands of the equal-sized or smaller sets it could still match.
    numerator, denominator = threshold.as_integer_ratio()
    min_size = F.expr(f"(size * {numerator} + {denominator - 1}) DIV {denominator}")
    max_size = F.expr(
        f"least(size, (size - position) * {numerator + denominator} DIV {numerator} - size)"
    )
    assignments = merged.where(
        (min_size <= max_size) & (F.col("lists") * TOKENS_PER_EXTRA > min_size)
    )
    assignments = assignments.withColumn(
        "band", F.explode(F.sequence(size_band(min_size), size_band(max_size)))
    )
    is_indexed = (max_size == F.col("size")) & (
        F.col("band") == size_band(F.col("size"))
    )
    assignments = assignments.select(
        F.xxhash64("head", "band").alias("cell"),
        "node",
        (F.col("size") + LOAD_PER_SET).alias("load"),
        is_indexed.alias("indexed"),
    )
    assignments = checkpoint(assignments)
    cells = assignments.groupBy("cell").agg(
        F.min("node").alias("pivot"),
        F.sum("load").alias("cell_load"),
        F.count("*").alias("members"),
        F.bool_or("indexed").alias("useful"),
        F.bit_xor(F.xxhash64("node")).alias("roster"),
    )
    # Deduplicate cells with identical members.
    cells = checkpoint(
        cells.where("useful AND members > 1").dropDuplicates(["pivot", "roster"])
    )
    members = join_group_summaries(assignments, cells, ["cell"], "members")
    return members.select("cell", "node", "load", "pivot", "cell_load")


def _fetch_member_texts(
    corpus: DataFrame, nodes: DataFrame, members: DataFrame
) -> DataFrame:
    """Fetch each cell member's text, which is shuffled instead of its set, at half the size."""
    member_keys = JoinSide.of(
        nodes.select("node", "doc", "current").join(members, "node", "left_semi")
    )
    # Duplicate input rows would otherwise yield the same text more than once.
    texts = (
        member_keys.sparse_join(corpus, ["doc", "current"])
        .select("node", "text")
        .distinct()
    )
    return checkpoint(texts).hint("merge")


def _find_edges(
    members: DataFrame, texts: DataFrame, join_tiles: TileJoin, block_load: int
) -> DataFrame:
    """Return edges with the same connected components as the full similarity graph."""
    total_load, max_cell_load = (
        members.agg(F.sum("load"), F.max("cell_load")).fillna(0).first()
    )
    members = members.withColumn("blocks", F.ceil(F.col("cell_load") / block_load))
    needs_replication = F.expr("node = pivot AND blocks > 1")
    block_rows = (
        members.where(~needs_replication)
        .join(texts, "node")
        .withColumn("block", _block_id("blocks"))
    )
    if max_cell_load > block_load:
        block_rows = block_rows.union(
            _replicate_pivots(members.where(needs_replication).join(texts, "node"))
        )
    # Most cells are tiny, so blocks are grouped into tiles of roughly one block's load.
    num_tiles = max(
        4 * get_parallelism(members.sparkSession), math.ceil(total_load / block_load)
    )
    tile_id = F.pmod(F.xxhash64("cell", "block"), F.lit(num_tiles))
    block_labels = join_tiles(
        block_rows.withColumns(
            {"tile": tile_id, "side": F.lit(False), "label": F.col("node")}
        )
    )
    edges = block_labels.selectExpr("node", "label AS other")
    if max_cell_load <= block_load:
        return edges

    split_members = members.where("blocks > 1 AND node != pivot").join(
        block_labels, ["cell", "node", "pivot"]
    )
    pair_tiles = _build_block_pair_tiles(
        checkpoint(split_members), texts, PAIRED_BLOCK_FACTOR * block_load
    )
    return (
        edges
        if pair_tiles is None
        else edges.union(join_tiles(pair_tiles).select("node", "label"))
    )


def _block_id(num_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(num_blocks_col))


def _replicate_pivots(pivots: DataFrame) -> DataFrame:
    """Replicate each pivot to its cell's blocks in two stages, so no task makes all the copies."""
    fanout = F.ceil(F.sqrt("blocks"))
    replicas = pivots.withColumn("block", F.explode(indices(fanout)))
    replicas = replicas.repartition(
        get_parallelism(pivots.sparkSession), "cell", "block"
    )
    return replicas.withColumn(
        "block", F.explode(F.sequence("block", F.col("blocks") - 1, fanout))
    )


def _build_block_pair_tiles(
    split_members: DataFrame, texts: DataFrame, block_load: int
) -> DataFrame | None:
    """Build tiles that compare each unsettled node with the rest of its cell exactly once.

    A node is settled if it is connected to its pivot. Unsettled nodes fill a cell's first blocks
    and settled nodes the rest. Each unsettled block gets a self-join tile, plus a two-sided tile
    with each later block.
    """

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, F.col("load")).otherwise(0)) / block_load)

    is_settled = F.col("settled")
    unsettled_blocks = F.col("stray_blocks")
    cells = split_members.groupBy("cell").agg(
        count_blocks(~is_settled).alias("stray_blocks"),
        count_blocks(is_settled).alias("settled_blocks"),
    )
    cells = JoinSide.of(cells.where(unsettled_blocks > 0))
    if not cells.count:
        return None
    own_block = F.when(
        is_settled, unsettled_blocks + _block_id("settled_blocks")
    ).otherwise(_block_id("stray_blocks"))
    num_partners = F.when(is_settled, unsettled_blocks).otherwise(
        unsettled_blocks + F.col("settled_blocks")
    )
    member_texts = cells.join(split_members, ["cell"]).join(texts, "node")
    return member_texts.withColumn(
        "partner", F.explode(indices(num_partners))
    ).withColumns(
        {
            "tile": F.xxhash64(
                "cell", F.least(own_block, "partner"), F.greatest(own_block, "partner")
            ),
            "side": own_block > F.col("partner"),
            "label": F.when(is_settled, F.col("pivot")).otherwise(F.col("label")),
        }
    )


def _join_tiles(
    sets_of: SetBuilder, threshold: Fraction, placed: DataFrame
) -> DataFrame:
    """Run the similarity join within each tile.

    Each node is connected to its new ``label``, and also to its pivot if ``settled`` is true.
    """

    def join_tile(tile: pa.Table) -> pa.Table:
        nodes, first_rows, node_index = np.unique(
            tile["node"].to_numpy(), return_index=True, return_inverse=True
        )
        chunks = chunk_text_batches(
            tile.select(["text"]).take(first_rows).to_batches(), SHINGLE_BATCH_BYTES
        )
        sets = [tokens for chunk in chunks for tokens in sets_of(chunk["text"])]
        size_order = np.argsort([len(tokens) for tokens in sets], kind="stable")
        labels, sides = (
            tile[name].to_numpy()[first_rows] for name in ("label", "side")
        )
        sorted_sets = [sets[i] for i in size_order]
        labels[size_order] = link_sets(
            sorted_sets, labels[size_order], threshold, sides[size_order]
        )
        release_memory()
        pivots = tile["pivot"].to_numpy()
        pivot_index = np.searchsorted(nodes, pivots).clip(max=len(nodes) - 1)
        is_settled = (nodes[pivot_index] == pivots) & (
            labels[pivot_index] == labels[node_index]
        )
        passthrough = {name: tile[name] for name in ("cell", "node", "pivot")}
        return pa.table(
            passthrough | {"label": labels[node_index], "settled": is_settled}
        )

    schema = "cell long, node long, pivot long, label long, settled boolean"
    placed = placed.select("tile", "side", "cell", "node", "pivot", "label", "text")
    tiles = placed.repartition(get_parallelism(placed.sparkSession), "tile").groupBy(
        "tile"
    )
    return checkpoint(tiles.applyInArrow(join_tile, schema))
