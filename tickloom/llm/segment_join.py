"""Partition-based edit-distance semi-join of lines, using only DataFrame operations.

A line is split into ``max_edits`` + 1 segments, so any line within that many edits still contains
one of them near its original position. Every line is indexed by its segments and probes with the
substrings that could be segments of a line no longer than itself (Pass-Join; Li, Deng, Wang and
Feng, 2011). Lines that share a join key are verified in a semi-join, which emits no pairs.

The lines of a skewed key are salted into blocks and first compared only within their own block.
That matches nearly all of a large group of near-duplicates. If many lines remain unmatched (the
``stray`` column), as with lines from one template, the group is partitioned again. Removing the
shared segment and the group's common prefix and suffix keeps similar lines similar, so the same
scheme applies to the remaining text.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.vectors import array_literal
from tickloom.llm.edit_distance import bigram_parity_signature, within_edit_distance
from tickloom.llm.expressions import split_chars, let
from tickloom.llm.joins import JoinSide
from tickloom.runtime import checkpoint
from tickloom.sources.tables import union_all

# Approximate length of the remaining texts by the time a skewed group has split into small ones.
DISPERSED_LENGTH = 16


def explode_keys(df: DataFrame) -> DataFrame:
    """Explode the ``keys`` array into one row per non-null ``key``, with its ``probe`` index."""
    exploded = df.select("*", F.posexplode("keys").alias("probe", "key"))
    return exploded.where("key IS NOT NULL").drop("keys")


@dataclass(frozen=True)
class SegmentJoin:
    """Finds lines within ``max_edits`` of an earlier one, in blocks of about ``block_lines``."""

    max_edits: int
    block_lines: int

    def keys(self, text: Column, min_length: int = 0, *scope: Column) -> Column:
        """Return one join key per probe, null if the match would be shorter than ``min_length``."""

        def keys_for_length(length: Column) -> Column:
            def probe_key(probe: Column) -> Column:
                match_length, (start, size) = length - probe["cut"], self._span(
                    length, probe
                )
                segment = F.substring(text, start + 1, size)
                hashed = F.xxhash64(*scope, match_length, probe["part"], segment)
                return F.when(match_length >= min_length, hashed)

            return F.transform(self._probes(), probe_key)

        return let(F.length(text), keys_for_length)

    def shared_keys(self, probes: DataFrame, *aggregates: Column) -> DataFrame:
        """Return each ``key`` that has multiple ``members`` and is a segment of at least one."""
        indexed = F.bool_or(F.col("probe") <= self.max_edits).alias("indexed")
        keys = probes.groupBy("key").agg(
            F.count("*").alias("members"), indexed, *aggregates
        )
        return keys.where("indexed AND members > 1").drop("indexed")

    def near_an_earlier_line(self, entries: DataFrame, lines: DataFrame) -> DataFrame:
        """Return the ``place`` of each line within ``max_edits`` of an earlier one sharing a key.

        ``entries`` has ``key``, ``probe`` and ``place``; ``lines`` maps ``place`` to ``line``.
        """
        lines = lines.withColumn("pairs", bigram_parity_signature(F.col("line")))
        entries = checkpoint(entries.join(lines.hint("merge"), "place"))
        entries = entries.withColumns({"text": F.col("line"), "stray": F.lit(True)})
        match_dfs = []
        while entries is not None:
            new_matches, entries = self._settle(entries)
            match_dfs += new_matches
        return union_all(match_dfs).distinct()

    def matches(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Return each left ``place`` matching an earlier right line in its key and ``tile``."""
        condition = (
            F.expr("late.key = early.key AND late.tile = early.tile")
            & F.expr(f"bit_count(late.pairs ^ early.pairs) <= {4 * self.max_edits}")
            & F.expr("early.place < late.place")
            & within_edit_distance(
                F.col("late.line"), F.col("early.line"), self.max_edits
            )
        )
        matched = left.alias("late").join(
            right.alias("early").hint("merge"), condition, "left_semi"
        )
        # Spark's optimiser can fail on a union of bare checkpoints, so rebuild the struct on top.
        return checkpoint(matched.select("place.*").distinct()).select(
            F.struct("*").alias("place")
        )

    def _probes(self) -> Column:
        """List the probes as length difference ``cut``, segment index ``part`` and shift ``move``.

        A segment shifts by at most one position per preceding segment, and likewise from the end.
        The text's own segments come first.
        """
        edits = self.max_edits
        probes = [
            {"cut": delta, "part": segment, "move": shift}
            for delta in range(edits + 1)
            for segment in range(edits + 1)
            for shift in range(
                max(-segment, delta - edits + segment),
                min(segment, delta + edits - segment) + 1,
            )
        ]
        probes.sort(key=lambda probe: bool(probe["cut"] or probe["move"]))
        return array_literal(probes, "struct<cut: int, part: int, move: int>")

    def _span(self, length: Column, probe: Column) -> tuple[Column, Column]:
        """Return the zero-based start and the length of a probe's substring."""
        match_length = (length - probe["cut"]).cast("long")
        num_segments = self.max_edits + 1
        start, end = (
            (match_length * (probe["part"] + i) / num_segments).cast("int")
            for i in (0, 1)
        )
        return start + probe["move"], end - start

    def _settle(self, entries: DataFrame) -> tuple[list[DataFrame], DataFrame | None]:
        """Run one join round; return its matches and new entries for keys that need splitting."""
        blocks = entries.groupBy("key").agg(
            F.ceil(F.count("*") / self.block_lines).alias("across")
        )
        skewed_keys = JoinSide.of(blocks.where("across > 1"))
        salted = skewed_keys.join(entries, ["key"], "left")
        salted = salted.withColumn(
            "tile", F.expr("pmod(xxhash64(key, place), coalesce(across, 1))")
        )
        match_dfs = [self.matches(salted.where("stray"), salted)]
        if not skewed_keys.count:
            return match_dfs, None

        members = checkpoint(self._remainders(salted.where("across > 1"), match_dfs[0]))
        groups = JoinSide.of(_summarize_key_groups(members).where("strays > 0"))
        if not groups.count:
            return match_dfs, None

        members = groups.join(members, ["key"])
        many_unmatched = F.col("strays") > self.block_lines
        probes = self._finer_probes(members.where(many_unmatched))
        aggregates = F.min("parent").alias("parent"), F.count_if("stray").alias(
            "strays"
        )
        keys = checkpoint(self.shared_keys(probes, *aggregates).where("strays > 0"))
        costs = keys.groupBy(F.col("parent").alias("key")).agg(
            F.sum(_candidate_pair_count()).alias("finer_pairs")
        )
        group_costs = groups.rows.join(costs, "key", "left").fillna(0, "finer_pairs")
        unsplit_keys = JoinSide.of(
            group_costs.where(~(many_unmatched & self._pays_to_partition())).select(
                "key"
            )
        )
        if unsplit_keys.count:
            match_dfs.append(
                self._meet_all_blocks(unsplit_keys.join(members, ["key"], "left_semi"))
            )

        child_keys = JoinSide.of(
            keys.join(unsplit_keys.rows.toDF("parent"), "parent", "left_anti").select(
                "key"
            )
        )
        if not child_keys.count:
            return match_dfs, None
        return match_dfs, checkpoint(
            child_keys.sparse_join(probes.drop("parent"), ["key"], "left_semi")
        )

    def _remainders(self, members: DataFrame, matched: DataFrame) -> DataFrame:
        """Remove the key's segment from each ``text`` and clear ``stray`` on matched rows."""
        start, size = self._span(F.length("text"), self._probes()[F.col("probe")])
        text = F.concat(F.left("text", start), F.substr("text", start + size + 1))
        flagged = members.join(
            matched.withColumn("settled", F.lit(True)), "place", "left"
        )
        flagged = flagged.withColumns(
            {"text": text, "stray": F.expr("stray AND settled IS NULL")}
        )
        return flagged.drop("probe", "settled").distinct()

    def _finer_probes(self, members: DataFrame) -> DataFrame:
        trimmed_text = F.expr(
            "substr(text, head + 1, length(text) - head - tail) AS text"
        )
        trimmed = members.select(
            F.expr("key AS parent"), "place", "line", "pairs", "stray", trimmed_text
        )
        return explode_keys(
            trimmed.withColumn("keys", self.keys(F.col("text"), 0, F.col("parent")))
        )

    def _pays_to_partition(self) -> Column:
        """Check whether splitting halves a group's candidate pairs or must pay off in later rounds.

        At worst, each round multiplies the entries by ``max_edits`` and shortens the texts by one
        segment. A group that is left unsplit therefore has a bounded number of unmatched lines.
        """
        growth = max(self.max_edits, 1)
        levels = F.log(F.col("longest") / DISPERSED_LENGTH + 1) / math.log(
            1 + 1 / growth
        )
        exceeds_bound = F.col("strays") > self.block_lines * F.pow(
            F.lit(growth), levels
        )
        can_shorten = F.col("shortest") > self.max_edits
        return (2 * F.col("finer_pairs") <= _candidate_pair_count()) | (
            exceeds_bound & can_shorten
        )

    def _meet_all_blocks(self, members: DataFrame) -> DataFrame:
        """Compare unmatched lines with every block of their key.

        Tiles are numbered in row-major order, with one row per block of unmatched lines and one
        column per block of all lines.
        """
        members = members.withColumn("down", F.ceil(F.col("strays") / self.block_lines))
        row_start = F.expr("pmod(xxhash64(place), down) * across")
        row_tiles = F.sequence(row_start, row_start + F.col("across") - 1)
        column_tiles = F.expr("sequence(tile, down * across - 1, across)")
        unmatched = members.where("stray").withColumn("tile", F.explode(row_tiles))
        return self.matches(
            unmatched, members.withColumn("tile", F.explode(column_tiles))
        )


def _candidate_pair_count() -> Column:
    return F.expr("double(strays) * members")


def _summarize_key_groups(members: DataFrame) -> DataFrame:
    """Aggregate row counts (``members``), unmatched counts (``strays``) and text lengths per key.

    ``head`` and ``tail`` are the lengths of the common prefix and suffix. ``shortest`` and
    ``longest`` are the minimum and maximum length of the text between them.
    """

    def common_prefix_length(text: Column) -> Column:
        is_equal = F.zip_with(
            split_chars(F.min(text)), split_chars(F.max(text)), lambda a, b: a == b
        )
        with_sentinel = F.array_append(
            F.transform(is_equal, lambda x: x.eqNullSafe(True)), False
        )
        return F.array_position(with_sentinel, False).cast("int") - 1

    groups = members.groupBy("key").agg(
        F.count("*").alias("members"),
        F.count_if("stray").alias("strays"),
        common_prefix_length(F.col("text")).alias("head"),
        common_prefix_length(F.reverse("text")).alias("tail"),
        F.min(F.length("text")).alias("shortest"),
        F.max(F.length("text")).alias("longest"),
    )
    trimmed_lengths = {
        name: F.expr(f"{name} - head - tail") for name in ("shortest", "longest")
    }
    return groups.withColumn(
        "tail", F.expr("least(tail, shortest - head)")
    ).withColumns(trimmed_lengths)
