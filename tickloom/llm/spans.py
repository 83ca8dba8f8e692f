"""Extract validated spans from texts, using only column expressions.

A text is represented as an array of parts, each either a value of some ``kind`` or plain ``text``.
A pattern is tried at every position, so an invalid candidate never hides one that overlaps it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.llm.expressions import let

Test = Callable[[Column], Column]


def part(kind: Column | str | None, text: Column) -> Column:
    """Build a part struct; a null ``kind`` means plain text."""
    return F.struct(F.lit(kind).cast("string").alias("kind"), text.alias("text"))


def split_on_matches(
    parts: Column, kind: str, pattern: str, is_valid: Test, open_ended: bool
) -> Column:
    """Split the plain-text ``parts`` around valid matches of ``pattern``, leftmost first.

    An ``open_ended`` match is also tried without its trailing space- or hyphen-separated groups.
    """

    def validate_match(match: Column) -> Column:
        if not open_ended:
            return F.when(is_valid(match), match)
        prefixes = F.filter(
            _match_prefixes(match), lambda x: x.rlike(f"^(?:{pattern})$")
        )
        return F.get(F.filter(prefixes, lambda x: is_valid(x)), 0)

    def build_candidate(piece: Column, value: Column) -> Column:
        return F.struct(
            piece.alias("piece"), F.coalesce(value, F.lit("")).alias("value")
        )

    def split_part(input_part: Column) -> Column:
        # Every piece begins with a candidate, except possibly the first.
        pieces = F.split(input_part["text"], f"(?={pattern})")
        matches = F.regexp_extract_all(input_part["text"], F.lit(f"(?=({pattern}))"), 1)
        values = F.transform(matches, validate_match)
        candidates = F.reverse(
            F.zip_with(F.reverse(pieces), F.reverse(values), build_candidate)
        )
        has_candidate = input_part["kind"].isNull() & input_part["text"].rlike(pattern)
        new_parts = let(candidates, lambda bound: _build_parts(bound, kind))
        return F.when(has_candidate, new_parts).otherwise(F.array(input_part))

    return F.flatten(F.transform(parts, split_part))


def _match_prefixes(match: Column) -> Column:
    """Return the match and its prefixes that end at a group boundary, longest first."""

    def join_prefixes(groups: Column) -> Column:
        counts = F.sequence(F.size(groups), F.lit(1))
        return F.transform(
            counts, lambda count: F.array_join(F.slice(groups, 1, count), "")
        )

    return let(F.split(match, "(?=[ -])"), join_prefixes)


def _build_parts(candidates: Column, kind: str) -> Column:
    """Return each accepted value, followed by the text up to the next one as one plain part."""

    def boundary_index(covered: Column, i: Column) -> Column:
        return F.when((i == 0) | (covered == 0) & (candidates[i]["value"] != ""), i)

    def parts_in_range(start: Column, end: Column) -> Column:
        text = F.array_join(F.slice(candidates, start + 1, end - start)["piece"], "")
        value = candidates[start]["value"]
        parts = F.array(
            part(kind, value), part(None, F.substr(text, F.length(value) + 1))
        )
        return F.filter(parts, lambda x: x["text"] != "")

    def split_at_boundaries(starts: Column) -> Column:
        ends = F.array_append(F.slice(starts, 2, F.size(starts)), F.size(candidates))
        return F.flatten(F.zip_with(starts, ends, parts_in_range))

    return let(
        F.array_compact(F.transform(_covered_lengths(candidates), boundary_index)),
        split_at_boundaries,
    )


def _covered_lengths(candidates: Column) -> Column:
    """Count the characters from each candidate's start that an earlier accepted value covers."""

    def build_state(covered: Column, log: Column) -> Column:
        return F.struct(covered.alias("covered"), log.alias("log"))

    def update_state(acc: Column, candidate: Column) -> Column:
        remaining = F.when(acc["covered"] > 0, acc["covered"]).otherwise(
            F.length(candidate["value"])
        )
        # Accumulate into a string, which is much cheaper to append to than an array.
        log = F.concat_ws(" ", acc["log"], acc["covered"])
        return build_state(
            F.greatest(remaining - F.length(candidate["piece"]), F.lit(0)), log
        )

    log = F.aggregate(
        candidates,
        build_state(F.lit(0), F.lit("")),
        update_state,
        lambda acc: acc["log"],
    )
    has_overlap = F.exists(
        candidates, lambda x: F.length(x["value"]) > F.length(x["piece"])
    )
    zeros = F.array_repeat(F.lit(0), F.size(candidates))
    return F.when(has_overlap, F.split(F.ltrim(log), " ").cast("array<int>")).otherwise(
        zeros
    )
