"""Column expressions for banded bit-parallel edit distance (Hyyrö, 2003) and a cheap lower bound."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.llm.expressions import split_chars, indices, let

# The band of 2 * max_edits + 1 diagonals, plus a carry bit, must fit in a signed 64-bit integer.
MAX_SUPPORTED_EDITS = 30


def within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Check whether the Levenshtein distance between two strings is at most ``max_edits``.

    The dynamic programming matrix is computed one column at a time. Each column is stored as two
    bit vectors, flagging cells whose vertical delta is +1 (``up``) or -1 (``down``). The vectors
    cover only the band within ``max_edits`` of the main diagonal and shift along it. ``edits``
    tracks the diagonal ending in the bottom-right cell. It never decreases, so the remaining
    columns are skipped once it exceeds ``max_edits``.
    """
    width = 2 * max_edits + 1
    band_mask = (1 << width) - 1
    padding_mask = (1 << max_edits) - 1

    def make_state(up: Column, down: Column, edits: Column) -> Column:
        fields = {"up": up, "down": down, "edits": edits}
        return F.struct(
            *[value.cast("long").alias(name) for name, value in fields.items()]
        )

    def bitwise_nor(a: Column, b: Column) -> Column:
        return F.bitwise_not(a.bitwiseOR(b)).bitwiseAND(band_mask)

    def compute_distance(row_chars: Column, col_chars: Column) -> Column:
        length_diff = F.size(row_chars) - F.size(col_chars)

        def advance(state: Column, col_idx: Column) -> Column:
            up, down = state["up"], state["down"]

            def compute_diag_zero(match_mask: Column) -> Column:
                carries = (match_mask.bitwiseAND(up) + up).bitwiseXOR(up)
                return (
                    carries.bitwiseOR(match_mask).bitwiseOR(down).bitwiseAND(band_mask)
                )

            def update_state(diag_zero: Column) -> Column:
                horiz_pos = down.bitwiseOR(bitwise_nor(diag_zero, up))
                shifted = F.shiftright(diag_zero, 1)
                edits = (
                    state["edits"] + 1 - F.bit_get(diag_zero, max_edits + length_diff)
                )
                new_up = diag_zero.bitwiseAND(up).bitwiseOR(
                    bitwise_nor(shifted, horiz_pos)
                )
                return make_state(new_up, shifted.bitwiseAND(horiz_pos), edits)

            diagonals = range(-max_edits, max_edits + 1)
            matches = [
                F.get(row_chars, col_idx + offset) == col_chars[col_idx]
                for offset in diagonals
            ]
            bits = [
                F.when(match, 1 << b).otherwise(0) for b, match in enumerate(matches)
            ]
            match_mask = reduce(Column.bitwiseOR, bits).cast("long")
            next_state = let(let(match_mask, compute_diag_zero), update_state)
            return F.when(state["edits"] > max_edits, state).otherwise(next_state)

        initial = make_state(
            F.lit(band_mask - padding_mask), F.lit(padding_mask), F.abs(length_diff)
        )
        return F.aggregate(
            indices(F.size(col_chars)), initial, advance, lambda acc: acc["edits"]
        )

    char_arrays = F.array(split_chars(left), split_chars(right))
    return (
        let(char_arrays, lambda pair: compute_distance(pair[0], pair[1])) <= max_edits
    )


def bigram_parity_signature(line: Column) -> Column:
    """Compute a 64-bit signature in which each character bigram toggles one bit.

    A single edit changes at most four bits.
    """

    def compute_signature(chars: Column) -> Column:
        def toggle_bit(acc: Column, i: Column) -> Column:
            bigram_hash = F.hash(chars[i], chars[i + 1])
            return acc.bitwiseXOR(
                F.call_function("shiftleft", F.lit(1).cast("long"), bigram_hash)
            )

        return F.aggregate(
            indices(F.size(chars) - 1), F.lit(0).cast("long"), toggle_bit
        )

    return let(split_chars(line), compute_signature)
