"""Fill-in-the-middle (FIM) examples (Bavarian et al., 2022): move a text's middle span to the end.

Each text is split at two positions derived from a hash of its id, so the output is deterministic
across runs and retries. ``text_units`` locates the splits in the raw bytes. No shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.filters import any_of
from tickloom.llm.arrays import chunk_text_batches
from tickloom.llm.documents import select_texts
from tickloom.llm.text_units import UNIT_END_FINDERS, TextUnits

PARTS = ("prefix", "middle", "suffix")
# Part order for each FIM format. A third format, "plain", leaves the text unchanged.
FIM_FORMATS = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}


@dataclass(frozen=True)
class Sentinels:
    """Sentinel tokens that precede the prefix, middle and suffix.

    Sentinels must not contain or overlap each other, or the parts could not be parsed back out.
    """

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    def __post_init__(self) -> None:
        tokens = list(vars(self).values())
        is_nested = any(inner in outer for inner, outer in permutations(tokens, 2))
        suffixes = [token[start:] for token in tokens for start in range(1, len(token))]
        if is_nested or any(
            token.startswith(suffix) for token, suffix in product(tokens, suffixes)
        ):
            raise ValueError("sentinels must not hold or overlap each other")


def apply_fill_in_middle(
    docs: DataFrame,
    unit: str = "code_point",
    percent: int = 90,
    spm_percent: int = 20,
    seed: int = 1,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Apply FIM to ``percent`` of the texts, using suffix-first order for ``spm_percent`` of those.

    Texts are split on unit boundaries (code points, words or lines); any part may be empty. Returns
    one row per input row: ``doc_id``, ``form``, the transformed ``text``, ``n_units``, and
    ``prefix_units`` and ``middle_units``, which are null for the plain format.

    A null or empty text yields a plain empty text, and a text containing a sentinel stays plain.
    Rows with the same id get the same random draws, as do all rows with a null id.
    """
    if unit not in UNIT_END_FINDERS or not (
        0 <= percent <= 100 and 0 <= spm_percent <= 100
    ):
        raise ValueError(
            f"give percentages, and a unit from {', '.join(UNIT_END_FINDERS)}"
        )
    tokens, text = vars(sentinels), F.col("text")
    split_draw_a, split_draw_b, fim_draw, spm_draw = _random_draws(seed)
    is_ineligible = any_of([text == "", *map(text.contains, tokens.values())])
    form = F.when(is_ineligible | (fim_draw % 100 >= percent), "plain")
    form = form.when(spm_draw % 100 < spm_percent, "spm").otherwise("psm")
    draws_df = select_texts(docs).withColumns(
        {"form": form, "one": split_draw_a, "other": split_draw_b}
    )

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            units, text_type = TextUnits(chunk["text"], unit), chunk["text"].type
            draws = np.stack([chunk["one"].to_numpy(), chunk["other"].to_numpy()])
            start, end = np.sort(draws % (units.counts + 1), axis=0)
            sizes = {
                "n_units": units.counts,
                "prefix_units": start,
                "middle_units": end - start,
            }
            parts = {
                name: part.cast(text_type)
                for name, part in zip(PARTS, units.cut(start, end))
            }
            passthrough = {name: chunk[name] for name in ("doc_id", "form")}
            yield pa.record_batch(passthrough | sizes | parts)

    size_fields = "n_units long, prefix_units long, middle_units long"
    schema = f"doc_id long, form string, {size_fields}, prefix string, middle string, suffix string"
    text_by_format = {
        name: F.concat(
            *(piece for part in order for piece in (F.lit(tokens[part]), part))
        )
        for name, order in FIM_FORMATS.items()
    }
    is_fim = F.col("form") != "plain"
    return draws_df.mapInArrow(split_texts, schema).select(
        "doc_id",
        "form",
        _value_by_format(text_by_format, plain=F.concat(*PARTS)).alias("text"),
        "n_units",
        *(
            F.when(is_fim, F.col(name)).alias(name)
            for name in ("prefix_units", "middle_units")
        ),
    )


def reconstruct_text(sentinels: Sentinels = Sentinels()) -> Column:
    """Reconstruct the input of ``apply_fill_in_middle`` using only ``text`` and ``form``."""
    tokens = vars(sentinels)

    def reassemble(order: tuple[str, ...]) -> Column:
        parts = {part: F.substring_index("text", tokens[part], -1) for part in order}
        for part, next_part in zip(order, order[1:]):
            parts[part] = F.substring_index(parts[part], tokens[next_part], 1)
        return F.concat(*map(parts.get, PARTS))

    return _value_by_format(
        {name: reassemble(order) for name, order in FIM_FORMATS.items()},
        plain=F.col("text"),
    )


def _random_draws(seed: int) -> list[Column]:
    """Return four 32-bit integers from the leading bytes of the SHA-256 of ``<seed>:<doc_id>``."""
    digest = F.sha2(F.concat_ws("", F.lit(f"{seed}:"), "doc_id"), 256)
    return [
        F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)
    ]


def _value_by_format(values: dict[str, Column], plain: Column) -> Column:
    return F.coalesce(
        *(F.when(F.col("form") == name, v) for name, v in values.items()), plain
    )
