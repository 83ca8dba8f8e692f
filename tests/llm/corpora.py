"""Small test corpora and related helpers. All texts are synthetic."""

from __future__ import annotations

import random
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.runtime import create_small_df

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc",
    "original",
    "row",
    "node",
    "line",
    "words",
    "found",
    "count",
    "score",
    "_salt",
)
LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(
    seed: object, num_words: int, alphabet: str = "abcdefghklmnoprstu"
) -> str:
    """Generate seeded random text with words of two to eight characters."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def make_edge_case_documents() -> list[Document]:
    """Return null, empty, blank and very long texts, with null, negative and duplicate ids."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n "),
        (9004, generate_text("long", 30_000)),
        (None, generate_text("unnamed", 30)),
        (None, None),
        (9005, generate_text("repeated", 30)),
        (9005, generate_text("repeated", 30)),
        (9006, generate_text("one of two", 30)),
        (9006, generate_text("two of two", 30)),
        (-9007, "Ünïcödé 漢字 🙂 text"),
    ]


def frame(
    spark: SparkSession, rows: Sequence[tuple], schema: str, parts: int = 3
) -> DataFrame:
    column_names = [field.split()[0] for field in schema.split(", ")]
    records = [dict(zip(column_names, row, strict=True)) for row in rows]
    return create_small_df(spark, records, schema).repartition(parts)


def create_corpus_df(
    spark: SparkSession, rows: Sequence[Document], parts: int = 3
) -> DataFrame:
    """Create a documents DataFrame with extra columns that collide with internal column names."""
    docs = frame(spark, rows, "doc_id long, text string", parts)
    return docs.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def to_sorted_tuples(rows) -> list[tuple]:
    """Convert rows to sorted tuples, for comparing results that contain nulls and duplicates."""
    return sorted((tuple(row) for row in rows), key=repr)


def edit_distance(left: str, right: str) -> int:
    previous = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        current = [i]
        for j, b in enumerate(right, 1):
            current.append(
                min(previous[j] + 1, current[-1] + 1, previous[j - 1] + (a != b))
            )
        previous = current
    return previous[-1]


def has_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Pandas", "InArrow"))
