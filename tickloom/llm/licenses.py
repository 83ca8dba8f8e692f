"""License detection with MinHash LSH over sliding windows, using only DataFrame operations.

Templates are split into chunks of one stride of word shingles. Documents are split into windows
two strides long and one stride apart, so a quoted chunk always falls within a single window.
Windows retrieve candidate chunks through MinHash bands. Each candidate gives an approximate
position for its template, which is then verified by computing the exact shingle containment.

Shingles that appear in no template cannot collide or add to containment, so they are filtered out
before hashing. This can only increase a window's similarity to a chunk. Windows with too few
remaining shingles to match any chunk, which covers nearly all ordinary prose, are never hashed.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.vectors import array_literal
from tickloom.llm.documents import select_keyed_texts, text_or_empty
from tickloom.llm.expressions import indices, let
from tickloom.llm.joins import JoinSide
from tickloom.llm.license_notices import build_template_rows
from tickloom.runtime import checkpoint, get_parallelism

# Tokenize a version number as one word, so that 2.0 matches 2 but 2.1 does not.
WORD_PATTERN = r"(\p{L}+|\p{N}+(?:\.0*[1-9]\d*)?)(?:(?<=\d)\.0+)?"
# Candidate positions have a resolution of one stride, or about 1/N of a long template's length.
POSITIONS_PER_LENGTH = 8
# Bin size, in words, for the range join that finds overlapping matches.
OVERLAP_CELL_WORDS = 64


@dataclass(frozen=True)
class BandingConfig:
    """LSH banding parameters that retrieve a chunk with probability at least ``recall``.

    The guarantee applies to any window containing ``min_containment`` of the chunk, regardless of
    its other content. Short chunks have lower similarity to a window, so they use fewer rows per
    band.
    """

    min_containment: float = 0.8
    recall: float = 0.9999
    stride: int = 8

    def __post_init__(self) -> None:
        if not (
            0 < self.min_containment <= 1 and 0 < self.recall < 1 and self.stride > 0
        ):
            raise ValueError(
                "min_containment and recall must be shares, and stride positive"
            )

    def least_shared(self, chunk_size: int) -> int:
        """Return the minimum number of shingles a matching window shares with a chunk."""
        return math.ceil(self.min_containment * chunk_size - 1e-9)

    def least_similarity(self, chunk_size: int) -> float:
        """Return the worst-case Jaccard similarity between a chunk and a matching window."""
        overlap = self.least_shared(chunk_size)
        return overlap / (2 * self.stride + chunk_size - overlap)

    @property
    def hashes(self) -> int:
        """The signature length that meets ``recall`` for every chunk size at one row per band."""
        min_similarity = min(map(self.least_similarity, range(1, self.stride + 1)))
        return math.ceil(math.log(1 - self.recall) / math.log(1 - min_similarity))

    def collision_probability(self, chunk_size: int, rows: int) -> float:
        return 1 - (1 - self.least_similarity(chunk_size) ** rows) ** (
            self.hashes // rows
        )

    def rows(self, chunk_size: int) -> int:
        """Return the most rows per band that still meet ``recall``, to minimize false positives."""
        row_counts = range(1, self.hashes + 1)
        return max(
            r
            for r in row_counts
            if self.collision_probability(chunk_size, r) >= self.recall
        )


def load_standard_templates(spark: SparkSession) -> DataFrame:
    """Load the built-in notices, tags and full texts as ``license``, ``text`` and ``required``."""
    schema = "struct<license: string, text: string, required: array<string>>"
    return spark.range(1, numPartitions=1).select(
        F.inline(array_literal(build_template_rows(), schema))
    )


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    banding: BandingConfig = BandingConfig(),
    shingle_words: int = 3,
) -> DataFrame:
    """Find the license notices and texts in every document.

    A template matches a span of about its own length that contains ``banding.min_containment`` of
    its distinct shingles. If it has an array of ``required`` phrases, such as its version, all of
    their shingles must appear near the expected positions. Case and punctuation are ignored. A
    match is suppressed if its midpoint falls within a stronger match, where strength is matched
    shingles minus missing shingles; ties keep both. Templates with a null license, or with fewer
    words than a shingle, never match.

    Returns one row per input row: ``doc_id``, the sorted ``licenses``, and ``matches``, which holds
    each template's best match as ``start`` and ``end`` word offsets, ``license``, ``containment``
    and ``shingles``. Both arrays are empty when nothing matches, including for null text.
    """
    templates = (
        load_standard_templates(docs.sparkSession) if templates is None else templates
    )
    template_shingles = checkpoint(
        _build_template_shingles(templates, shingle_words, banding.stride)
    )
    chunks = checkpoint(_build_template_chunks(template_shingles, banding))

    corpus = select_keyed_texts(docs)
    chunk_shingles = chunks.select(F.explode("members").alias("shingle"), "need")
    vocabulary = JoinSide.of(
        chunk_shingles.groupBy("shingle").agg(F.min("need").alias("need"))
    )
    shingles = _explode_shingles(corpus, shingle_words, banding.stride).drop("length")
    shingles = checkpoint(vocabulary.join(shingles, ["shingle"]))

    candidates = checkpoint(_retrieve_candidates(shingles, chunks, banding))
    matches = _verify_candidates(candidates, shingles, template_shingles, shingle_words)
    matches = checkpoint(
        matches.where(F.col("match.containment") >= banding.min_containment)
    )
    rank_key = F.struct("match.containment", -F.col("match.start"), -F.col("match.end"))
    best = (
        _suppress_weaker_matches(matches)
        .groupBy("doc", "template")
        .agg(F.max_by("match", rank_key).alias("best"))
    )
    doc_matches = JoinSide.of(
        best.groupBy("doc").agg(F.sort_array(F.collect_set("best")).alias("matches"))
    )

    matches = F.coalesce("matches", F.array())
    licenses = F.sort_array(F.array_distinct(matches["license"]))
    all_docs = doc_matches.join(corpus.select("doc"), ["doc"], "left")
    return all_docs.select(
        "doc.doc_id", licenses.alias("licenses"), matches.alias("matches")
    )


def _explode_shingles(texts: DataFrame, width: int, stride: int) -> DataFrame:
    """Return one row per ``shingle`` with its ``position``, ``block`` and the text's ``length``."""
    words = texts.withColumn(
        "words", F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 1)
    )
    words = words.withColumn("length", F.size("words") - width + 1).drop("text")
    exploded = words.withColumn("position", F.explode(indices(F.col("length"))))
    shingle = F.concat_ws(
        " ", *[F.col("words")[F.col("position") + i] for i in range(width)]
    )
    block = F.floor(F.col("position") / stride)
    return exploded.withColumns({"shingle": shingle, "block": block}).drop("words")


def _build_template_shingles(
    templates: DataFrame, width: int, stride: int
) -> DataFrame:
    """Return the shingles of each ``template``, with a ``required`` flag and its ``grain``.

    ``grain`` is the step size, in words, used when searching for the template.
    """
    required = F.col("required") if "required" in templates.columns else F.lit(None)
    labeled = templates.where(F.isnotnull("license")).select(
        "license",
        text_or_empty().alias("text"),
        required.cast("array<string>").alias("required"),
    )
    labeled = labeled.distinct().withColumn("template", F.xxhash64(*labeled.columns))
    phrases = labeled.select("template", F.explode("required").alias("text"))
    required_shingles = (
        _explode_shingles(phrases, width, stride)
        .select("template", "shingle")
        .distinct()
    )
    required_shingles = required_shingles.withColumn("required", F.lit(True))
    grain = stride * F.ceil(F.col("length") / (stride * POSITIONS_PER_LENGTH))
    shingles = _explode_shingles(labeled.drop("required"), width, stride).withColumn(
        "grain", grain
    )
    return shingles.join(required_shingles, ["template", "shingle"], "left")


def _build_template_chunks(
    template_shingles: DataFrame, banding: BandingConfig
) -> DataFrame:
    """Return each chunk's shingles (``members``), minimum overlap (``need``) and band ``rows``."""

    def lookup_by_size(func: Callable[[int], int]) -> Column:
        values = F.lit([func(size) for size in range(1, banding.stride + 1)])
        return F.element_at(values, F.size("members"))

    partitioned = template_shingles.repartition(
        get_parallelism(template_shingles.sparkSession), "template", "block"
    )
    chunks = partitioned.groupBy("template", "length", "grain", "block")
    chunks = chunks.agg(F.collect_set("shingle").alias("members"))
    min_overlap, band_rows = map(lookup_by_size, (banding.least_shared, banding.rows))
    return chunks.withColumns({"need": min_overlap, "rows": band_rows})


def _band_keys(shingles: Column, band_rows: Column, num_hashes: int) -> Column:
    """Compute a shingle set's LSH band keys for each band size in the ``band_rows`` array."""

    def min_hash(seed: Column) -> Column:
        return F.array_min(
            F.transform(shingles, lambda shingle: F.xxhash64(seed, shingle))
        )

    def hash_bands(signature: Column, rows: Column) -> Column:
        starts = F.sequence(F.lit(1), num_hashes - rows + 1, rows)
        return F.transform(
            starts, lambda start: F.xxhash64(start, F.slice(signature, start, rows))
        )

    signature = F.transform(indices(F.lit(num_hashes)), min_hash)
    return F.flatten(
        let(
            signature,
            lambda s: F.transform(band_rows, lambda rows: hash_bands(s, rows)),
        )
    )


def _retrieve_candidates(
    shingles: DataFrame, chunks: DataFrame, banding: BandingConfig
) -> DataFrame:
    """Return candidate (``doc``, ``template``) pairs with a ``first`` to ``last`` grain range."""
    keys = _band_keys(F.col("members"), F.array("rows"), banding.hashes)
    index = JoinSide.of(
        chunks.select("template", "block", F.explode(keys).alias("band"))
    )

    windows = shingles.withColumn(
        "window", F.explode(F.array(F.col("block") - 1, "block"))
    )
    windows = windows.groupBy("doc", "window").agg(
        F.collect_set("shingle").alias("members"), F.min("need").alias("need")
    )
    windows = windows.where("size(members) >= need")
    windows = windows.repartition(
        get_parallelism(shingles.sparkSession), F.xxhash64("doc", "window")
    )
    band_rows = sorted(set(map(banding.rows, range(1, banding.stride + 1))))
    keys = _band_keys(F.col("members"), F.lit(band_rows), banding.hashes)
    window_bands = windows.select("doc", "window", F.explode(keys).alias("band"))
    origin = ((F.col("window") - F.col("block")) * banding.stride).alias("origin")
    origins = (
        index.join(window_bands, ["band"]).select("doc", "template", origin).distinct()
    )

    sizes = JoinSide.of(chunks.select("template", "length", "grain").distinct())
    first = F.expr(f"floor((origin - {banding.stride}) / grain) AS first")
    candidates = sizes.join(origins, ["template"]).select(
        "doc", "template", "length", "grain", first
    )
    last = F.expr("first + ceil(length / grain) + 2 AS last")
    return candidates.select("doc", "template", "first", last).distinct()


def _verify_candidates(
    candidates: DataFrame, shingles: DataFrame, template_shingles: DataFrame, width: int
) -> DataFrame:
    """Compute each candidate's ``match`` from the template shingles present in its span.

    The template's start position is estimated as the most common ``origin`` among those shingles.
    """
    template_cols = ["template", "license", "length", "grain"]
    expected = template_shingles.groupBy(*template_cols, "shingle", "required").agg(
        F.min("position").alias("offset")
    )
    by_template = Window.partitionBy("template")
    totals = {
        "shingles": F.count("*").over(by_template),
        "musts": F.count("required").over(by_template),
    }
    expected = JoinSide.of(expected.withColumns(totals))

    candidate_docs = JoinSide.of(candidates.select("doc").distinct())
    hits = expected.join(
        candidate_docs.sparse_join(shingles, ["doc"], "left_semi"), ["shingle"]
    )
    hits = hits.withColumn("cell", F.expr("position DIV grain"))
    candidate_cells = candidates.withColumn(
        "cell", F.explode(F.sequence("first", "last"))
    )
    origin = F.expr("position - offset AS origin")
    span_stats = (
        hits.join(candidate_cells, ["doc", "template", "cell"])
        .groupBy("doc", *template_cols, *totals, "first")
        .agg(
            F.size(F.collect_set("offset")).alias("found"),
            F.mode(origin, deterministic=True).alias("origin"),
            F.min("position").alias("earliest"),
            F.max("position").alias("latest"),
            F.collect_set(F.when(F.col("required"), F.struct("offset", origin))).alias(
                "marks"
            ),
        )
    )
    aligned = F.filter(
        "marks", lambda m: F.abs(m["origin"] - F.col("origin")) <= F.col("grain")
    )
    match = F.struct(
        F.expr("greatest(earliest, origin) AS start"),
        F.expr(f"least(latest, origin + length - 1) + {width} AS end"),
        "license",
        F.expr("found / shingles AS containment"),
        "shingles",
    )
    verified = span_stats.where(
        F.size(F.array_distinct(aligned["offset"])) == F.col("musts")
    )
    strength = F.expr("found - (shingles - found) AS strength")
    return verified.select("doc", "template", match.alias("match"), strength).distinct()


def _suppress_weaker_matches(matches: DataFrame) -> DataFrame:
    """Drop matches whose midpoint falls within a stronger match."""
    cells = F.expr(
        f"sequence(start DIV {OVERLAP_CELL_WORDS}, end DIV {OVERLAP_CELL_WORDS})"
    )
    spans = matches.select("doc", "match.start", "match.end", "strength")
    spans = spans.withColumn("cell", F.explode(cells)).alias("rival")
    midpoints = matches.withColumn(
        "middle", F.expr("(match.start + match.end) DIV 2")
    ).alias("own")
    is_suppressed = F.expr(
        f"own.doc = rival.doc AND middle DIV {OVERLAP_CELL_WORDS} = cell"
        " AND start <= middle AND middle < end AND rival.strength > own.strength"
    )
    return midpoints.join(spans, is_suppressed, "left_anti")
