"""Predefined corpus jobs that take ``(spark, data_dir)`` and process the full ``documents`` table.

``data_dir`` contains ``documents.parquet`` and, where needed, ``benchmark.parquet`` and
``labels.parquet``. The constants at the end are DuckDB reference queries for the exact results.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.collocations import (
    score_collocations,
    find_frequent_phrases,
    top_collocations,
)
from tickloom.llm.decontamination import detect_contamination
from tickloom.llm.documents import select_texts
from tickloom.llm.exact_dedup import find_exact_duplicates
from tickloom.llm.infilling import apply_fill_in_middle, reconstruct_text
from tickloom.llm.jaccard_join import find_similar_components
from tickloom.llm.joins import JoinSide
from tickloom.llm.language import LanguageModel
from tickloom.llm.licenses import scan_licenses
from tickloom.llm.line_dedup import dedup_lines
from tickloom.llm.mixing import mix_sources, cyclic_weights
from tickloom.llm.packing import pack_documents
from tickloom.llm.pseudonyms import pseudonymize
from tickloom.llm.token_files import read_token_files, write_token_files
from tickloom.llm.tokenizing import compute_checksums, resolve_tokenizer_path
from tickloom.llm.toxicity import ToxicityModel
from tickloom.runtime import new_output_path
from tickloom.sources.files import literal_path

TOKENIZER_FILENAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SEQUENCE_LENGTH = 4096
TOXICITY_THRESHOLD = 0.3
SECRET_SETTING = "spark.tickloom.pseudonymSecret"
# This value is public, so anyone can reverse its pseudonyms. Set SECRET_SETTING for real data.
DEMO_SECRET = "tickloom demonstration"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<name>.parquet`` from a directory on any file system accessible to Spark."""
    return spark.read.parquet(literal_path(f"{data_dir}/{name}.parquet"))


def held_out() -> Column:
    """Flag the 25% of ids that are held out from training. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on labelled documents that are not held out. Conflicting labels resolve to toxic."""
    train_labels = (
        labels.where(~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    return ToxicityModel().fit(
        JoinSide.of(train_labels).sparse_join(select_texts(docs), ["doc_id"])
    )


def get_packing_placements(docs: DataFrame) -> DataFrame:
    """Return the position of each document piece in sequences of ``SEQUENCE_LENGTH`` tokens."""
    packing = pack_documents(
        docs, resolve_tokenizer_path(TOKENIZER_FILENAME), EOS_TOKEN_ID, SEQUENCE_LENGTH
    )
    return packing.placements.drop("piece_id")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its exact-duplicate group and flag the largest id as kept."""
    groups = find_exact_duplicates(read_corpus_table(spark, data_dir), keep="largest")
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to Parquet, then read back each document's offset and checksum."""
    path = new_output_path(spark, "tokens")
    docs = read_corpus_table(spark, data_dir)
    write_token_files(
        docs, path, resolve_tokenizer_path(TOKENIZER_FILENAME), EOS_TOKEN_ID
    )

    def checksum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.drop_columns("ids").append_column(
                "ids_crc32", compute_checksums(batch["ids"])
            )

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return read_token_files(spark, path).mapInArrow(checksum_batches, schema)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats 13 words of a benchmark item, and of which items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return detect_contamination(read_corpus_table(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at 0.9 Jaccard similarity of 3-word shingles."""
    components = find_similar_components(
        read_corpus_table(spark, data_dir), shingle_words=3, threshold=0.9
    )
    return components.select("doc_id", "n_shingles", "component_id", "component_size")


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each text with format-preserving pseudonyms."""
    secret = spark.conf.get(SECRET_SETTING, DEMO_SECRET)
    pseudonymized = pseudonymize(read_corpus_table(spark, data_dir), secret)
    return pseudonymized.withColumn("n_findings", F.size("findings"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the lines of each text that are within edit distance 2 of an earlier line."""
    return dedup_lines(read_corpus_table(spark, data_dir))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and their locations."""
    return scan_licenses(read_corpus_table(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_corpus_table(spark, data_dir)
    scores = fit_toxicity(docs, read_corpus_table(spark, data_dir, "labels")).score(
        docs
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    count_cols = ["n_hits", "n_misspelled", "n_quoted"]
    return scores.select("doc_id", held_out(), "score", predicted, *count_cols)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences, using as few as the packer can find."""
    return get_packing_placements(read_corpus_table(spark, data_dir))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = read_corpus_table(spark, data_dir)
    predictions = LanguageModel.fit(docs.where(~held_out())).predict(docs)
    return predictions.select("doc_id", held_out(), "lang_pred", "score", "ambiguous")


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fill-in-the-middle examples and hash both the output and the reconstructed text."""
    return apply_fill_in_middle(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        F.col("prefix_units").alias("prefix_chars"),
        F.col("middle_units").alias("middle_chars"),
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(reconstruct_text(), 256).alias("restored_sha256"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 two- or three-word collocations per language."""
    phrases = find_frequent_phrases(
        read_corpus_table(spark, data_dir), min_count=10, max_words=3
    )
    return top_collocations(score_collocations(phrases), top=2000)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a mix 1.5x the corpus size, capped at two epochs."""
    docs = read_corpus_table(spark, data_dir)
    weights = cyclic_weights((3, 1, 2))
    allocations = mix_sources(docs, weights, total_share=1.5, max_epochs=2).allotments()
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return allocations.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


EXACT_DEDUP_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), placed AS (
    SELECT is_item, id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM worded
), onward AS (
    SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY place
                               ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM placed
), occurrences AS (
    SELECT doc.id, item.id AS item_id, unnest(range(doc.place, doc.place + len(item.run))) AS place
    FROM onward doc JOIN onward item ON doc.run = item.run
    WHERE item.is_item AND NOT doc.is_item AND len(item.run) = 13
    UNION ALL
    SELECT doc.id, item.id, unnest(range(doc.place, doc.place + item.n))
    FROM onward doc JOIN onward item ON doc.word = item.word AND doc.run[:item.n] = item.run
    WHERE item.is_item AND NOT doc.is_item AND item.n < 13 AND item.place = 0
), hits AS (
    SELECT id, count(DISTINCT place) AS hit, count(DISTINCT item_id) AS items,
           array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS listed
    FROM occurrences GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
       coalesce(items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE NOT is_item
"""

JACCARD_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', a, b, c) AS shingle
    FROM (SELECT doc_id, unnest(range(len(words))) AS place,
                 unnest(words) AS a, unnest(words[2:]) AS b, unnest(words[3:]) AS c FROM worded)
    WHERE c IS NOT NULL OR place = 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT one.doc_id AS source, other.doc_id AS target
    FROM sized one JOIN sized other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 90 * (one.n_shingles + other.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION
    SELECT reached.doc_id, links.target FROM reached JOIN links ON reached.target = links.source
)
SELECT doc_id, n_shingles, min(target) AS component_id, count(*) AS component_size
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

INFILLING_EXAMPLES_SQL = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, length(whole) AS n,
           [('0x' || substr(sha256('1:' || doc_id), 1 + 8 * i, 8))::BIGINT FOR i IN range(4)] AS h
    FROM documents
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
           greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           '<P>' || whole[:low] AS p, '<M>' || whole[low + 1:high] AS m,
           '<S>' || whole[high + 1:] AS s,
           CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form, if(form = 'plain', NULL, low) AS prefix_chars,
       if(form = 'plain', NULL, high - low) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN p || s || m WHEN 'spm' THEN s || p || m ELSE whole END)
           AS output_sha256,
       sha256(whole) AS restored_sha256
FROM cut
"""

PHRASE_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS piece
    FROM documents
), onward AS (
    SELECT lang, unnest([piece[i:i + 2] FOR i IN range(1, len(piece) + 1)]) AS run FROM pieces
), counts AS (
    SELECT lang, run[:size] AS words, count(*) AS f
    FROM onward, range(1, 4) sizes(size) WHERE size <= len(run) GROUP BY ALL
), candidates AS (
    SELECT lang, words, f AS a FROM counts WHERE len(words) > 1 AND f >= 10
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k FROM candidates own
    WHERE NOT EXISTS (
        SELECT * FROM candidates longer
        WHERE longer.lang = own.lang AND len(longer.words) = 3 AND 100 * longer.a >= 50 * own.a
              AND own.words IN (longer.words[:2], longer.words[2:]))
), scored AS (
    SELECT cuts.lang, array_to_string(cuts.words, ' ') AS phrase, a, head.f AS l, tail.f AS r,
           (1000000::HUGEINT * a * a // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM cuts
    JOIN counts head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
    JOIN counts tail ON tail.lang = cuts.lang AND tail.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, count(*) AS n FROM onward GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
