"""Tests that token files store the tokenizer's exact IDs in the configured Parquet layout."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    to_sorted_tuples,
    create_corpus_df,
    make_edge_case_documents,
    generate_text,
)
from tickloom.llm.token_files import (
    TokenFileLayout,
    read_token_files,
    write_token_files,
)
from tickloom.llm.tokenizing import TokenEncoder, resolve_tokenizer_path

FRAGMENTS = [*"aAsZéÉß.,'1! \n\t ́\x00Σİ漢🙂", "'ll", "<|endoftext|>", "<|ENDOFTEXT|>"]


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_encoder_matches_reference_tokenizer(name, by_word):
    path = resolve_tokenizer_path(f"{name}.json")
    if not Path(path).exists():
        pytest.skip(f"TOKENIZER_DIR holds no {name}")
    tokenizer = Tokenizer.from_file(path)
    encoder = TokenEncoder(Path(path).read_text())
    assert encoder.by_word == by_word

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), min_size=1
        )
    )
    def assert_ids_match(texts):
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
        ]
        assert encoder.encode(pa.array(texts), 1).to_pylist() == expected

    assert_ids_match()


def test_encoder_handles_new_words_when_cache_is_full(word_tokenizer, monkeypatch):
    monkeypatch.setattr("tickloom.llm.tokenizing.REMEMBERED_BYTES", 6_000)
    tokenizer = Tokenizer.from_file(word_tokenizer)
    encoder = TokenEncoder(Path(word_tokenizer).read_text())
    for batch in range(12):
        texts = [
            generate_text(0, 30),
            generate_text(batch, 60),
            "",
            generate_text(batch - 1, 60).title(),
        ]
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
        ]
        assert encoder.encode(pa.array(texts), 1).to_pylist() == expected
    assert 0 < encoder.known.nbytes + encoder.known_ids.nbytes <= 6_000
    assert set(texts[1].split()) - set(encoder.known.to_pylist())


@pytest.mark.parametrize(
    ("encoding", "marker"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_round_trip_and_parquet_layout(
    spark, tmp_path, word_tokenizer, configure, encoding, marker
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (i * 7 % 900, generate_text(i, 80)) for i in range(900)
    ] + make_edge_case_documents()
    layout = TokenFileLayout(
        encoding, row_group_bytes=16_000, page_bytes=4_000, page_documents=16
    )
    write_token_files(
        create_corpus_df(spark, rows), str(tmp_path), word_tokenizer, 1, layout
    )
    tokens_df = read_token_files(spark, str(tmp_path))
    result = tokens_df.orderBy("start").collect()

    tokenizer = Tokenizer.from_file(word_tokenizer)
    expected = [
        (doc_id, [*tokenizer.encode(text or "").ids, 1]) for doc_id, text in rows
    ]
    assert to_sorted_tuples(
        (row.doc_id, row.ids) for row in result
    ) == to_sorted_tuples(expected)
    non_null_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in result] == [None, None, *non_null_doc_ids]
    assert [row.start for row in result] == [
        0,
        *(r.start + len(r.ids) for r in result[:-1]),
    ]

    footers = [
        pq.read_metadata(path) for path in (tmp_path / "tokens").glob("*.parquet")
    ]
    assert len(footers) > 1 and max(footer.num_row_groups for footer in footers) > 1
    ids_column = footers[0].row_group(0).column(3)
    assert (
        marker in ids_column.encodings
        and ids_column.has_column_index
        and ids_column.has_offset_index
    )

    counts_df = tokens_df.where("doc_id = 14").select("n_tokens")
    plan = counts_df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "EqualTo(doc_id,14)" in plan and "ids:array" not in plan
    assert counts_df.first().n_tokens == len(dict(expected)[14])


def test_handles_empty_input(spark, tmp_path, word_tokenizer):
    write_token_files(create_corpus_df(spark, []), str(tmp_path), word_tokenizer, 1)
    assert read_token_files(spark, str(tmp_path)).collect() == []
