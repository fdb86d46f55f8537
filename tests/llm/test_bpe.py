import hashlib
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartstats.llm import bpe
from chartstats.llm.jobs import token_round_trip
from chartstats.workspace import create_local_df
from tests.llm.corpora import collect_by_id, make_docs_df, random_text, read_table_rows

FRAGMENTS = [
    *" \t\n\r\x00\x1c\x85\xa0\u2003\u3000'!.aeslt09é²漢😀\u0301\u0558\u1c89",
    *[
        "'s",
        "'re",
        "'ll",
        "'LL",
        "<|endoftext|>",
        "<|end",
        "oftext|>",
        "aaaa",
        " the",
        "  ",
    ],
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1
)


@settings(max_examples=300, deadline=None)
@given(texts=TEXTS)
def test_encode_matches_tokenizers_library(tokenizer, library_tokenizer, texts):
    ((_, ids, offsets),) = tokenizer.encode_chunks(pa.array(texts))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert ids[start:end].tolist() == library_tokenizer.encode(text).ids


@settings(max_examples=100, deadline=None)
@given(
    lists=st.lists(
        st.lists(st.integers(90, 260) | st.integers(50250, 50260)), min_size=1
    )
)
def test_decode_matches_tokenizers_library(tokenizer, library_tokenizer, lists):
    expected = library_tokenizer.decode_batch(lists, skip_special_tokens=False)
    assert (
        tokenizer.decode(pa.array(lists, pa.list_(pa.int32()))).to_pylist() == expected
    )


def test_corpus_digests_match_reference(spark, corpus_dir, library_tokenizer):
    rows = collect_by_id(token_round_trip(spark, corpus_dir))
    docs = read_table_rows(corpus_dir, "documents")
    assert len(rows) == len(docs)
    for doc in docs:
        ids = library_tokenizer.encode(doc["text"]).ids
        assert rows[doc["doc_id"]][1:] == (
            len(ids),
            hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            hashlib.sha256(doc["text"].encode()).hexdigest(),
        )


def test_edge_case_rows_round_trip(spark, tokenizer, library_tokenizer):
    texts = [
        None,
        "",
        "same",
        "same",
        "a" * 100_001,
        (random_text(1, 300) + " ") * 1000,
        "last",
    ]
    docs_df = (
        make_docs_df(spark, texts)
        .coalesce(1)
        .selectExpr("*", "1 AS token_ids", "2 AS decoded")
    )
    rows = collect_by_id(bpe.decode(bpe.encode(docs_df, tokenizer), tokenizer))
    for doc_id, text in enumerate(texts):
        assert rows[doc_id].token_ids == library_tokenizer.encode(text or "").ids
        assert (rows[doc_id].text, rows[doc_id].decoded) == (text, text or "")
    assert (
        bpe.decode(bpe.encode(docs_df.limit(0), tokenizer), tokenizer).collect() == []
    )
    assert bpe.encode(docs_df.filter("doc_id < 2"), tokenizer).first().token_ids == []


def test_handles_invalid_utf8_and_token_ids(spark, tokenizer):
    # Synthetic input containing an invalid UTF-8 byte.
    invalid_df = spark.sql("SELECT CAST(X'61FF' AS STRING) AS text")
    assert (
        bpe.decode(bpe.encode(invalid_df, tokenizer), tokenizer).first().decoded
        == "a\ufffd"
    )
    ids_df = create_local_df(
        spark, [(None,), ([64, None, -1, 10**9, 65],)], "token_ids ARRAY<INT>"
    )
    assert [row.decoded for row in bpe.decode(ids_df, tokenizer).collect()] == [
        "",
        "ab",
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Tokenizer.load("word_bpe_49k.json")
