"""Tests that byte-level BPE matches tiktoken's token IDs and decodes losslessly."""

import sys
import unicodedata
from hashlib import sha256

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallywick.llm import byte_bpe, queries
from tallywick.llm.byte_pairs import (
    SPLIT_PATTERN,
    build_character_classes,
    bpe_encode_word,
    split_words,
)
from tests.builders import make_df
from tests.checking import assert_rows_equal, get_physical_plan
from tests.llm.samples import EDGE_CASE_ROWS, documents, read_document_texts

CHARACTER_CLASSES = build_character_classes()


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(
        queries.resolve_vocabulary_path(queries.BYTE_VOCABULARY_FILE)
    )


@pytest.fixture(scope="module")
def ids_of(ranks):
    options = dict(pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return tiktoken.Encoding("test", **options).encode_ordinary


def test_sample_round_trips_and_reuses_text_shuffle(spark, sample_dir, ids_of):
    def expected_row(doc_id, text):
        ids = ids_of(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *digests

    result = queries.token_round_trip(spark, sample_dir)
    assert_rows_equal(
        result, [expected_row(*row) for row in read_document_texts(sample_dir)]
    )
    assert "ReusedExchange" in get_physical_plan(result)


def test_edge_cases_round_trip_across_multiple_blocks(
    spark, odd_docs, no_docs, ranks, ids_of
):
    encoded_df = byte_bpe.encode_documents(odd_docs, ranks, block_bytes=20_000)
    decoded_df = encoded_df.withColumn(
        "bytes", byte_bpe.decode_token_ids(spark, F.col("ids"), ranks)
    )
    assert_rows_equal(
        decoded_df,
        [
            (doc_id, ids_of(text or ""), (text or "").encode())
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )
    assert_rows_equal(
        byte_bpe.encode_documents(documents(spark, [(1, None)]), ranks), [(1, [])]
    )
    assert_rows_equal(byte_bpe.encode_documents(no_docs, ranks), [])


def test_invalid_token_ids_decode_to_null(spark, ranks):
    rows = [
        (1, [ranks[b"a"]]),
        (2, None),
        (3, [0, None]),
        (4, [0, 10**6]),
        (5, [-1]),
        (6, []),
    ]
    ids_df = make_df(spark, "n int, ids array<int>", rows).coalesce(1)
    decoded_df = ids_df.select(
        "n", byte_bpe.decode_token_ids(spark, F.col("ids"), ranks)
    )
    assert_rows_equal(
        decoded_df, [(1, b"a"), (2, None), (3, None), (4, None), (5, None), (6, b"")]
    )


@settings(max_examples=500, deadline=None)
@given(st.lists(st.text("''  \n\t \x1cstrevmldSé1²!😀"), max_size=4))
def test_split_words_matches_regex_pattern(texts):
    words, offsets = split_words(pa.array(texts, pa.string()), CHARACTER_CLASSES)
    words = [word.decode() for word in words.to_pylist()]
    actual = [words[start:end] for start, end in zip(offsets, offsets[1:])]
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


def test_character_classes_match_tiktoken_for_all_assigned_code_points(ranks, ids_of):
    characters = map(chr, range(sys.maxunicode + 1))
    assigned_chars = [
        char
        for char in characters
        if unicodedata.category(char) not in ("Cn", "Cs", "Co")
    ]
    text = "".join(f"{char}'s\n\n{char}" for char in assigned_chars)
    words, _ = split_words(pa.array([text]), CHARACTER_CLASSES)
    assert [
        token_id
        for word in words.to_pylist()
        for token_id in bpe_encode_word(word, ranks)
    ] == ids_of(text)
