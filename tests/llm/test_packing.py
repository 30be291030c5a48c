"""Tests that packing places every token exactly once, within all limits. Chat turns are synthetic."""

import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallywick.llm import packing, queries
from tallywick.llm.packing import SequenceLimits
from tallywick.llm.word_tokenizer import WordTokenizer
from tests.builders import make_df
from tests.checking import assert_rows_equal
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_document_texts,
)

EXAMPLES_SCHEMA = "doc_id long, turns array<struct<text string, trained boolean>>"


@pytest.fixture(scope="module")
def vocabulary():
    return queries.resolve_vocabulary_path(queries.WORD_VOCABULARY_FILE)


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def assert_exact_coverage(segments, rows, encode):
    """Assert that the segments cover each row's token IDs exactly once, with none left over."""
    unmatched = defaultdict(list)
    for segment in segments:
        unmatched[segment.doc_id, segment.doc_tokens, segment.start].append(
            (segment.length, segment.ids_crc32)
        )
    for doc_id, text in rows:
        ids, start = np.array(encode(text), "<u4"), 0
        while start < len(ids):
            candidates = unmatched[doc_id, len(ids), start]
            matched = next(
                pair
                for pair in candidates
                if zlib.crc32(ids[start:][: pair[0]]) == pair[1]
            )
            candidates.remove(matched)
            start += matched[0]
        assert start == len(ids)
    assert not any(unmatched.values())


def get_sequence_lengths(segments):
    """Return the length of each sequence, asserting that its segments are contiguous."""
    lengths = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == lengths[segment.sequence_id]
        lengths[segment.sequence_id] += segment.length
    return list(lengths.values())


def test_packs_all_sample_tokens_with_little_padding(spark, sample_dir, ids_of):
    segments = queries.packed_documents(spark, sample_dir).collect()
    assert_exact_coverage(segments, read_document_texts(sample_dir), ids_of)
    lengths = get_sequence_lengths(segments)
    assert max(lengths) <= 4096
    assert sum(lengths) > 0.99 * 4096 * len(lengths)


def test_edge_case_packing_is_independent_of_partitioning(
    odd_docs, no_docs, vocabulary, ids_of
):
    def pack(docs):
        return packing.pack_documents(docs, vocabulary, shard_pieces=16)

    assert_exact_coverage(pack(odd_docs.coalesce(1)).collect(), EDGE_CASE_ROWS, ids_of)
    distinct_df = odd_docs.distinct()
    assert_rows_equal(
        pack(distinct_df.repartition(3)), pack(distinct_df.coalesce(1)).collect()
    )
    assert_rows_equal(pack(no_docs), [])


def test_splits_documents_just_over_half_the_sequence_length(spark, vocabulary, ids_of):
    rows = [(doc_id, "word " * 2100) for doc_id in range(40)]
    segments = packing.pack_documents(documents(spark, rows), vocabulary).collect()
    assert_exact_coverage(segments, rows, ids_of)
    assert sorted(get_sequence_lengths(segments))[1] >= 4096 - packing.MAX_DOCUMENT_GAP


def test_instruction_packing_respects_token_segment_and_loss_limits(
    spark, vocabulary, ids_of
):
    rng = random.Random(0)
    limits = SequenceLimits(tokens=128, segments=4, loss_tokens=48)
    rows = [
        (
            n,
            [
                (generate_text(n, rng.randrange(25)), False),
                (generate_text(-n, rng.randrange(12)), True),
            ],
        )
        for n in range(200)
    ]
    rows += [
        (200, None),
        (201, []),
        (202, [(None, None)]),
        (203, [(generate_text(1, 200), True)]),
    ]
    segments_df = packing.pack_examples(
        make_df(spark, EXAMPLES_SCHEMA, rows), vocabulary, limits
    ).checkpoint()

    tokens_by_doc = defaultdict(list)
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(segments_df).collect()
    }
    for segment in segments_df.orderBy("start").collect():
        sequence = sequences[segment.sequence_id]
        tokens = list(
            zip(np.frombuffer(sequence.ids, "<u4").tolist(), sequence.loss_mask)
        )
        usage = len(tokens), len(sequence.segment_lengths), sum(sequence.loss_mask)
        assert all(np.less_equal(usage, limits))
        tokens_by_doc[segment.doc_id] += tokens[
            segment.offset : segment.offset + segment.length
        ]
    for doc_id, turns in rows:
        expected = [
            (token_id, bool(trained))
            for text, trained in turns or ()
            for token_id in ids_of(text)
        ]
        assert tokens_by_doc[doc_id] == expected
    assert segments_df.filter("length < doc_tokens AND doc_tokens <= 48").count() == 0


def test_dot_product_heuristic_pairs_complementary_items():
    long_prompt = bytes(55) + b"\1" * 5
    long_answer = bytes(5) + b"\1" * 35
    masks = [long_prompt] * 10 + [long_answer] * 10
    bins = [
        placement.bin
        for placement in sorted(
            packing.place_by_dot_product(masks, SequenceLimits(100, 8, 40))
        )
    ]
    assert sorted(bins[:10]) == sorted(bins[10:]) == list(range(10))


@pytest.mark.parametrize("name", [queries.WORD_VOCABULARY_FILE, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(name):
    rng = random.Random(1)
    path = queries.resolve_vocabulary_path(name)
    alphabet = ["<|Endoftext|>", *"aJΣİ'st.,1 \n\x0b\x1c\x85 ́̌😀\x00", "<|endoftext|>"]
    texts = ["".join(rng.choices(alphabet, k=length % 40)) for length in range(2000)]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    encoded = WordTokenizer(Path(path).read_text()).encode(pa.array(texts))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [
        encoding.ids for encoding in expected
    ]
