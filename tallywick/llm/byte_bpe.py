"""Distributed byte-level BPE that encodes each distinct word in the corpus exactly once.

1. Documents are hash-partitioned into blocks. Each block is pre-tokenized into words, and its
   distinct words are shuffled into buckets by hash.
2. Each bucket's task encodes a word once and returns the ids to every block that requested it.
3. The responses are joined back to their block, where the ids are assembled in word order.

A word is shuffled once per block rather than once per occurrence, so frequent words do not become
hot keys, and word positions are never shuffled. All words sent from one block to one bucket are
serialized into a single compressed row.
"""

from __future__ import annotations

import base64
import math
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.execution import get_parallelism
from tallywick.llm.arrays import (
    SLICE_BYTES,
    to_binary_array,
    to_byte_buffer,
    slice_by_weight,
    counts_to_offsets,
)
from tallywick.llm.byte_pairs import (
    build_character_classes,
    bpe_encode_word,
    split_words,
)
from tallywick.llm.corpus import select_texts
from tallywick.llm.dealing import SaltedPartitioner

BLOCK_BYTES = 16 << 20

_MIN_BLOCK_BYTES = 256 << 10
_ROW_OVERHEAD_BYTES = 32
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "8m"

Ranks = dict[bytes, int]


def read_ranks(path: str) -> Ranks:
    """Read the token-to-id mapping from a ``.tiktoken`` file."""
    entries = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode_documents(
    docs: DataFrame, ranks: Ranks, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each row's full text, without special tokens.

    Null and empty texts yield an empty array. Duplicate rows and rows with a null id each produce
    an output row. Other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    texts_df = select_texts(docs)
    total_bytes = (
        texts_df.agg(F.sum(F.octet_length("text") + _ROW_OVERHEAD_BYTES)).first()[0]
        or 1
    )
    min_blocks = min(get_parallelism(spark), math.ceil(total_bytes / _MIN_BLOCK_BYTES))
    n_blocks = max(math.ceil(total_bytes / block_bytes), min_blocks)
    char_classes = spark.sparkContext.broadcast(build_character_classes())
    vocabulary = spark.sparkContext.broadcast(ranks)

    blocks = (
        texts_df.select(
            "doc_id", F.col("text").cast("binary"), F.xxhash64("*").alias("hash")
        )
        .mapInArrow(
            partial(_assign_blocks, n_blocks),
            "block long, doc_id long, size int, packed binary",
        )
        .groupBy("block")
    )
    requests_df = blocks.applyInArrow(
        lambda block: _build_word_requests(char_classes, n_blocks, block),
        "block long, bucket int, words binary",
    )
    responses_df = (
        requests_df.repartitionById(n_blocks, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_encode_word_requests, vocabulary),
            "block long, words binary, ids binary",
        )
    )
    return blocks.cogroup(responses_df.groupBy("block")).applyInArrow(
        lambda block, responses: _assemble_document_ids(char_classes, block, responses),
        "doc_id long, ids array<int>",
    )


def decode_token_ids(spark: SparkSession, ids: Column, ranks: Ranks) -> Column:
    """Decode arrays of token ids to bytes using a map-side join with the vocabulary.

    The lookup table has one row per token and is broadcast. The result is null if the array is
    null or contains a null or unknown id.

    Decoding often runs in the same task as the encoding worker. To fit both in memory, this caps
    the session's Arrow batch size unless a limit is already configured.
    """
    if _BATCH_SETTING not in spark.conf.getAll:
        spark.conf.set(_BATCH_SETTING, _BATCH_SIZE)
    lookup = pa.record_batch(
        {"id": pa.array(ranks.values(), pa.int32()), "token": list(ranks)}
    )
    broadcast_lookup = spark.sparkContext.broadcast(lookup)

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        # Python workers are reused, so this one may still hold memory from encoding a block.
        pa.default_memory_pool().release_unused()
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        decoded_chunks = [pa.array([], pa.binary())]
        for row_slice in slice_by_weight(lengths, SLICE_BYTES):
            token_indices = pc.index_in(
                id_lists[row_slice].flatten(), broadcast_lookup.value["id"]
            )
            tokens = pa.ListArray.from_arrays(
                counts_to_offsets(lengths[row_slice]).astype(np.int32),
                broadcast_lookup.value["token"].take(token_indices),
                mask=id_lists[row_slice].is_null(),
            )
            decoded_chunks.append(pc.binary_join(tokens, b""))
        return pa.concat_arrays(decoded_chunks)

    return decode(ids)


def _assign_blocks(
    n_blocks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each text to a block and compress it, as Spark's shuffle codec does poorly on prose."""
    partitioner = SaltedPartitioner(n_blocks)
    compress = zstandard.ZstdCompressor().compress
    for batch in batches:
        yield pa.record_batch(
            {
                "block": pa.array(
                    map(partitioner.part_for, batch["hash"].to_pylist()), pa.int64()
                ),
                "doc_id": batch["doc_id"],
                "size": pc.binary_length(batch["text"]),
                "packed": pa.array(
                    (compress(text.as_py()) for text in batch["text"]), pa.binary()
                ),
            }
        )


def _pretokenize_block(
    char_classes: Broadcast, block: pa.Table
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield the words in order and the per-document word offsets for each slice of a block."""
    decompress = zstandard.ZstdDecompressor().decompress
    for row_slice in slice_by_weight(block["size"].to_numpy(), SLICE_BYTES):
        texts = [decompress(text) for text in block["packed"][row_slice].to_pylist()]
        yield split_words(pa.array(texts, pa.binary()), char_classes.value)


def _build_word_requests(
    char_classes: Broadcast, n_buckets: int, block: pa.Table
) -> pa.Table:
    block_words = pa.chunked_array(
        [words.unique() for words, _ in _pretokenize_block(char_classes, block)]
    )
    buckets = defaultdict(list)
    for word in block_words.unique().sort().to_pylist():
        buckets[zlib.crc32(word) % n_buckets].append(word)
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(buckets)),
            "bucket": pa.array(buckets.keys(), pa.int32()),
            "words": pa.array(map(_serialize_binaries, buckets.values()), pa.binary()),
        }
    )


def _encode_word_requests(
    vocabulary: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode the requested words. Rows are sorted by bucket, so one bucket is cached at a time."""
    current_bucket, cache = None, {}
    for batch in batches:
        responses = []
        for bucket, packed in zip(
            batch["bucket"].to_pylist(), batch["words"].to_pylist()
        ):
            if bucket != current_bucket:
                current_bucket, cache = bucket, {}
            words = _deserialize_binaries(packed).to_pylist()
            for word in words:
                if word not in cache:
                    ids = bpe_encode_word(word, vocabulary.value)
                    cache[word] = struct.pack(f"<{len(ids)}i", *ids)
            responses.append(_serialize_binaries([cache[word] for word in words]))
        yield batch.drop_columns("bucket").append_column(
            "ids", pa.array(responses, pa.binary())
        )


def _assemble_document_ids(
    char_classes: Broadcast, block: pa.Table, responses: pa.Table
) -> pa.Table:
    distinct_words, encoded_words = (
        pa.chunked_array(
            map(_deserialize_binaries, responses[name].to_pylist()), pa.binary()
        ).combine_chunks()
        for name in ("words", "ids")
    )
    id_chunks = []
    for words, word_offsets in _pretokenize_block(char_classes, block):
        ids, byte_offsets = to_byte_buffer(
            encoded_words.take(pc.index_in(words, distinct_words))
        )
        token_offsets = (byte_offsets[word_offsets] // 4).astype(np.int32)
        id_chunks.append(pa.ListArray.from_arrays(token_offsets, ids.view("<i4")))
    ids = pa.chunked_array(id_chunks, pa.list_(pa.int32()))
    return pa.table({"doc_id": block["doc_id"], "ids": ids})


def _serialize_binaries(values: list[bytes]) -> bytes:
    header = np.array([len(values), *map(len, values)], "<u4")
    return zstandard.compress(header.tobytes() + b"".join(values))


def _deserialize_binaries(packed: bytes) -> pa.Array:
    raw = zstandard.decompress(packed)
    count = int.from_bytes(raw[:4], "little")
    lengths = np.frombuffer(raw, "<u4", count, offset=4)
    return to_binary_array(
        np.frombuffer(raw, np.uint8, offset=4 + 4 * count), counts_to_offsets(lengths)
    )
