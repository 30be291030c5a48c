"""Pack examples into training sequences using vector bin packing (Panigrahy et al., 2011).

Each sequence has three limits: total tokens, segments, and tokens that contribute to the loss. The
last matters for instruction data, where only the answers are trained on, because it keeps any one
sequence from dominating a training step.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallywick.llm.arrays import slice_by_weight
from tallywick.llm.corpus import select_texts
from tallywick.llm.dealing import SaltedPartitioner
from tallywick.llm.word_tokenizer import WordTokenizer

EOS_TOKEN_ID = 2
PIECES_PER_SHARD = 2048
# Split a document rather than leave more than this many tokens of a sequence unused.
MAX_DOCUMENT_GAP = 32

_SLICE_BYTES = 4 << 20
_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "loss_tokens": pa.int64(),
        "ids": pa.binary(),
        "loss_mask": pa.binary(),
    }
)
_SHARDED_PIECE_SCHEMA = pa.schema([*_PIECE_SCHEMA, ("shard", pa.int32())])
_PLACED_PIECE_SCHEMA = pa.schema(
    [*_PIECE_SCHEMA, ("sequence_id", pa.int64()), ("offset", pa.int64())]
)


class SequenceLimits(NamedTuple):
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096


class Placement(NamedTuple):
    """Assignment of the token range ``[start, end)`` of an ``item`` to an ``offset`` in a ``bin``."""

    item: int
    start: int
    end: int
    bin: int
    offset: int


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    limits: SequenceLimits = SequenceLimits(),
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Pack plain texts with ``pack_examples``, training on every token and allowing splits anywhere."""
    turn = F.struct("text", F.lit(True).alias("trained"))
    examples = select_texts(docs).select("doc_id", F.array(turn).alias("turns"))
    return pack_examples(
        examples, tokenizer_file, limits, shard_pieces, max_gap=MAX_DOCUMENT_GAP
    )


def pack_examples(
    examples: DataFrame,
    tokenizer_file: str,
    limits: SequenceLimits = SequenceLimits(),
    shard_pieces: int = PIECES_PER_SHARD,
    max_gap: float = math.inf,
) -> DataFrame:
    """Tokenize ``doc_id, turns array<struct<text, trained>>`` and pack the tokens into sequences.

    Each turn ends with ``EOS_TOKEN_ID``. An example is split only if it exceeds a limit on its own,
    or to fill a gap of over ``max_gap`` tokens. Returns one row per piece: ``doc_id, start, length,
    doc_tokens, loss_tokens, ids, loss_mask, sequence_id, offset, ids_crc32``, where ``ids`` holds
    little-endian 32-bit integers and ``loss_mask`` one byte per token. Other columns are ignored.

    A null text is treated as empty and a null ``trained`` as false. An example without turns yields
    no pieces. Duplicate rows and rows with a null id are packed like any other. Empty input returns
    no rows.

    Pieces are hash-partitioned into shards of about ``shard_pieces``, and each shard is packed
    independently in a deterministic order, so a retried task builds the same sequences.
    """
    if min(limits) < 1:
        raise ValueError("Every limit must be at least 1.")
    turns = F.transform(F.coalesce("turns", F.array()), _fill_turn_nulls)
    size_bytes = F.aggregate(
        "turns", F.lit(0), lambda acc, turn: acc + F.octet_length(turn["text"])
    )
    normalized = examples.select(
        F.col("doc_id").cast("long").alias("doc_id"), turns.alias("turns")
    )
    normalized = normalized.withColumns(
        {"size": size_bytes, "hash": F.xxhash64("doc_id", "turns")}
    )

    # Estimate the piece count to avoid tokenizing twice. A token is rarely under two bytes.
    estimated_pieces = 1 + F.floor(
        F.col("size") / (2 * min(limits.tokens, limits.loss_tokens))
    )
    shards = math.ceil(
        (normalized.agg(F.sum(estimated_pieces)).first()[0] or 1) / shard_pieces
    )

    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    tokenizer_broadcast = examples.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )
    packed_pieces = (
        normalized.mapInArrow(
            partial(_tokenize, tokenizer_broadcast, limits, shards),
            from_arrow_schema(_SHARDED_PIECE_SCHEMA),
        )
        .repartitionById(shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _pack_shard(limits, max_gap, shard),
            from_arrow_schema(_PLACED_PIECE_SCHEMA),
        )
    )
    return packed_pieces.withColumn("ids_crc32", F.crc32("ids"))


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one unpadded row per sequence: ``sequence_id, segment_lengths, ids, loss_mask``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids", "loss_mask"))
    )

    def concat_field(name: str) -> Column:
        return F.aggregate(
            f"parts.{name}", F.lit(b""), lambda acc, x: F.concat(acc, x)
        ).alias(name)

    grouped = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    lengths = F.col("parts.length").alias("segment_lengths")
    return grouped.select(
        "sequence_id", lengths, concat_field("ids"), concat_field("loss_mask")
    )


def place_by_dot_product(
    masks: list[bytes], limits: SequenceLimits, max_gap: float = math.inf
) -> Iterator[Placement]:
    """Assign items, given by their loss masks, to bins. Each item must fit in an empty bin.

    One bin is open at a time. Of the items that fit, it takes the one whose demand vector has the
    largest dot product with its remaining capacity, which favours items that use what is left. Each
    dimension is scaled by its limit and weighted by its scarcity. Ties go to the first item. If no
    item fits and over ``max_gap`` tokens are free, a prefix of the best-scoring item fills the gap.
    """
    demands = np.array([(len(mask), 1, mask.count(1)) for mask in masks]).T.copy()
    capacity = np.array(limits)
    weights = demands.mean(axis=1) / capacity.astype(float) ** 3
    pending = np.ones(len(masks), bool)
    bin_index, remaining = 0, capacity
    while pending.any():
        fits = pending & (demands <= remaining[:, None]).all(axis=0)
        free_tokens, free_segments, free_loss_tokens = remaining
        gap = min(free_tokens, free_loss_tokens) if free_segments else 0
        if not fits.any() and gap <= max_gap:
            bin_index, remaining = bin_index + 1, capacity
            continue
        item = np.where(
            fits if fits.any() else pending, (weights * remaining) @ demands, -1
        ).argmax()
        start = len(masks[item]) - demands[0, item]
        end = len(masks[item]) if fits[item] else start + gap
        yield Placement(item, start, end, bin_index, limits.tokens - free_tokens)
        used = (end - start, 1, masks[item].count(1, start, end))
        demands[::2, item] -= used[::2]
        remaining, pending[item] = remaining - used, not fits[item]


def _fill_turn_nulls(turn: Column) -> Column:
    return F.struct(
        F.coalesce(turn["text"], F.lit("")).alias("text"),
        F.coalesce(turn["trained"], F.lit(False)).alias("trained"),
    )


def _tokenize(
    shared: Broadcast,
    limits: SequenceLimits,
    shards: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Workers reuse the broadcast value across tasks, so a tokenizer stored there keeps its word cache.
    if "tokenizer" not in shared.value:
        shared.value["tokenizer"] = WordTokenizer(shared.value["definition"])
    tokenizer = shared.value["tokenizer"]
    partitioner = SaltedPartitioner(shards)
    for batch in batches:
        for row_slice in slice_by_weight(batch["size"].to_numpy(), _SLICE_BYTES):
            keys = batch[row_slice].select(["doc_id", "hash"])
            turns = batch["turns"][row_slice]
            texts, trained = turns.flatten().flatten()
            encoded_turns = zip(tokenizer.encode(texts), trained.to_pylist())
            pieces = []
            for key, n_turns in zip(
                keys.to_pylist(), turns.value_lengths().to_pylist()
            ):
                example_pieces = _split_example(
                    key["doc_id"], list(islice(encoded_turns, n_turns)), limits
                )
                partitioned_pieces = enumerate(
                    example_pieces, partitioner.part_for(key["hash"])
                )
                pieces += [
                    piece | {"shard": partition % shards}
                    for partition, piece in partitioned_pieces
                ]
            yield pa.RecordBatch.from_pylist(pieces, _SHARDED_PIECE_SCHEMA)


def _split_example(
    doc_id: int | None, turns: list[tuple[bytes, bool]], limits: SequenceLimits
) -> Iterator[dict]:
    """Greedily split an example, left to right, into the longest pieces that fit an empty sequence."""
    ids = b"".join(turn + EOS_TOKEN_ID.to_bytes(4, "little") for turn, _ in turns)
    mask = b"".join(bytes([trained]) * (len(turn) // 4 + 1) for turn, trained in turns)
    example = {
        "doc_id": doc_id,
        "start": 0,
        "doc_tokens": len(mask),
        "ids": ids,
        "loss_mask": mask,
    }
    start = 0
    while start < len(mask):
        end = min(start + limits.tokens, len(mask))
        if mask.count(1, start, end) > limits.loss_tokens:
            end = (
                start
                + np.flatnonzero(np.frombuffer(mask[start:end], bool))[
                    limits.loss_tokens
                ]
            )
        yield _slice_piece(example, start, end)
        start = end


def _slice_piece(piece: dict, start: int, end: int) -> dict:
    mask = piece["loss_mask"][start:end]
    return piece | {
        "start": piece["start"] + start,
        "length": len(mask),
        "loss_tokens": mask.count(1),
        "ids": piece["ids"][4 * start : 4 * end],
        "loss_mask": mask,
    }


def _pack_shard(limits: SequenceLimits, max_gap: float, shard: pa.Table) -> pa.Table:
    base_sequence_id = shard["shard"][0].as_py() << 32
    pieces = shard.sort_by(
        [(name, "ascending") for name in _PIECE_SCHEMA.names]
    ).to_pylist()
    placements = place_by_dot_product(
        [piece["loss_mask"] for piece in pieces], limits, max_gap
    )
    packed_pieces = [
        _slice_piece(pieces[item], start, end)
        | {"sequence_id": base_sequence_id + bin_index, "offset": offset}
        for item, start, end, bin_index, offset in placements
    ]
    return pa.Table.from_pylist(packed_pieces, _PLACED_PIECE_SCHEMA)
