"""Approximate fingerprint counts over a DataFrame, using a fixed-size table of hashed counters."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

NUM_CELLS = 1 << 22
_NUM_STRIPES = 64
_STRIPE_SCHEMA = "stripe long, counts binary"


def cell_index(fingerprints: np.ndarray) -> np.ndarray:
    """Return the cell index of each fingerprint. Colliding fingerprints share a cell."""
    return (fingerprints & (NUM_CELLS - 1)).astype(np.intp)


def count_fingerprints(
    df: DataFrame,
    extract_fingerprints: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
) -> np.ndarray:
    """Count the extracted fingerprints. Each cell is an upper bound on its fingerprints' counts.

    Each task builds a partial count table, and the partial tables are summed by stripe. The result
    takes 32 MB regardless of input size.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_CELLS, np.int64)
        for fingerprints in extract_fingerprints(batches):
            np.add.at(counts, cell_index(fingerprints), 1)
        for stripe, stripe_counts in enumerate(counts.reshape(_NUM_STRIPES, -1)):
            if stripe_counts.any():
                yield _serialize_stripe(stripe, stripe_counts)

    def sum_stripe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(NUM_CELLS // _NUM_STRIPES, np.int64)
        for batch in batches:
            for serialized in batch["counts"].to_pylist():
                total += _deserialize_counts(serialized)
        yield _serialize_stripe(batch["stripe"][0].as_py(), total)

    stripes_df = (
        df.mapInArrow(count_partition, _STRIPE_SCHEMA)
        .groupBy("stripe")
        .applyInArrow(sum_stripe, _STRIPE_SCHEMA)
    )
    count_table = np.zeros((_NUM_STRIPES, NUM_CELLS // _NUM_STRIPES), np.int64)
    for stripe, serialized in stripes_df.collect():
        count_table[stripe] = _deserialize_counts(serialized)
    return count_table.ravel()


def _serialize_stripe(stripe: int, counts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"stripe": [stripe], "counts": [zstandard.compress(counts.data, 1)]}
    )


def _deserialize_counts(serialized: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(serialized), np.int64)
