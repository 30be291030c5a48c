"""Tests that salting spreads duplicate rows across all partitions, regardless of row order."""

import random
from collections import Counter
from types import SimpleNamespace

from pyspark import TaskContext

from tallywick.llm.dealing import SaltedPartitioner


def test_hot_key_is_spread_evenly_regardless_of_row_order(monkeypatch):
    monkeypatch.setattr(
        TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 3)
    )
    hashes = [-7] * 1000 + list(range(2000))
    assignments = []
    for seed in range(2):
        random.Random(seed).shuffle(hashes)
        partitioner = SaltedPartitioner(10)
        assignments.append(
            sorted((row_hash, partitioner.part_for(row_hash)) for row_hash in hashes)
        )
    assert assignments[0] == assignments[1]
    assert max(Counter(partition for _, partition in assignments[0]).values()) <= 301
