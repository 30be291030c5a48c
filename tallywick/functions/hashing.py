"""Deterministic, hash-based bucket assignment and random sampling.

Unlike ``rand``, the results depend only on the keys, not on partitioning or task retries.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_MODULUS = 2**32
_HEX_WORD_STARTS = (1, 9, 17, 25)

# The probability of a larger Poisson(1) weight is below double-precision machine epsilon.
_MAX_POISSON_WEIGHT = 17


def salted_bucket(user_id: Column, salt: Column, n_buckets: int) -> Column:
    """Return the MD5 digest of ``<user_id>-<salt>`` as a 128-bit integer, modulo ``n_buckets``.

    Spark has no 128-bit integer type, so the remainder is carried across four 32-bit words.
    """
    if not 0 < n_buckets < 2**31:
        raise ValueError(
            f"The number of buckets must be from 1 to 2**31 - 1, not {n_buckets}."
        )
    digest = F.md5(F.concat(user_id.cast("string"), F.lit("-"), salt))
    # If the bucket count is a power of two, only the last word affects the remainder.
    word_starts = (
        _HEX_WORD_STARTS if _WORD_MODULUS % n_buckets else _HEX_WORD_STARTS[-1:]
    )
    remainder = F.lit(0)
    for start in word_starts:
        word = F.conv(F.substring(digest, start, 8), 16, 10).cast("long")
        remainder = (remainder * _WORD_MODULUS + word) % n_buckets
    return remainder.cast("int")


def poisson_weight(hash_value: Column) -> Column:
    """Map a uniform 64-bit hash to a Poisson(1) sample by inverse transform sampling."""
    cdf = accumulate(
        math.exp(-1) / math.factorial(weight) for weight in range(_MAX_POISSON_WEIGHT)
    )
    first_threshold, *thresholds = (
        int(probability * 2**64) - 2**63 for probability in cdf
    )
    weight_expr = F.when(hash_value < first_threshold, 0)
    for weight, threshold in enumerate(thresholds, start=1):
        weight_expr = weight_expr.when(hash_value < threshold, weight)
    return weight_expr.otherwise(_MAX_POISSON_WEIGHT)
