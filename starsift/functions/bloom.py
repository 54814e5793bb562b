"""A Bloom filter that is built from a DataFrame and can be probed inside UDFs."""

import hashlib
from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# With four hashes from one MD5 digest, this gives a false positive rate of about 2 in 10,000.
_BITS_PER_KEY = 32
_MIN_BITS, _MAX_BITS = 2**16, 2**28


def build_bloom_filter(df: DataFrame, key: Column) -> np.ndarray:
    """Build a Bloom filter on a string ``key`` as a bitset of 64-bit words, at most 32 MiB."""
    n_words = min(max(df.count() * _BITS_PER_KEY, _MIN_BITS), _MAX_BITS) // 64
    hashes = [
        F.conv(F.md5(key).substr(1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)
    ]
    nonzero_words = (
        df.select(F.explode(F.array(hashes)).alias("hash"))
        .groupBy(F.shiftright("hash", 6) % n_words)
        .agg(F.bit_or(F.expr("shiftleft(1L, int(hash % 64))")))
        .toArrow()
    )
    bitset = np.zeros(n_words, np.int64)
    bitset[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return bitset


def may_contain(bitset: np.ndarray, keys: Iterable[str]) -> np.ndarray:
    """Test each key for membership. False positives are possible; false negatives are not."""
    digests = b"".join(
        hashlib.md5(key.encode(), usedforsecurity=False).digest() for key in keys
    )
    hashes = np.frombuffer(digests, ">u4").astype(np.int64).reshape(-1, 4)
    return (bitset[(hashes >> 6) % len(bitset)] >> (hashes % 64) & 1).all(axis=1)
