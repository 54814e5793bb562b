"""Exact Hamming distance search over 64-bit fingerprints using tiled comparisons.

A tile is a bounded array of fingerprints with the same popcount. Tile pairs are compared
exhaustively with XOR and bit count. A pair is pruned if its popcounts differ by more than the
radius, since it cannot contain a match.

Pruning skips about half of all tile pairs, which alone would leave the cost quadratic. Tiles are
therefore built within buckets (the ``stack`` column) of fingerprints that agree on a subset of
bits, chosen so that any two fingerprints within the radius share at least one bucket.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.skew import join_lookup

TILE_SIZE = 2048

# At most 10% of random fingerprints share a popcount, so a bucket holding this many tiles' worth
# of fingerprints needs only one tile per popcount.
_TILES_PER_BUCKET = 8
# Number of tile rows compared at once, chosen so the XOR results fit in the CPU cache.
_STRIP_SIZE = 32


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return ``(left, right)`` edges connecting all fingerprints within Hamming distance ``radius``.

    ``fingerprints`` must be a materialised table of distinct, non-null ``fingerprint`` values. Each
    tile pair's edges are reduced to a spanning forest, so dense clusters produce few rows but stay
    connected.
    """
    if not 0 <= radius < 32:
        raise ValueError("the radius must be from 0 to 31 bits")
    pairs = build_tile_pairs(fingerprints, radius, tile_size).select("left", "right")
    return pairs.mapInArrow(
        partial(_compare_tiles, radius=radius), "left bigint, right bigint"
    )


def build_tile_pairs(fingerprints: DataFrame, radius: int, tile_size: int) -> DataFrame:
    """Return the candidate tile pairs as array columns ``left`` and ``right``."""
    tiles = _build_tiles(fingerprints, radius, tile_size)
    left_popcount = F.col("own.n_bits")
    left_slice = F.col("own.slice")
    first_slice = F.when(F.col("n_bits") == left_popcount, left_slice).otherwise(0)
    left_tiles = (
        tiles.select(
            "stack", "n_slices", F.struct("n_bits", "slice").alias("own"), "tile"
        )
        .withColumn(
            "n_bits", F.explode(F.sequence(left_popcount, left_popcount + radius))
        )
        .withColumn("slice", F.explode(F.sequence(first_slice, F.col("n_slices") - 1)))
        .select("stack", "n_bits", "slice", F.col("tile").alias("left"))
    )
    right_tiles = tiles.withColumnRenamed("tile", "right").hint("merge")
    return left_tiles.join(right_tiles, ["stack", "n_bits", "slice"])


def _build_tiles(fingerprints: DataFrame, radius: int, tile_size: int) -> DataFrame:
    """Group fingerprints into tiles, splitting skewed buckets into several slices per popcount."""
    masks = build_bucket_masks(
        fingerprints.count() / (tile_size * _TILES_PER_BUCKET), radius
    )
    fingerprint = F.col("fingerprint")
    bucket_keys = [
        F.xxhash64(F.lit(mask), fingerprint.bitwiseAND(mask)) for mask in masks
    ]
    bucketed = fingerprints.select(
        fingerprint,
        F.bit_count(fingerprint).alias("n_bits"),
        F.explode(F.array(bucket_keys)).alias("stack"),
    )
    skewed_buckets = (
        bucketed.groupBy("stack", "n_bits")
        .count()
        .filter(F.col("count") > tile_size)
        .groupBy("stack")
        .agg(F.ceil(F.max("count") / tile_size).alias("n_slices"))
    )
    return (
        join_lookup(bucketed, skewed_buckets, ["stack"], "left")
        .fillna(1, ["n_slices"])
        .withColumn("slice", F.pmod(F.xxhash64(fingerprint), F.col("n_slices")))
        .groupBy("stack", "n_slices", "n_bits", "slice")
        .agg(F.collect_list(fingerprint).alias("tile"))
    )


def build_bucket_masks(n_buckets: float, radius: int) -> list[int]:
    """Build bit masks that each partition fingerprints into at least ``n_buckets`` buckets.

    Given ``radius + k`` disjoint bit blocks, two fingerprints within the radius agree on at least
    ``k``. There is one mask per combination of ``k`` blocks, so they match under at least one mask.
    """
    n_bits = math.ceil(math.log2(max(n_buckets, 1)))
    for k in range(1, 64 - radius):
        width = min(math.ceil(n_bits / k), 63 // (radius + k))
        if width * k >= n_bits:
            break
    blocks = [(2**width - 1) << (width * block) for block in range(radius + k)]
    return sorted({sum(subset) for subset in combinations(blocks, k)})


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right in zip(batch["left"], batch["right"]):
            edges = _find_pairs_within_radius(
                left.values.to_numpy(), right.values.to_numpy(), radius
            )
            if edges.size:
                yield pa.record_batch(
                    list(_spanning_forest(edges)), names=["left", "right"]
                )


def _find_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> np.ndarray:
    match_indices = []
    for start in range(0, len(left), _STRIP_SIZE):
        # View as unsigned because NumPy counts the bits of a signed integer's absolute value.
        differences = (left[start : start + _STRIP_SIZE, None] ^ right).view(np.uint64)
        match_indices.append(
            start * len(right) + np.flatnonzero(np.bitwise_count(differences) <= radius)
        )
    rows, columns = np.divmod(np.concatenate(match_indices), len(right))
    return np.stack([left[rows], right[columns]])[:, left[rows] != right[columns]]


def _spanning_forest(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_leaf = nodes[roots] != nodes
    return nodes[is_leaf], nodes[roots[is_leaf]]
