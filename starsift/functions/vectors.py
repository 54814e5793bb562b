"""Sparse vectors, stored as the parallel array columns ``token_ids`` and ``weights``."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.arrays import get_parent_indices, to_lists

# Block size limits for matrix multiplication, which bound memory use per task.
_LEFT_BLOCK_ROWS = 256
_RIGHT_BLOCK_ROWS = 2048
_DENSE_CELLS = 4_000_000
_SPARSE_PRODUCTS = 1_000_000

# Sparse multiplication is cheaper for terms shared by less than this fraction of vector pairs.
_DENSE_SHARE = 0.002

# Number of highest-weighted terms kept per centroid, and number of k-means iterations.
_MAX_CENTROID_TERMS = 4096
_KMEANS_ITERATIONS = 8

# Rounding precision. Further digits depend on summation order and must not affect tie-breaking.
_DECIMALS = 13


def ml_vector_fields(size: Column, token_ids: Column, weights: Column) -> Column:
    """Build MLlib's sparse vector struct, which can be read back from Parquet as a vector."""
    return F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        size.cast("int").alias("size"),
        token_ids.alias("indices"),
        weights.alias("values"),
    )


def find_top_k_matches(
    queries: pa.Table, targets: pa.Table, k: int, query_cols: Sequence[str]
) -> pa.Table:
    """Return each query's ``query_cols`` with its top ``k`` targets by dot product.

    Ties are broken by lowest target id.
    """
    targets = targets.sort_by("id")
    k = min(k, targets.num_rows)
    top_scores = np.full((queries.num_rows, k), -np.inf)
    top_indices = np.zeros(top_scores.shape, np.int64)
    for rows, columns, products in _iter_dot_product_blocks(
        _to_sparse_entries(queries), _to_sparse_entries(targets)
    ):
        block_scores, block_indices = _pop_top_k(products, k)
        candidates = np.hstack([top_indices[rows], block_indices + columns.start])
        top_scores[rows], selected = _pop_top_k(
            np.hstack([top_scores[rows], block_scores]), k
        )
        top_indices[rows] = np.take_along_axis(candidates, selected, axis=1)
    matches = queries.select(query_cols).take(np.repeat(np.arange(queries.num_rows), k))
    matches = matches.append_column("match", targets["id"].take(top_indices.ravel()))
    return matches.append_column("similarity", pa.array(top_scores.ravel()))


def fit_centroids(sample: pa.Table, n_clusters: int) -> pa.Table:
    """Fit up to ``n_clusters`` unit centroids by spherical k-means, seeded with the first rows."""
    entries = _to_sparse_entries(sample)
    centroids = sample.slice(0, n_clusters)
    for _ in range(_KMEANS_ITERATIONS):
        labels = _dot_products(entries, _to_sparse_entries(centroids)).argmax(axis=1)
        means = [
            _compute_centroid(_to_sparse_entries(sample.filter(labels == i)))
            for i in np.unique(labels)
        ]
        token_ids, weights = zip(*means)
        centroids = pa.table(
            {"id": range(len(means)), "token_ids": token_ids, "weights": weights}
        )
    return centroids


def with_centroid_similarity(vectors: pa.Table, centroids: pa.Table) -> pa.Table:
    """Add ``leaf`` (nearest centroid) and ``closeness`` (cosine similarities divided by their max).

    Vectors sharing no term with any centroid are equally close to all and are spread evenly by id.
    """
    cosines = _dot_products(
        _to_sparse_entries(vectors), _to_sparse_entries(centroids.sort_by("id"))
    )
    max_cosine = cosines.max(axis=1, keepdims=True)
    closeness = np.divide(
        cosines, max_cosine, out=np.ones_like(cosines), where=max_cosine > 0
    )
    fallback = vectors["id"].to_numpy() % centroids.num_rows
    leaves = np.where(max_cosine[:, 0] > 0, cosines.argmax(axis=1), fallback).astype(
        np.int32
    )
    row_indices = np.repeat(np.arange(vectors.num_rows), centroids.num_rows)
    lists = to_lists(
        pa.array(closeness.astype(np.float32).ravel()), row_indices, vectors.num_rows
    )
    return vectors.append_column("leaf", pa.array(leaves)).append_column(
        "closeness", lists
    )


class _Entries(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    n_rows: int
    rows: np.ndarray
    words: np.ndarray
    weights: np.ndarray

    def within(self, term_mask: np.ndarray) -> "_Entries":
        """Filter to the terms selected by ``term_mask`` and reindex them from 0."""
        mask = term_mask[self.words]
        new_ids = np.cumsum(term_mask, dtype=np.int32) - 1
        return _Entries(
            self.n_rows, self.rows[mask], new_ids[self.words[mask]], self.weights[mask]
        )

    def block(self, rows: slice) -> "_Entries":
        span = slice(*np.searchsorted(self.rows, np.int32([rows.start, rows.stop])))
        local_rows = self.rows[span] - rows.start
        return _Entries(
            rows.stop - rows.start, local_rows, self.words[span], self.weights[span]
        )

    def dense(self, n_cols: int) -> np.ndarray:
        matrix = np.zeros((self.n_rows, n_cols))
        matrix[self.rows, self.words] = self.weights
        return matrix


def _to_sparse_entries(vectors: pa.Table) -> _Entries:
    token_ids, weights = (
        vectors[name].combine_chunks() for name in ("token_ids", "weights")
    )
    flat_arrays = (column.flatten().to_numpy() for column in (token_ids, weights))
    return _Entries(
        vectors.num_rows, get_parent_indices(token_ids).astype(np.int32), *flat_arrays
    )


def _compute_centroid(members: _Entries) -> tuple[np.ndarray, np.ndarray]:
    """Sum ``members`` and return the highest-weighted token ids and their L2-normalised weights."""
    sums = np.bincount(members.words, members.weights)
    nonzero = np.flatnonzero(sums)
    top_ids = np.sort(
        nonzero[np.argsort(-sums[nonzero], kind="stable")[:_MAX_CENTROID_TERMS]]
    )
    return top_ids.astype(np.int32), sums[top_ids] / np.linalg.norm(sums[top_ids])


def _pop_top_k(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pop each row's top ``k`` values in place, leftmost on ties; return them and their columns."""
    rows = np.arange(len(values))
    top_values = np.empty((len(values), k))
    columns = np.empty((len(values), k), np.int64)
    for i in range(k):
        columns[:, i] = values.argmax(axis=1)
        top_values[:, i] = values[rows, columns[:, i]]
        values[rows, columns[:, i]] = -np.inf
    return top_values, columns


def _dot_products(left: _Entries, right: _Entries) -> np.ndarray:
    products = np.empty((left.n_rows, right.n_rows))
    for rows, columns, block in _iter_dot_product_blocks(left, right):
        products[rows, columns] = block
    return products


def _iter_dot_product_blocks(
    left: _Entries, right: _Entries
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Yield pairwise dot products in blocks: dense for common terms, sparse for rare ones."""
    vocab_size = max(left.words.max(initial=0), right.words.max(initial=0)) + 1
    n_left, n_right = (
        np.bincount(side.words, minlength=vocab_size) for side in (left, right)
    )
    n_pairs = n_left * n_right
    is_common = n_pairs > _DENSE_SHARE * left.n_rows * right.n_rows
    is_rare = (n_pairs > 0) & ~is_common
    n_common = int(is_common.sum())
    left_common = left.within(is_common)
    right_common = right.within(is_common)
    left_rare = left.within(is_rare)
    right_rare = right.within(is_rare)

    max_block_rows = max(1, _DENSE_CELLS // max(1, n_common))
    for columns in _slices(right.n_rows, min(_RIGHT_BLOCK_ROWS, max_block_rows)):
        dense = right_common.block(columns).dense(n_common).T
        sparse = right_rare.block(columns)
        term_order = np.argsort(sparse.words, kind="stable")
        offsets = np.searchsorted(
            sparse.words[term_order], np.arange(is_rare.sum() + 1)
        )
        postings = sparse.rows[term_order]
        weights = sparse.weights[term_order]
        for rows in _slices(left.n_rows, min(_LEFT_BLOCK_ROWS, max_block_rows)):
            products = left_common.block(rows).dense(n_common) @ dense
            _add_sparse_products(
                products, left_rare.block(rows), offsets, postings, weights
            )
            yield rows, columns, products.round(_DECIMALS, out=products)


def _slices(length: int, step: int) -> Iterator[slice]:
    return (slice(start, min(start + step, length)) for start in range(0, length, step))


def _add_sparse_products(
    products: np.ndarray,
    left: _Entries,
    offsets: np.ndarray,
    postings: np.ndarray,
    weights: np.ndarray,
) -> None:
    """Multiply ``left`` by an inverted index and add the result to ``products`` in place.

    ``postings`` lists each term's output columns, starting at that term's entry in ``offsets``.
    """
    starts = offsets[left.words]
    counts = np.diff(offsets)[left.words]
    boundaries = np.arange(_SPARSE_PRODUCTS, counts.sum(), _SPARSE_PRODUCTS)
    for chunk in np.split(
        np.arange(len(counts)), np.searchsorted(counts.cumsum(), boundaries)
    ):
        n = counts[chunk]
        left_indices = np.repeat(chunk, n)
        right_indices = np.arange(len(left_indices)) + np.repeat(
            starts[chunk] - (n.cumsum() - n), n
        )
        flat_indices = (
            left.rows[left_indices] * products.shape[1] + postings[right_indices]
        )
        np.add.at(
            products.reshape(-1),
            flat_indices,
            left.weights[left_indices] * weights[right_indices],
        )
