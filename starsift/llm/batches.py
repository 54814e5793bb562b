"""Helpers for processing Arrow batches of text within a task. Null text is treated as empty."""

import math
import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

WHITE_SPACE = b" \t\n\v\f\r"

# Target bytes of text per batch. Memory use is a small multiple of this, regardless of row count.
BATCH_BYTES = 8 * 1024 * 1024


def as_bytes(texts: pa.Array) -> pa.LargeBinaryArray:
    return texts.cast(pa.large_binary()).fill_null(b"")


def to_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit them."""
    texts = as_bytes(texts)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_buffer(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.LargeStringArray:
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def append_end_markers(
    values: np.ndarray, offsets: np.ndarray, markers: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Append a marker to each sequence delimited by ``offsets`` and adjust the offsets."""
    return np.insert(values, offsets[1:], markers), offsets + np.arange(len(offsets))


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into contiguous ranges of similar total size, at most ``limit`` plus one item."""
    offsets = lengths_to_offsets(sizes)
    n_ranges = max(1, -(-offsets[-1] // limit))
    boundaries = np.searchsorted(offsets, np.arange(n_ranges) * offsets[-1] / n_ranges)
    return pairwise(np.unique(np.append(boundaries, len(sizes))).tolist())


def rebatch_texts(
    batches: Iterable[pa.Array], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.Array]:
    """Split texts into batches of similar byte size rather than row count, preserving order."""
    for texts in batches:
        for start, end in split_ranges_by_size(_byte_lengths(texts), batch_bytes):
            yield texts[start:end]


def rebatch_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Like ``rebatch_texts``, for record batches with a ``text`` column."""
    for batch in batches:
        for start, end in split_ranges_by_size(
            _byte_lengths(batch["text"]), BATCH_BYTES
        ):
            yield batch[start:end]


def _byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> "Words":
        """Lowercase ASCII letters and tokenize on whitespace and other ASCII ``separators``."""
        translation_table = bytes.maketrans(
            separators + string.ascii_uppercase.encode(),
            b" " * len(separators) + string.ascii_lowercase.encode(),
        )
        data, offsets = to_buffer(texts)
        tokens = pc.ascii_split_whitespace(
            from_buffer(data.tobytes().translate(translation_table), offsets)
        )
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = tokens.values.filter(is_word).dictionary_encode()
        word_offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), word_offsets)


def lookup_indices(
    values: pa.Array, value_set: pa.Array, default: int = -1
) -> np.ndarray:
    """Return the index of each value in ``value_set``, or ``default`` if it is not found."""
    indices = pc.index_in(values, value_set=value_set.cast(values.type))
    return indices.fill_null(default).to_numpy().astype(np.int64)


def count_cells(
    df: DataFrame,
    index_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Return an array of ``shape`` counting how often ``index_fn`` yields each flat index."""
    n_cells = math.prod(shape)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_cells, np.int64)
        for indices in index_fn(batches):
            counts += np.bincount(indices, minlength=n_cells)
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    sums = (
        df.mapInArrow(count_partition, "cell bigint, n bigint")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(n_cells)
    counts[sums[0].to_numpy()] = sums[1].to_numpy()
    return counts.reshape(shape)
