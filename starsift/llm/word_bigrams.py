"""Word bigram counts for a corpus, materialized by word for repeated scans.

Texts are tokenized once. Word ids are assigned with a join, so the vocabulary is never collected or
broadcast. Counts are shuffled as compressed arrays instead of one row per bigram.
"""

from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.batches import BATCH_BYTES, Words, rebatch_texts
from starsift.operators.ordering import with_index
from starsift.operators.partitioning import shuffle_partitions
from starsift.sources.scratch import staged

# Two ids are reserved: one for text boundaries, and one for rare or out-of-vocabulary words.
BOUNDARY, RARE = 0, 1
N_FIXED_CLASSES = 2

# Counting uses larger batches than usual, since each batch emits one row per distinct word.
_COUNTING_BYTES = 3 * BATCH_BYTES // 2
_CHUNK_SCHEMA = "words array<string>, counts array<bigint>, bigrams binary"
_BLOCK_SCHEMA = "block bigint, neighbours binary"
_KEYS_PER_MERGE = 2**20


@dataclass(frozen=True)
class Block:
    """Sparse neighbour counts for a block of words.

    Slot ``2 * i`` holds the left neighbours of ``ids[i]``, and slot ``2 * i + 1`` the right ones.
    """

    ids: np.ndarray
    slots: np.ndarray
    neighbours: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class BlockLayout:
    """Assigns word ids to blocks round-robin, to spread frequent words evenly."""

    n_ids: int
    n_blocks: int

    def read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        for block_id, packed in _iter_rows(batches):
            keys, counts = _unpack(packed)
            ids = np.arange(block_id.as_py(), self.n_ids, self.n_blocks)
            yield Block(ids, *_split_keys(keys, self.n_ids), counts)

    def deal(self, chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Partition each chunk's bigrams by block, emitting each bigram for both of its words."""
        block_stride = 2 * -(-self.n_ids // self.n_blocks) * self.n_ids
        for n_words, bigrams, id_mapping in _iter_rows(chunks):
            ids = np.append(BOUNDARY, np.full(n_words.as_py(), RARE))
            if id_mapping.is_valid:
                positions, global_ids = (
                    field.to_numpy() for field in id_mapping.values.flatten()
                )
                ids[1 + positions] = global_ids
            indices_in_block, block_ids = _split_keys(ids, self.n_blocks)
            base_keys = block_ids * block_stride + 2 * indices_in_block * self.n_ids

            keys, counts = _unpack(bigrams)
            left, right = _split_keys(keys, len(ids))
            keys = np.append(
                base_keys[right] + ids[left], base_keys[left] + self.n_ids + ids[right]
            )
            keys, counts = np.unique(
                np.repeat(keys, np.tile(counts, 2)), return_counts=True
            )
            offsets = np.searchsorted(keys, np.arange(self.n_blocks + 1) * block_stride)
            packed = [
                _pack(keys[a:b] % block_stride, counts[a:b])
                for a, b in pairwise(offsets)
                if a < b
            ]
            yield pa.record_batch(
                {"block": np.flatnonzero(np.diff(offsets)), "neighbours": packed}
            )


@dataclass(frozen=True)
class Bigrams:
    """The vocabulary and bigram counts of a corpus.

    ``words`` has columns ``word``, ``count`` and ``id``. Use ``layout`` to decode ``blocks``.
    """

    words: DataFrame
    blocks: DataFrame
    layout: BlockLayout


@contextmanager
def stored_bigrams(
    docs: DataFrame, min_count: int, block_words: int
) -> Iterator[Bigrams]:
    """Count the bigrams in ``text`` and stage them in tables scoped to the ``with`` block.

    Words that occur at least ``min_count`` times get ids starting at ``N_FIXED_CLASSES``, in
    descending order of frequency.
    """
    chunks = docs.select("text").mapInArrow(_count_chunks, _CHUNK_SCHEMA)
    chunks = chunks.withColumn("chunk", F.monotonically_increasing_id())
    n_partitions = shuffle_partitions(docs.sparkSession)
    with ExitStack() as stack:
        with staged(chunks.withColumn("n_words", F.size("words"))) as chunks:
            partial_counts = chunks.select(
                F.inline(F.arrays_zip("words", "counts"))
            ).toDF("word", "count")
            words = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
            words, is_rare = (
                stack.enter_context(staged(words)),
                F.col("count") < min_count,
            )
            frequent_words = with_index(
                words.filter(~is_rare),
                [F.desc("count"), "word"],
                "id",
                (),
                N_FIXED_CLASSES,
            )
            frequent_words = stack.enter_context(staged(frequent_words))
            n_ids = N_FIXED_CLASSES + frequent_words.count()
            layout = BlockLayout(n_ids, -(-n_ids // block_words))

            id_mappings = (
                chunks.select("chunk", F.posexplode("words").alias("position", "word"))
                .join(frequent_words.hint("shuffle_hash"), "word")
                .groupBy("chunk")
                .agg(F.collect_list(F.struct("position", "id")).alias("numbered"))
            )
            with staged(id_mappings) as id_mappings:
                blocks = (
                    chunks.repartition(n_partitions, "chunk")
                    .join(id_mappings.hint("merge"), "chunk", "left")
                    .select("n_words", "bigrams", "numbered")
                    .mapInArrow(layout.deal, _BLOCK_SCHEMA)
                    .repartition(n_partitions, "block")
                    .sortWithinPartitions("block")
                    .mapInArrow(_merge_blocks, _BLOCK_SCHEMA)
                )
                blocks = stack.enter_context(staged(blocks))
        rare_words = words.filter(is_rare).withColumn("id", F.lit(RARE))
        yield Bigrams(frequent_words.unionByName(rare_words), blocks, layout)


def _count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row of word and bigram counts per batch of texts.

    Bigrams use chunk-local word ids starting at 1, since 0 is reserved for ``BOUNDARY``.
    """
    for words in map(
        Words.split,
        rebatch_texts((batch["text"] for batch in batches), _COUNTING_BYTES),
    ):
        codes = np.insert(words.codes.astype(np.int64) + 1, words.offsets, BOUNDARY)
        keys = codes[:-1] * (1 + len(words.distinct)) + codes[1:]
        fields = words.distinct.cast(pa.string()), np.bincount(words.codes)
        list_columns = [
            pa.ListArray.from_arrays([0, len(field)], field) for field in fields
        ]
        bigrams = pa.array([_pack(*np.unique(keys, return_counts=True))])
        yield pa.record_batch([*list_columns, bigrams], ["words", "counts", "bigrams"])


def _merge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum each block's counts incrementally to limit memory use. Rows must be grouped by block."""
    for block_id, rows in groupby(_iter_rows(batches), lambda row: row[0].as_py()):
        partials, n_pending = [], 0
        for _, packed in rows:
            partials.append(_unpack(packed))
            n_pending += len(partials[-1][0])
            if n_pending > max(_KEYS_PER_MERGE, len(partials[0][0])):
                partials, n_pending = [_sum_by_key(partials)], 0
        yield pa.record_batch(
            {"block": [block_id], "neighbours": [_pack(*_sum_by_key(partials))]}
        )


def _sum_by_key(
    partials: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partials))
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat(counts[order], starts)


def _pack(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Serialize sorted keys and their counts.

    Keys are delta-encoded, and both columns are split into byte planes to improve compression.
    """
    columns = np.diff(keys, prepend=0), counts
    widths = [np.min_scalar_type(column.max()).itemsize for column in columns]
    planes = b"".join(
        column.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T.tobytes()
        for column, width in zip(columns, widths)
    )
    header = np.array([len(keys), *widths], "<u4").tobytes()
    return header + pa.compress(planes, "zstd", asbytes=True)


def _unpack(packed: pa.BinaryScalar) -> tuple[np.ndarray, np.ndarray]:
    data = packed.as_buffer()
    header = np.frombuffer(data, "<u4", 3)
    n_keys, delta_width, count_width = header.tolist()
    planes = pa.decompress(
        data[header.nbytes :], n_keys * (delta_width + count_width), "zstd"
    )
    planes = np.frombuffer(planes, np.uint8).reshape(-1, n_keys)
    return np.cumsum(_from_byte_planes(planes[:delta_width])), _from_byte_planes(
        planes[delta_width:]
    )


def _from_byte_planes(planes: np.ndarray) -> np.ndarray:
    values = planes[-1].astype(np.int64)
    for plane in planes[-2::-1]:
        values <<= 8
        values |= plane
    return values


def _split_keys(keys: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    quotient = keys // base
    return quotient, keys - quotient * base


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Scalar, ...]]:
    return (row for batch in batches for row in zip(*batch.columns))
