"""Benchmark contamination detection using suffix arrays built over the training documents.

Each task splits its documents into shards and builds a word-level suffix array per shard. Every
suffix of every benchmark item is then looked up in each shard by binary search. The benchmark is
broadcast, so the corpus is never shuffled and no passage can become a hot key.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.arrays import to_lists
from starsift.functions.names import make_unique_column_name
from starsift.llm.batches import (
    BATCH_BYTES,
    Words,
    rebatch_texts,
    lookup_indices,
    append_end_markers,
)
from starsift.llm.suffix_array import NO_WORD, SuffixArray
from starsift.sources.scratch import IterationCheckpointer

# Words consist of ASCII letters, ASCII digits and any non-ASCII characters.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_BYTES_PER_ITEM = 32


@dataclass(frozen=True)
class SearchConfig:
    """Match threshold and memory limits for the contamination search.

    A match must be at least ``min_words`` long; shorter items match only if they occur in full.

    The size limits bound memory usage and do not affect results: ``shard_bytes`` is the training
    text indexed per suffix array, and ``block_bytes`` is the benchmark text broadcast at once.
    Larger benchmarks require one pass over the corpus per block.
    """

    min_words: int = 10
    shard_bytes: int = BATCH_BYTES
    block_bytes: int = 16 * 1024 * 1024


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Annotate each ``text`` with its exact matches against a benchmark of ``(item_id, text)``.

    Texts are compared word by word, ignoring ASCII punctuation and ASCII case. Adds:

    * ``n_words``: the document's word count, and ``n_hit``: the words covered by any match.
    * ``matches``: the longest match per item, as ``item_id``, ``doc_start``, ``item_start`` and
      ``length``, measured in words with zero-based offsets. Ties go to the earliest match.
    * ``contaminated``: whether there is any match.

    Null text has no words. Rows are searched independently, so duplicate rows get the same result.
    Benchmark items are deduplicated, and items with a null id are matched normally. An empty
    benchmark matches nothing, and an empty corpus returns no rows.
    """
    result_col = make_unique_column_name(docs, "found")
    matches = F.col(result_col)["matches"]
    output_columns = {
        "n_words": F.col(result_col)["n_words"],
        "n_hit": _span_union_length(F.col(result_col)["spans"]),
        "matches": F.sort_array(matches),
        "contaminated": F.size(matches) > 0,
    }
    return (
        _search_blocks(docs, benchmark, config, result_col)
        .withColumns(output_columns)
        .drop(result_col)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, leaving the rest unchanged."""
    result_col = make_unique_column_name(docs, "found")
    annotated_docs = _search_blocks(docs, benchmark, config, result_col)
    return annotated_docs.filter(F.size(F.col(result_col)["matches"]) == 0).drop(
        result_col
    )


def _search_blocks(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig, result_col: str
) -> DataFrame:
    items = benchmark.select("item_id", "text").distinct()
    n_bytes = items.agg(
        F.sum(F.zeroifnull(F.octet_length("text")) + _BYTES_PER_ITEM)
    ).first()[0]
    n_blocks = math.ceil((n_bytes or 1) / config.block_bytes)

    def search_block(block_id: int) -> Column:
        in_block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        return _find_overlaps(F.col("text"), items.filter(in_block), config)

    docs = docs.withColumn(result_col, search_block(0))
    checkpointer = IterationCheckpointer()
    for block_id in range(1, n_blocks):
        previous, current = F.col(result_col), search_block(block_id)
        arrays = [
            F.concat(previous[field], current[field]).alias(field)
            for field in ("spans", "matches")
        ]
        merged = F.struct(previous["n_words"].alias("n_words"), *arrays)
        docs = checkpointer.stage(docs).withColumn(result_col, merged)
    return docs


def _span_union_length(spans: Column) -> Column:
    """Count the positions covered by the union of ``spans``."""

    def make_accumulator(count: Column, end: Column) -> Column:
        return F.struct(
            count.cast("bigint").alias("n"), end.cast("bigint").alias("end")
        )

    def merge_span(acc: Column, span: Column) -> Column:
        start, end = (F.greatest(span[bound], acc["end"]) for bound in ("start", "end"))
        return make_accumulator(acc["n"] + end - start, end)

    return F.aggregate(
        F.sort_array(spans), make_accumulator(F.lit(0), F.lit(0)), merge_span
    )["n"]


def _find_overlaps(text: Column, block: DataFrame, config: SearchConfig) -> Column:
    table = block.toArrow()
    words = Words.split(table["text"].combine_chunks(), _SEPARATORS)
    ids = table["item_id"].combine_chunks()
    broadcast_items = block.sparkSession.sparkContext.broadcast((ids, vars(words)))
    id_type = block.schema["item_id"].dataType.simpleString()
    match_type = (
        f"struct<item_id {id_type}, doc_start bigint, item_start bigint, length bigint>"
    )
    span_type = "struct<start bigint, end bigint>"

    @F.arrow_udf(
        f"struct<n_words bigint, spans array<{span_type}>, matches array<{match_type}>>"
    )
    def benchmark_overlaps(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        item_ids, items = broadcast_items.value
        for shard in rebatch_texts(batches, config.shard_bytes):
            docs = Words.split(shard, _SEPARATORS)
            yield _search_shard(docs, item_ids, Words(**items), config.min_words)

    return benchmark_overlaps(text)


def _search_shard(
    docs: Words, item_ids: pa.Array, items: Words, min_words: int
) -> pa.Array:
    n_docs = len(docs.offsets) - 1
    item_lengths = np.diff(items.offsets)
    # End each document with a unique sentinel so matches cannot cross document boundaries.
    sentinels = len(docs.distinct) + np.arange(n_docs)
    words, doc_starts = append_end_markers(docs.codes, docs.offsets, sentinels)
    item_words = lookup_indices(items.distinct, docs.distinct, NO_WORD)[items.codes]
    query, item_starts = append_end_markers(item_words, items.offsets, NO_WORD)
    item_by_position = np.repeat(np.arange(len(item_lengths)), item_lengths + 1)
    suffixes = np.flatnonzero(query != NO_WORD)
    min_lengths = np.minimum(item_lengths, min_words)[item_by_position[suffixes]]

    index = SuffixArray(words, depth=item_lengths.max(initial=0))
    match_ends = np.zeros(len(words), np.int64)
    longest = np.zeros((5, 0), np.int64)
    for query_pos, shard_pos, length in index.maximal_matches(
        query, suffixes, min_lengths
    ):
        match_ends[shard_pos] = shard_pos + length
        doc = np.searchsorted(doc_starts, shard_pos, "right") - 1
        item = item_by_position[query_pos]
        offsets = shard_pos - doc_starts[doc], query_pos - item_starts[item]
        longest = _select_longest_matches(
            np.hstack([longest, [doc, item, *offsets, np.full_like(doc, length)]])
        )

    doc, item, *match_fields = longest
    field_names = ["item_id", "doc_start", "item_start", "length"]
    matches = pa.StructArray.from_arrays(
        [item_ids.take(item), *match_fields], field_names
    )
    fields = [
        np.diff(docs.offsets),
        _build_match_spans(match_ends, doc_starts),
        to_lists(matches, doc, n_docs),
    ]
    return pa.StructArray.from_arrays(fields, ["n_words", "spans", "matches"])


def _select_longest_matches(matches: np.ndarray) -> np.ndarray:
    """Return the longest match per (document, item) pair, sorted by document and then item."""
    doc, item, doc_start, item_start, length = matches
    matches = matches[:, np.lexsort([item_start, doc_start, -length, item, doc])]
    return matches[:, np.diff(matches[:2], prepend=-1).any(axis=0)]


def _build_match_spans(match_ends: np.ndarray, doc_starts: np.ndarray) -> pa.ListArray:
    """Build each document's matched spans from the end offset of the match at each position."""
    is_hit = np.maximum.accumulate(match_ends) > np.arange(len(match_ends))
    starts, ends = np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2).T
    doc = np.searchsorted(doc_starts, starts, "right") - 1
    bounds = [starts - doc_starts[doc], ends - doc_starts[doc]]
    return to_lists(
        pa.StructArray.from_arrays(bounds, ["start", "end"]), doc, len(doc_starts) - 1
    )
