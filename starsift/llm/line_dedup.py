"""Corpus-wide passage deduplication using sliding windows of lines."""

from collections.abc import Iterable

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from starsift.functions.names import make_unique_column_name
from starsift.llm.batches import as_bytes
from starsift.llm.columns import document_key, with_fields

WINDOW_LINES = 3

_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_lines": pa.int64(),
        "n_removed_lines": pa.int64(),
        "removed_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Remove the lines covered by duplicate windows from each ``text``.

    A window is ``window_lines`` consecutive non-blank lines, compared after stripping whitespace
    from each line. Every occurrence after the first, ordered by ``doc_id`` and then position, is a
    duplicate, even within one document. Overlapping duplicates are merged into spans, and blank
    lines inside a span are removed too. Adds ``n_lines``, ``n_removed_lines`` and ``removed_spans``
    (zero-based line numbers, end exclusive).

    No rows are dropped, even if no text remains. Null text stays null, and text shorter than a
    window is unchanged. Null ids sort last, and different texts with the same id are ordered by
    hash. Rows with the same id and text are treated as one document and get the same result.
    """
    key_col = make_unique_column_name(docs, "key")
    positions_col = make_unique_column_name(docs, "firsts")
    keyed = docs.withColumn(key_col, document_key())
    hashes = _window_hashes(F.col("text"), window_lines)
    windows = keyed.select(key_col, F.posexplode(hashes).alias("position", "hash"))
    # Join only first occurrences back to the documents; all other windows are duplicates.
    # This avoids joining on the hash, and each task shuffles one row per window, however frequent.
    first_occurrences = (
        windows.groupBy("hash")
        .agg(F.min(F.struct(key_col, "position")).alias("first"))
        .select("first.*")
        .groupBy(key_col)
        .agg(F.collect_list("position").alias(positions_col))
    )
    joined = keyed.join(first_occurrences, key_col, "left")
    result = _remove_duplicate_windows(
        F.col("text"), F.col(positions_col), window_lines
    )
    return with_fields(joined, result).drop(key_col, positions_col)


def _window_hashes(text: Column, window_lines: int) -> Column:
    """Hash each window to 128 bits, since 64-bit hashes would collide on a large corpus."""

    def hash_windows(text: bytes) -> list[bytes]:
        lines = list(filter(None, map(bytes.strip, text.split(b"\n"))))
        windows = zip(*(lines[offset:] for offset in range(window_lines)))
        return list(map(xxhash.xxh3_128_digest, map(b"\n".join, windows)))

    @F.arrow_udf("array<binary>")
    def window_hashes(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hash_windows(text.as_py()) for text in as_bytes(texts)],
            pa.list_(pa.binary()),
        )

    return window_hashes(text)


def _remove_duplicate_windows(
    text: Column, first_occurrences: Column, window_lines: int
) -> Column:
    @F.arrow_udf(from_arrow_type(_RESULT_TYPE))
    def deduplicate_lines(texts: pa.Array, first_positions: pa.Array) -> pa.Array:
        rows = zip(texts.cast(pa.large_binary()), first_positions.to_pylist())
        results = [
            _remove_duplicate_lines(text.as_py(), positions or (), window_lines)
            for text, positions in rows
        ]
        return pa.array(results, _RESULT_TYPE)

    return deduplicate_lines(F.make_valid_utf8(text), first_occurrences)


def _remove_duplicate_lines(
    text: bytes | None, first_occurrences: Iterable[int], window_lines: int
) -> tuple:
    if not text:
        return text, 0, 0, []
    lines = text.split(b"\n")
    non_blank_indices = [index for index, line in enumerate(lines) if line.strip()]
    duplicate_windows = set(
        range(len(non_blank_indices) - window_lines + 1)
    ).difference(first_occurrences)

    spans: list[tuple[int, int]] = []
    for window in sorted(duplicate_windows):
        start = non_blank_indices[window]
        end = non_blank_indices[window + window_lines - 1] + 1
        if spans and start <= spans[-1][1]:
            start, _ = spans.pop()
        spans.append((start, end))

    output_lines, position = [], 0
    for start, end in spans:
        output_lines += lines[position:start]
        position = end
    output_lines += lines[position:]
    return b"\n".join(output_lines), len(lines), len(lines) - len(output_lines), spans
