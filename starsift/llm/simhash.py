"""Near-duplicate document detection with SimHash (Charikar, 2002).

Similar texts get fingerprints that differ in few bits. Documents whose fingerprints are within the
Hamming radius share an edge, and each connected component forms a near-duplicate group.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.names import make_unique_column_name
from starsift.llm.batches import as_bytes
from starsift.llm.columns import document_key
from starsift.llm.hamming import find_hamming_edges
from starsift.operators.graph import connected_components
from starsift.operators.skew import join_lookup
from starsift.sources.scratch import stage

SHINGLE_WORDS = 3
RADIUS = 3

_SEED = 42
_SHINGLES_PER_STEP = 60_000


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    ``component_id`` is the smallest id in the document's group, and null only if no member has an
    id. Null and blank texts have fingerprint zero and are grouped like any other. Duplicate rows
    belong to the same group, and empty input gives empty output.
    """
    fingerprints = stage(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n_rows")
    )
    distinct_fingerprints = _with_component_labels(distinct_fingerprints, radius)
    groups = distinct_fingerprints.groupBy("group").agg(
        F.min("first").alias("component_id"), F.sum("n_rows").alias("size")
    )
    duplicates_df = join_lookup(
        distinct_fingerprints, groups.filter(F.col("size") > 1), ["group"]
    )
    duplicates_df = duplicates_df.select("fingerprint", "component_id")
    return join_lookup(fingerprints, duplicates_df, ["fingerprint"], "left").select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep exactly one row, unchanged, from each group of ``near_duplicate_groups``.

    The row with the smallest id is kept, with nulls sorted last. Ties are broken by a hash of the
    text and then by the other columns, so the result does not depend on row order.
    """
    key_col = make_unique_column_name(docs, "key")
    row_number_col = make_unique_column_name(docs, "place")
    fingerprints = docs.select(document_key(), fingerprint("text", shingle_words))
    fingerprints = fingerprints.toDF(key_col, "fingerprint")
    labelled_df = _with_component_labels(
        fingerprints.groupBy("fingerprint").agg(F.min(key_col).alias(key_col)), radius
    )
    canonical_keys = (
        labelled_df.groupBy("group").agg(F.min(key_col).alias(key_col)).drop("group")
    )

    # The window and the join share one shuffle of the texts, provided that the join key types match
    # exactly and the join is not a semi-join, which Spark would push below the window.
    keyed_df = docs.withColumn(
        key_col, document_key().cast(canonical_keys.schema[key_col].dataType)
    )
    dedup_window = Window.partitionBy(key_col).orderBy(
        F.xxhash64(F.struct("*").cast("string"))
    )
    deduplicated_df = keyed_df.withColumn(
        row_number_col, F.row_number().over(dedup_window)
    ).filter(F.col(row_number_col) == 1)
    return deduplicated_df.join(canonical_keys, key_col).drop(key_col, row_number_col)


def _with_component_labels(distinct_fingerprints: DataFrame, radius: int) -> DataFrame:
    """Add ``group``: the smallest fingerprint in each fingerprint's connected component."""
    distinct_fingerprints = stage(distinct_fingerprints)
    components = connected_components(
        find_hamming_edges(distinct_fingerprints.select("fingerprint"), radius)
    )
    labelled_df = distinct_fingerprints.join(
        components.toDF("fingerprint", "group"), "fingerprint", "left"
    )
    return labelled_df.withColumn("group", F.coalesce("group", "fingerprint"))


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed integer.

    ASCII letters are lower-cased and words are split on ASCII whitespace. Each shingle of
    ``shingle_words`` words is joined with spaces and hashed with XXH64; a shorter text forms one
    shingle. A bit is set if it is set in over half the hashes, counting duplicates, so a tied bit
    is 0 and a text without words has fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in as_bytes(texts)]
        )

    return simhash(text)


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, shift, None) for shift in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_SEED))
    votes = np.zeros(64, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLES_PER_STEP)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(bits)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), "big", signed=True)
