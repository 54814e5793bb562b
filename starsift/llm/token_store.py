"""ORC storage for a tokenised corpus, which training jobs can scan in parallel or query by id.

``<path>/tokens`` holds one row per document, in ascending ``doc_id`` order within and across the
shard files. ``<path>/manifest`` holds one row per shard and is written last. ORC run-length encodes
all integer columns and splits files into stripes that separate tasks can read. Stripe statistics
and a row index with Bloom filters on ``doc_id`` let point lookups skip nearly all the data.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsift.llm.batches import rebatch_rows, append_end_markers
from starsift.llm.vocabularies import Encoder, Vocabulary, broadcast_encoder
from starsift.sources import filesystem


@dataclass(frozen=True)
class StoreLayout:
    """File layout options. Without ``n_shards``, Spark's default shuffle partitioning applies."""

    n_shards: int | None = None
    stripe_bytes: int = 16 * 1024 * 1024
    rows_per_index_entry: int = 1000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def orc_options(self) -> dict[str, object]:
        return {
            "compression": self.compression,
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.rows_per_index_entry,
            "orc.create.index": True,
            "orc.row.index.stride": self.rows_per_index_entry,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


@dataclass(frozen=True)
class TokenStore:
    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        vocabulary: Vocabulary,
        end_id: int,
        layout: StoreLayout = StoreLayout(),
    ) -> None:
        """Tokenise each full ``text``, append ``end_id`` and write it. The path must not exist.

        Every row is stored, including duplicates; columns other than ``doc_id`` and ``text`` are
        ignored. Null text is treated as empty and stored as just ``end_id``. Null ids sort last,
        and texts with the same id are ordered by hash. Empty input gives a readable, empty store.
        """
        filesystem.require_absent(self.spark, self.path)
        sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
        partition_args = [layout.n_shards] if layout.n_shards else []
        # Shuffle before tokenising, because the text is smaller than its token ids.
        partitioned_df = docs.select("doc_id", "text").repartitionByRange(
            *partition_args, *sort_keys
        )
        encoded_df = _encode_shards(
            partitioned_df.sortWithinPartitions(*sort_keys), vocabulary, end_id
        )
        encoded_df.write.options(**layout.orc_options()).orc(f"{self.path}/tokens")

        shards = self._tokens().groupBy("shard")
        manifest = shards.agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            F.count("*").alias("n_documents"),
            F.sum("n_tokens").alias("n_tokens"),
        )
        shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col(
            "n_tokens"
        )
        manifest.withColumn("shard_start", shard_start).write.orc(
            f"{self.path}/manifest"
        )

    def manifest(self) -> DataFrame:
        """Return each shard's id range, document and token counts, and starting token offset."""
        return self.spark.read.orc(f"{self.path}/manifest")

    def read(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``token_ids``.

        No shuffle is needed, and filters on ``doc_id`` are pushed down to the ORC indexes.
        """
        # Small enough to broadcast: one row of two numbers per file.
        shard_starts = F.broadcast(self.manifest().select("shard", "shard_start"))
        start = (F.col("shard_start") + F.col("offset")).alias("start")
        joined_df = self._tokens().join(shard_starts, "shard")
        return joined_df.select("doc_id", start, "n_tokens", "token_ids")

    def checksums(self) -> DataFrame:
        """Like ``read``, with ``ids_crc32`` replacing ``token_ids``, to verify a store or copy."""
        return (
            self.read()
            .withColumn("ids_crc32", _crc32(F.col("token_ids")))
            .drop("token_ids")
        )

    def _tokens(self) -> DataFrame:
        return self.spark.read.orc(f"{self.path}/tokens")


def _encode_shards(
    sorted_df: DataFrame, vocabulary: Vocabulary, end_id: int
) -> DataFrame:
    """Encode each partition as a shard, recording each document's token ``offset`` within it."""
    get_encoder = broadcast_encoder(Encoder(vocabulary))

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_written = 0
        for batch in rebatch_rows(batches):
            ids, offsets = append_end_markers(*get_encoder().ids(batch["text"]), end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "offset": n_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": pa.ListArray.from_arrays(
                        pa.array(offsets, pa.int32()), ids
                    ),
                }
            )
            n_written += len(ids)

    texts = sorted_df.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )
    schema = "doc_id bigint, offset bigint, n_tokens bigint, token_ids array<int>"
    return texts.mapInArrow(encode_shard, schema).withColumn(
        "shard", F.spark_partition_id()
    )


def _crc32(token_ids: Column) -> Column:
    """Compute the CRC-32 of the token ids as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("bigint")
    def ids_crc32(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in id_lists]
        )

    return ids_crc32(token_ids)
