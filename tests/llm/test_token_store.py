import struct
import zlib

import pytest
from pyarrow import orc
from pyspark.sql import functions as F

from starsift.llm import queries
from starsift.llm.token_store import StoreLayout, TokenStore
from tests.comparison import assert_rows
from tests.llm.samples import make_documents_df, make_edge_case_rows, make_prose


def test_edge_case_rows_round_trip(spark, tmp_path, byte_pairs, byte_pair_ids):
    store = TokenStore(spark, str(tmp_path / "store"))
    store.write(
        make_documents_df(spark, make_edge_case_rows(), "shard", "offset"),
        byte_pairs,
        7,
        StoreLayout(n_shards=4),
    )
    rows = store.read().orderBy("start").collect()

    expected = [
        (doc_id, [*byte_pair_ids(text or ""), 7])
        for doc_id, text in make_edge_case_rows()
    ]
    assert_rows([(row.doc_id, row.token_ids) for row in rows], expected)
    doc_ids = [row.doc_id for row in rows]
    assert doc_ids == [*sorted(doc_ids[:-2]), None, None]
    assert [row.start for row in rows] == [
        0,
        *(r.start + len(r.token_ids) for r in rows[:-1]),
    ]
    with pytest.raises(FileExistsError):
        store.write(make_documents_df(spark, []), byte_pairs, 7)


def test_empty_store_returns_no_rows(spark, tmp_path, byte_pairs):
    store = TokenStore(spark, str(tmp_path / "store"))
    store.write(make_documents_df(spark, []), byte_pairs, 0)
    assert store.checksums().collect() == []


@pytest.fixture(scope="module")
def striped(spark, tmp_path_factory, byte_pairs):
    """Return a store with only even document IDs, along with its single multi-stripe ORC file."""
    store_dir = tmp_path_factory.mktemp("striped") / "store"
    docs_df = make_documents_df(
        spark, [(2 * n, make_prose(n, 20)) for n in range(12_000)]
    )
    store = TokenStore(spark, str(store_dir))
    store.write(docs_df, byte_pairs, 0, StoreLayout(n_shards=1, stripe_bytes=64 * 1024))
    return store, orc.ORCFile(next(store_dir.glob("tokens/*.orc")))


def test_stripes_are_read_by_separate_tasks(spark, striped):
    store, orc_file = striped
    assert orc_file.nstripes > 1 and orc_file.row_index_stride == 1000
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        partition_sizes = store.read().groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert (
        len(partition_sizes) > 1 and sum(size for _, size in partition_sizes) == 12_000
    )


def test_indexes_and_bloom_filters_prune_point_lookups(spark, striped):
    def count_scanned_rows(doc_id):
        lookup_df = spark.read.orc(f"{striped[0].path}/tokens").filter(
            F.col("doc_id") == doc_id
        )
        lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(5000) <= 1000
    # This odd ID is within the min/max statistics, so only a Bloom filter can rule it out.
    assert count_scanned_rows(5001) == 0


def test_sample_tables_match_reference(
    spark, data_dir, sample_documents, byte_pair_ids
):
    expected, offset = [], 0
    for row in sorted(sample_documents):
        token_ids = [*byte_pair_ids(row.text), 0]
        checksum = zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))
        expected.append((row.doc_id, offset, len(token_ids), checksum))
        offset += len(token_ids)
    assert_rows(queries.stored_tokens(spark, data_dir), expected)
