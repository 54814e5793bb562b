import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from starsift.llm import queries
from starsift.llm.hamming import (
    find_hamming_edges,
    build_bucket_masks,
    build_tile_pairs,
)
from starsift.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.comparison import assert_rows
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_rows,
    make_prose,
    extract_words,
)


def reference_simhash(text):
    words = extract_words(text)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    bits = ["01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes)]
    return int("".join(bits) or "0", 2)


def signed(value):
    return value - (value >> 63 << 64)


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_pairs_within_radius(fingerprints, radius=3):
    fingerprints = np.array(fingerprints).view(np.uint64)
    return np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    ).tolist()


def make_random_walks(seed):
    """Generate fingerprint chains that flip one to five bits per step, plus one dense cluster."""
    rng = random.Random(seed)
    fingerprints = {0, 2**64 - 1, 2**63}
    for n_bits, n_steps in [(64, 8)] * 60 + [(11, 500)]:
        value = rng.getrandbits(64)
        for _ in range(n_steps):
            flipped_bits = rng.sample(range(n_bits), rng.randint(1, 5))
            value ^= sum(2 ** (63 - bit) for bit in flipped_bits)
            fingerprints.add(value)
    return list(map(signed, fingerprints))


@pytest.mark.parametrize(("radius", "tile_size"), [(3, 8), (3, 2048), (1, 40), (5, 16)])
def test_tiling_preserves_connected_components(spark, radius, tile_size):
    fingerprints = make_random_walks(radius)
    fingerprints_df = spark.createDataFrame(zip(fingerprints), "fingerprint bigint")
    expected = [
        (fingerprints[i], fingerprints[j])
        for i, j in find_pairs_within_radius(fingerprints, radius)
    ]
    actual = find_hamming_edges(fingerprints_df, radius, tile_size).collect()
    assert reference_connected_components(
        fingerprints, actual
    ) == reference_connected_components(fingerprints, expected)


def test_tile_size_is_bounded_and_distant_pairs_are_pruned(spark):
    fingerprints_df = spark.createDataFrame(
        zip(make_random_walks(0)), "fingerprint bigint"
    )
    popcount_diff = F.bit_count(F.col("right")[0]) - F.bit_count(F.col("left")[0])
    stats = (
        build_tile_pairs(fingerprints_df, 3, 16)
        .agg(F.min(popcount_diff), F.max(popcount_diff), F.max(F.size("left")))
        .first()
    )
    assert stats[:2] == (0, 3) and stats[2] <= 32


@pytest.mark.parametrize("n_stacks", [0, 3, 2**15, 2**22])
def test_close_fingerprints_share_a_bucket_for_any_bucket_count(n_stacks):
    masks = build_bucket_masks(n_stacks, 3)
    rng = random.Random(0)
    assert all(2 ** mask.bit_count() >= n_stacks for mask in masks)
    for _ in range(2000):
        differing_bits = sum(2**bit for bit in rng.sample(range(64), 3))
        assert any(differing_bits & mask == 0 for mask in masks)


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_rows()
    groups_df = near_duplicate_groups(
        make_documents_df(spark, rows, "fingerprint", "component_id")
    )
    expected = [
        (doc_id, signed(reference_simhash(text)), doc_id if extract_words(text) else 0)
        for doc_id, text in rows
    ]
    assert_rows(groups_df, expected)
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    long_text = make_prose(1, 3000)
    duplicate_text = make_prose(2)
    unique_text = make_prose(3)
    rows = [
        (7, long_text),
        (3, f"{long_text} again"),
        (None, long_text.upper()),
        (5, duplicate_text),
        (5, duplicate_text),
    ]
    rows += [(None, unique_text), (9, None), (8, " ")]
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, rows, "key", "place")
    )
    expected = [rows[1], (5, duplicate_text), (None, unique_text), (8, " ")]
    assert_rows(deduplicated_df, [(*row, "mine", "mine") for row in expected])


def test_sample_tables_match_reference(spark, data_dir, sample_documents):
    doc_ids, fingerprints = zip(
        *[(row.doc_id, reference_simhash(row.text)) for row in sample_documents]
    )
    edges = [
        (doc_ids[i], doc_ids[j])
        for i, j in find_pairs_within_radius(list(map(signed, fingerprints)))
    ]
    component_ids = reference_connected_components(doc_ids, edges)
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in zip(doc_ids, fingerprints)
    ]
    assert_rows(queries.near_duplicates(spark, data_dir), expected)
