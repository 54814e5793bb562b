import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starsift.llm import queries
from starsift.llm.decontamination import (
    SearchConfig,
    drop_contaminated,
    find_contamination,
)
from starsift.llm.suffix_array import SuffixArray
from starsift.llm.tables import SCHEMAS, read_table
from tests.comparison import assert_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    make_prose,
    extract_words,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def reference_ngram_overlap(rows, items, ngram_size=10):
    """Yield each document's id, word count, matched word count and matching benchmark item ids."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = extract_words(text, WORD_PATTERN)
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            ngram_index[tuple(words[start : start + ngram_size])].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = extract_words(text, WORD_PATTERN)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(hit_positions), matched_ids


def longest_common_run(doc, item):
    def common_prefix_length(i, j):
        mismatches = [left != right for left, right in zip(doc[i:], item[j:])]
        return [*mismatches, True].index(True)

    runs = [
        (i, j, common_prefix_length(i, j))
        for i in range(len(doc))
        for j in range(len(item))
    ]
    return max(runs, key=lambda run: run[2])


@given(st.lists(st.integers(0, 2), min_size=3))
def test_suffixes_are_sorted(word_ids):
    words = [*word_ids, 3]
    order = SuffixArray(np.array(words), depth=len(words)).order
    assert order.tolist() == sorted(range(len(words)), key=lambda start: words[start:])


@pytest.mark.parametrize(
    "search", [SearchConfig(5), SearchConfig(5, shard_bytes=300, block_bytes=300)]
)
def test_reports_longest_matches_with_offsets(spark, search):
    rng = random.Random(0)
    rows = [(n, " ".join(rng.choices("abc", k=rng.randrange(40)))) for n in range(60)]
    items = [(n, ",".join(rng.choices("ABC", k=n))) for n in range(3, 18)]
    benchmark = spark.createDataFrame(items, SCHEMAS["benchmark"])
    result = find_contamination(
        make_documents_df(spark, rows), benchmark, search
    ).orderBy("doc_id")

    for row, (_, n_words, n_hit, item_ids) in zip(
        result.collect(), reference_ngram_overlap(rows, items, 5)
    ):
        assert (row.n_words, row.n_hit, row.contaminated) == (n_words, n_hit, n_hit > 0)
        assert row.matches == [
            (
                n,
                *longest_common_run(
                    row.text.split(), extract_words(dict(items)[n], WORD_PATTERN)
                ),
            )
            for n in sorted(item_ids)
        ]


def test_edge_case_rows(spark):
    excerpt = " ".join(EDGE_CASE_TEXTS[-1].split()[-12:])
    items = [
        (1, None),
        (2, "?!"),
        (3, "Two-words"),
        (3, "Two-words"),
        (4, "same " * 40),
    ]
    items += [(None, excerpt), (5, "ünïcode änd"), (6, "日本語"), (7, "one two")]
    benchmark = spark.createDataFrame(items, SCHEMAS["benchmark"])
    docs = make_documents_df(spark, make_edge_case_rows(), "found", "n_hit")
    result = find_contamination(docs, benchmark).collect()
    assert [
        (r.doc_id, r.n_words, r.n_hit, {m.item_id for m in r.matches}) for r in result
    ] == list(reference_ngram_overlap(make_edge_case_rows(), items))
    assert {row.found for row in result} == {"mine"}
    assert find_contamination(docs.limit(0), benchmark).collect() == []
    assert drop_contaminated(docs, benchmark.limit(0)).collect() == docs.collect()


def test_drops_documents_at_ten_word_overlap_threshold(spark):
    words = make_prose(9, 30).split()
    benchmark = spark.createDataFrame([(1, " ".join(words))], SCHEMAS["benchmark"])
    docs = make_documents_df(
        spark, [(n, f"zzz {' '.join(words[5:][:n])} zzz") for n in (9, 10)], "matches"
    )
    assert (
        drop_contaminated(docs, benchmark).collect()
        == docs.filter("doc_id = 9").collect()
    )


def test_matches_reference_on_sample_data(spark, data_dir, sample_documents):
    def digest(item_ids):
        return hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()

    items = read_table(spark, data_dir, "benchmark").collect()
    expected = reference_ngram_overlap(
        [(row.doc_id, row.text) for row in sample_documents], items
    )
    assert_rows(
        queries.benchmark_overlap(spark, data_dir).drop("longest_match", "matches"),
        [(*counts, len(ids), digest(ids), bool(ids)) for *counts, ids in expected],
    )
