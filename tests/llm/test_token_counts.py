from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import queries
from starsift.llm.batches import split_ranges_by_size, to_buffer
from starsift.llm.token_counts import count_tokens
from starsift.llm.vocabularies import Encoder, read_vocabulary, find_safe_boundaries
from tests.comparison import assert_rows
from tests.llm.samples import make_documents_df, make_edge_case_rows

FRAGMENTS = [*" " * 5, *"\n\r\t  　\x85▁aé1.'日😀", "the", "'s", "<|endoftext|>"]
FRAGMENTS += [*"\n\n\x1c\x00\u180e\u2028。;", "<s>"]
TEXTS = st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join))


@pytest.mark.parametrize("kind", ["pieces", "byte_pairs"])
def test_splitting_preserves_token_ids(
    request, monkeypatch, kind, piece_library, byte_pair_ids
):
    monkeypatch.setattr("starsift.llm.vocabularies._MEMO_BYTES", 10_000)
    reference_encode = piece_library.encode if kind == "pieces" else byte_pair_ids
    encoder = Encoder(request.getfixturevalue(kind), batch_bytes=40, segment_bytes=8)

    @settings(max_examples=400, deadline=None, database=None)
    @given(TEXTS)
    def assert_matches_reference(texts):
        expected = [reference_encode(text or "") for text in texts]
        batch = pa.array(texts, pa.string())
        token_ids, offsets = encoder.ids(batch)
        assert [
            token_ids[start:end].tolist() for start, end in pairwise(offsets)
        ] == expected
        assert encoder.lengths(batch).tolist() == list(map(len, expected))

    assert_matches_reference()


def test_tiktoken_rank_file_matches_equivalent_vocabulary(
    tokenizer_dir, byte_pairs, byte_pair_ids
):
    vocabulary = read_vocabulary("byte_bpe_50k.tiktoken", tokenizer_dir)
    texts = [
        (text or "").replace("<|endoftext|>", "") for _, text in make_edge_case_rows()
    ]
    token_ids, offsets = Encoder(vocabulary).ids(pa.array(texts))
    expected = list(map(byte_pair_ids, texts))
    assert [
        token_ids[start:end].tolist() for start, end in pairwise(offsets)
    ] == expected
    assert vocabulary.fallback_ids() == byte_pairs.fallback_ids()


def test_splits_text_without_spaces_at_line_breaks():
    data, offsets = to_buffer(pa.array(["日本。\n\n語\u3000\nx\n", "\ny"]))
    assert find_safe_boundaries(data, offsets).tolist() == [9, 19]


@given(st.lists(st.integers(0, 50)), st.integers(1, 100))
def test_batches_cover_all_rows_and_stay_near_the_limit(sizes, limit):
    ranges = list(split_ranges_by_size(np.array(sizes, int), limit))
    assert [row for start, end in ranges for row in range(start, end)] == list(
        range(len(sizes))
    )
    assert all(
        sum(sizes[start:end]) <= limit + max(sizes[start:end]) for start, end in ranges
    )


def test_rejects_vocabulary_without_safe_split_boundaries(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        read_vocabulary("word_bpe_49k.json", tokenizer_dir)


def test_handles_edge_case_rows(spark, pieces, piece_library):
    counts_df = count_tokens(
        make_documents_df(spark, make_edge_case_rows(), "n_tokens", "extra"), pieces
    )
    assert_rows(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "extra"),
        [
            (
                doc_id,
                len((text or "").encode()),
                len(piece_library.encode(text or "")),
                "mine",
            )
            for doc_id, text in make_edge_case_rows()
        ],
    )
    assert count_tokens(make_documents_df(spark, []), pieces).collect() == []


def test_invalid_utf8_bytes_count_as_replacement_characters(
    spark, pieces, piece_library
):
    # Deliberately invalid UTF-8.
    malformed_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert count_tokens(malformed_df, pieces).first().n_tokens == len(
        piece_library.encode("a�b")
    )


def test_sample_tables_match_reference(
    spark, data_dir, sample_documents, piece_library
):
    token_counts = map(
        len, piece_library.encode([row.text for row in sample_documents])
    )
    assert_rows(
        queries.token_counts(spark, data_dir),
        [
            (r.doc_id, len(r.text.encode()), n, n > 4096)
            for r, n in zip(sample_documents, token_counts)
        ],
    )
