"""Per-document term counting and TF-IDF scoring over Arrow batches.

Each document is one list of terms, so no shuffle is needed. ``idf`` is aligned with the
flattened terms and is null for out-of-vocabulary terms.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.arrays import (
    filter_items,
    get_parent_indices,
    to_lists,
    vectorized,
)


def inverse_document_frequency(doc_freq: Column, corpus_size: Column) -> Column:
    """Compute ``ln(N / df)`` without smoothing, so a term found in every document scores zero."""
    return F.log(corpus_size / doc_freq)


def bag_of_words(terms: Column) -> Column:
    """Return one ``(word, term_count)`` per distinct term, in order of first occurrence."""

    def bag(lists: pa.ListArray) -> pa.ListArray:
        row_indices, first_indices, counts = _count_terms(lists)
        entries = _to_struct_array(
            word=lists.flatten().take(first_indices), term_count=counts
        )
        return to_lists(entries, row_indices, len(lists))

    return vectorized(bag, "array<struct<word: string, term_count: int>>")(terms)


def scores_type(term_type: str) -> str:
    fields = f"term: {term_type}, first_position: int, term_count: int, tf: double, tfidf: double"
    return f"array<struct<{fields}>>"


def score_terms(terms: pa.ListArray, idf: pa.Array) -> pa.ListArray:
    """Score each distinct vocabulary term, returning ``scores_type`` in order of first occurrence.

    Out-of-vocabulary terms are excluded from both positions and document length.
    """
    in_vocab = filter_items(terms, idf.is_valid())
    row_indices, first_indices, counts = _count_terms(in_vocab)
    tf = counts / in_vocab.value_lengths().to_numpy()[row_indices]
    scores = _to_struct_array(
        term=in_vocab.flatten().take(first_indices),
        first_position=(
            first_indices - in_vocab.offsets.to_numpy()[row_indices] + 1
        ).astype(np.int32),
        term_count=counts,
        tf=tf,
        tfidf=tf * idf.drop_null().to_numpy()[first_indices],
    )
    return to_lists(scores, row_indices, len(terms))


def keywords_type(term_type: str) -> str:
    return f"struct<terms: array<{term_type}>, scores: array<double>>"


def best_terms(terms: pa.ListArray, idf: pa.Array, k: int) -> pa.StructArray:
    """Return the top ``k`` TF-IDF terms as ``keywords_type``, breaking ties by first occurrence."""
    scored = score_terms(terms, idf)
    row_indices = get_parent_indices(scored)
    entries = scored.flatten()
    # Tie-breaking relies on the sort being stable.
    sort_order = np.lexsort((-entries.field("tfidf").to_numpy(), row_indices))
    top_k = sort_order[
        np.arange(len(row_indices)) - scored.offsets.to_numpy()[row_indices] < k
    ]
    return _to_struct_array(
        terms=to_lists(
            entries.field("term").take(top_k), row_indices[top_k], len(terms)
        ),
        scores=to_lists(
            entries.field("tfidf").take(top_k), row_indices[top_k], len(terms)
        ),
    )


def _count_terms(terms: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, first flattened index and count of each distinct (row, term) pair."""
    row_indices = get_parent_indices(terms)
    encoded = terms.flatten().dictionary_encode()
    composite_codes = row_indices * len(encoded.dictionary) + encoded.indices.to_numpy()
    _, first_indices, counts = np.unique(
        composite_codes, return_index=True, return_counts=True
    )
    counts_by_index = np.zeros(len(composite_codes), np.int32)
    counts_by_index[first_indices] = counts
    first_indices = np.flatnonzero(counts_by_index)
    return row_indices[first_indices], first_indices, counts_by_index[first_indices]


def _to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
