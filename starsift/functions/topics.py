"""Per-review inference (the E-step) for topic modelling."""

import numpy as np
import pyarrow as pa

from starsift.functions.arrays import get_parent_indices, to_lists

EXPECTED_COUNTS_TYPE = (
    "array<struct<token_id: bigint, n_documents: bigint, counts: array<double>>>"
)

# Dirichlet document-topic prior. Values below 1 favour fewer topics per review.
_CONCENTRATION = 0.1
_INFERENCE_ITERATIONS = 8


def expected_counts(terms: pa.ListArray, weights: pa.Array) -> pa.ListArray:
    """Compute expected topic counts for in-vocabulary terms from their per-topic ``weights``.

    Counts are aggregated per term over the whole batch, and all are returned in its first row.
    """
    in_vocab = weights.is_valid().to_numpy(zero_copy_only=False)
    rows = get_parent_indices(terms)[in_vocab]
    _, offsets, lengths = np.unique(rows, return_index=True, return_counts=True)
    topic_weights = (
        weights.flatten().to_numpy().reshape(len(rows), -1 if len(rows) else 1).T.copy()
    )

    posteriors = topic_weights / topic_weights.sum(axis=0)
    for _ in range(_INFERENCE_ITERATIONS):
        mixture = np.add.reduceat(posteriors, offsets, axis=1) + _CONCENTRATION
        # Approximate exp(digamma(mixture)), since NumPy has no digamma.
        posteriors = topic_weights * np.repeat(
            mixture**2 / (mixture + 0.5), lengths, axis=1
        )
        posteriors /= posteriors.sum(axis=0)

    ids, term_codes = np.unique(
        terms.flatten().to_numpy()[in_vocab], return_inverse=True
    )
    sums = np.array(
        [np.bincount(term_codes, probs, len(ids)) for probs in posteriors], float
    ).T
    counts = pa.ListArray.from_arrays(
        np.arange(len(ids) + 1) * len(posteriors), sums.ravel()
    )
    fields = [ids, np.bincount(term_codes), counts]
    term_stats = pa.StructArray.from_arrays(
        fields, ["token_id", "n_documents", "counts"]
    )
    return to_lists(term_stats, np.zeros(len(ids), int), len(terms))
