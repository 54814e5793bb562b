"""Word class induction with exchange clustering (Kneser and Ney, 1993).

Each exchange reassigns a word to the class that maximizes the likelihood of the training text under
a class bigram model.

1. Classes are initialized from the most frequent words, the *core*. Their bigram counts fit in a
   fixed-size matrix, on which exchanges run sequentially. The remaining words are then assigned.
2. Spark sweeps over all words in parallel, as in Uszkoreit and Brants (2008). Each sweep recomputes
   the context and class bigram counts from the current class of every neighbour. Only the class
   assignments are collected and broadcast, at one byte per word.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.word_bigrams import (
    BOUNDARY,
    N_FIXED_CLASSES,
    RARE,
    Bigrams,
    Block,
    stored_bigrams,
)
from starsift.sources.scratch import stage

_WORDS_PER_STEP = 256
# Gains below this fraction of the log-likelihood terms are treated as floating-point error.
_ROUNDING_TOLERANCE = 1e-14


@dataclass(frozen=True)
class ClusteringConfig:
    """Parameters for exchange clustering.

    ``n_classes`` includes the two fixed classes. Words that occur fewer than ``min_count`` times
    stay ``RARE``. The core and then the full vocabulary are swept until convergence, at most
    ``max_sweeps`` times each. A task loads the bigrams of ``block_words`` words at a time; this
    does not limit the number of words clustered.
    """

    n_classes: int = 64
    core_words: int = 1024
    min_count: int = 3
    max_sweeps: int = 10
    block_words: int = 8192

    def __post_init__(self) -> None:
        if not N_FIXED_CLASSES < self.n_classes <= 256:
            raise ValueError("there must be 3 to 256 classes")


def cluster_words(
    docs: DataFrame, config: ClusteringConfig = ClusteringConfig()
) -> DataFrame:
    """Return a staged table of every ``word`` in the texts, with its ``count`` and ``word_class``.

    Texts are split on ASCII whitespace and A-Z is lowercased; null texts have no words. Exchanges
    run in a fixed order on exact counts, so the result does not depend on partitioning.
    """
    with stored_bigrams(docs, config.min_count, config.block_words) as bigrams:
        classes = _cluster_all_words(
            bigrams, _cluster_core_words(bigrams, config), config
        )

        @F.arrow_udf("int")
        def lookup_class(ids: pa.Array) -> pa.Array:
            return pa.array(classes[ids.to_numpy()], pa.int32())

        return stage(
            bigrams.words.select(
                "word", "count", lookup_class("id").alias("word_class")
            )
        )


def run_exchange_clustering(
    bigrams: np.ndarray, n_classes: int, max_sweeps: int
) -> np.ndarray:
    """Return the class of each word in a bigram matrix whose first rows are the fixed classes."""
    n_words = len(bigrams) - N_FIXED_CLASSES
    classes = np.append(
        [BOUNDARY, RARE],
        N_FIXED_CLASSES + np.arange(n_words) % (n_classes - N_FIXED_CLASSES),
    )
    pair_counts = class_bigrams(bigrams, classes, n_classes)
    class_counts = pair_counts.sum(axis=0)

    def update_counts(
        word_class: int,
        sign: int,
        left: np.ndarray,
        right: np.ndarray,
        self_count: float,
    ) -> None:
        pair_counts[:, word_class] += sign * left
        pair_counts[word_class, :] += sign * right
        pair_counts[word_class, word_class] += sign * self_count
        class_counts[word_class] += sign * (left.sum() + self_count)

    for _ in range(max_sweeps):
        previous_classes = classes.copy()
        for word in range(N_FIXED_CLASSES, len(bigrams)):
            self_count = bigrams[word, word]
            neighbour_counts = (bigrams[:, word], bigrams[word, :])
            contexts = np.array(
                [np.bincount(classes, counts, n_classes) for counts in neighbour_counts]
            )
            contexts[:, classes[word]] -= self_count
            update_counts(classes[word], -1, *contexts, self_count)
            (gains,) = _likelihood_gains(
                contexts.reshape(1, -1), pair_counts, class_counts, self_count
            )
            classes[word] = N_FIXED_CLASSES + gains[N_FIXED_CLASSES:].argmax()
            update_counts(classes[word], +1, *contexts, self_count)
        if np.array_equal(classes, previous_classes):
            break
    return classes


def class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    one_hot = np.eye(n_classes)[classes]
    return one_hot.T @ bigrams @ one_hot


def _cluster_core_words(bigrams: Bigrams, config: ClusteringConfig) -> np.ndarray:
    """Cluster the core words and return the class of each id. All other words stay ``RARE``."""
    n_ids = bigrams.layout.n_ids
    size = min(n_ids, N_FIXED_CLASSES + config.core_words)
    id_to_row = np.full(n_ids, RARE, np.min_scalar_type(size))
    id_to_row[:size] = np.arange(size)
    classes = run_exchange_clustering(
        _count_class_bigrams(bigrams, id_to_row, size),
        config.n_classes,
        config.max_sweeps,
    )
    return classes.astype(np.uint8)[id_to_row]


def _cluster_all_words(
    bigrams: Bigrams, classes: np.ndarray, config: ClusteringConfig
) -> np.ndarray:
    """Assign initial classes to the non-core words, then iteratively refine all assignments."""
    n_classes = config.n_classes
    classes = _sweep(
        bigrams, classes, _count_class_bigrams(bigrams, classes, n_classes)
    )
    pair_counts = _count_class_bigrams(bigrams, classes, n_classes)
    for sweep in range(config.max_sweeps):
        best_classes = _sweep(bigrams, classes, pair_counts)
        ids_to_move = np.random.default_rng(sweep).permutation(
            np.flatnonzero(best_classes != classes)
        )
        # Each move improves the likelihood in isolation. If the combined update does not, defer
        # half of the moves to the next sweep and retry.
        while len(ids_to_move):
            candidate_classes = classes.copy()
            candidate_classes[ids_to_move] = best_classes[ids_to_move]
            candidate_counts = _count_class_bigrams(
                bigrams, candidate_classes, n_classes
            )
            if _log_likelihood(candidate_counts) > _log_likelihood(pair_counts):
                classes = candidate_classes
                pair_counts = candidate_counts
                break
            ids_to_move = ids_to_move[: len(ids_to_move) // 2]
        if not len(ids_to_move):
            break
    return classes


def _count_class_bigrams(
    bigrams: Bigrams, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Return the class bigram count matrix for the whole corpus."""
    layout, n_cells = bigrams.layout, n_classes**2

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(2 * n_cells)
        for block in layout.read(batches):
            row_offsets = classes_bc.value[block.ids, None] * np.int64(n_classes) + [
                n_cells,
                0,
            ]
            cells = row_offsets.take(block.slots) + classes_bc.value.take(
                block.neighbours
            )
            sums += np.bincount(cells, block.counts, len(sums))
        # Every bigram is stored under both of its words, so only one direction is needed.
        nonzero_cells = np.flatnonzero(sums[:n_cells])
        yield pa.record_batch({"cell": nonzero_cells, "n": sums[nonzero_cells]})

    with _broadcast(bigrams, classes) as classes_bc:
        partial_counts = bigrams.blocks.mapInArrow(
            count_partition, "cell bigint, n double"
        )
        totals = partial_counts.groupBy("cell").sum("n").toArrow()
    pair_counts = np.zeros(n_cells)
    pair_counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return pair_counts.reshape(n_classes, n_classes)


def _sweep(
    bigrams: Bigrams, classes: np.ndarray, pair_counts: np.ndarray
) -> np.ndarray:
    """Return the best class for each word id, holding all other assignments fixed."""
    layout = bigrams.layout
    best_classes = classes.copy()

    def assign_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in layout.read(batches):
            block_classes = _best_classes(block, classes_bc.value, pair_counts)
            yield pa.record_batch(
                {"block": block.ids[:1], "classes": [block_classes.tobytes()]}
            )

    with _broadcast(bigrams, classes) as classes_bc:
        for row in bigrams.blocks.mapInArrow(
            assign_classes, "block bigint, classes binary"
        ).collect():
            best_classes[row.block :: layout.n_blocks] = np.frombuffer(
                row.classes, np.uint8
            )
    return best_classes


@contextmanager
def _broadcast(bigrams: Bigrams, classes: np.ndarray) -> Iterator[Broadcast]:
    classes_bc = bigrams.blocks.sparkSession.sparkContext.broadcast(classes)
    try:
        yield classes_bc
    finally:
        classes_bc.destroy()


def _best_classes(
    block: Block, classes: np.ndarray, pair_counts: np.ndarray
) -> np.ndarray:
    """Return the best class for each word in a block, keeping the current class on ties."""
    n_words = len(block.ids)
    n_classes = len(pair_counts)
    cells = block.slots * n_classes + classes.take(block.neighbours)
    contexts = np.bincount(cells, block.counts, n_words * 2 * n_classes).reshape(
        n_words, 2, -1
    )
    is_self_bigram = np.repeat(block.ids, 2).take(block.slots) == block.neighbours
    self_counts = np.bincount(
        block.slots[is_self_bigram], block.counts[is_self_bigram], 2 * n_words
    )[::2, None]
    best_classes = classes[block.ids]
    contexts[np.arange(n_words), :, best_classes] -= self_counts

    movable_rows = np.flatnonzero(block.ids >= N_FIXED_CLASSES)
    for start in range(0, len(movable_rows), _WORDS_PER_STEP):
        rows = movable_rows[start : start + _WORDS_PER_STEP]
        gains = _exchange_gains(
            contexts[rows].reshape(len(rows), -1),
            pair_counts,
            self_counts[rows],
            best_classes[rows],
        )
        best_classes[rows] = N_FIXED_CLASSES + gains[:, N_FIXED_CLASSES:].argmax(axis=1)
    return best_classes


def _exchange_gains(
    contexts: np.ndarray,
    pair_counts: np.ndarray,
    self_counts: np.ndarray,
    current_classes: np.ndarray,
) -> np.ndarray:
    """Like ``_likelihood_gains``, for words that are still counted in their ``current_classes``."""
    class_counts, (left, right) = pair_counts.sum(axis=0), np.hsplit(contexts, 2)
    gains = _likelihood_gains(contexts, pair_counts, class_counts, self_counts)
    current_cells = (np.arange(len(contexts)), current_classes)
    current_gains = _removal_loss(
        pair_counts[current_classes, current_classes],
        left[current_cells] + right[current_cells] + self_counts[:, 0],
    )
    current_gains -= 2 * _removal_loss(
        class_counts[current_classes], left.sum(axis=1) + self_counts[:, 0]
    )

    # Removing a word lowers the bigram counts between its current class and every other class, so
    # the gain for each target class must be based on those reduced counts.
    for side, other_side, matrix in (
        (left, right, pair_counts.T),
        (right, left, pair_counts),
    ):
        words, targets = np.nonzero(
            (side > 0) & (np.arange(len(pair_counts)) != current_classes[:, None])
        )
        cell_counts = matrix[current_classes[words], targets]
        removed = side[words, targets]
        added = other_side[current_cells][words]
        losses = _removal_loss(cell_counts, removed)
        current_gains += np.bincount(words, losses, len(contexts))
        gains[words, targets] += losses - _removal_loss(cell_counts + added, removed)
    gains[current_cells] = current_gains + _ROUNDING_TOLERANCE * _n_log_n(
        class_counts.sum()
    )
    return gains


def _likelihood_gains(
    contexts: np.ndarray,
    pair_counts: np.ndarray,
    class_counts: np.ndarray,
    self_counts: np.ndarray | float,
) -> np.ndarray:
    """Return the log-likelihood gain from adding each word to each class.

    Each row of ``contexts`` holds a word's left-neighbour counts by class, followed by its
    right-neighbour counts. ``self_counts`` is the number of times each word follows itself.
    """
    # Many words share the same (count, context) key, so evaluate each distinct key only once.
    words, context_ids = np.nonzero(contexts > 0)
    keys = (
        contexts[words, context_ids].astype(np.int64) * contexts.shape[1] + context_ids
    )
    keys, key_indices = np.unique(keys, return_inverse=True)
    has_key = np.zeros((len(contexts), len(keys)))
    has_key[words, key_indices] = 1
    counts, context_ids = np.divmod(keys, contexts.shape[1])
    cell_counts = np.vstack([pair_counts, pair_counts.T])
    gains = has_key @ (
        _n_log_n(cell_counts[context_ids] + counts[:, None])
        - _n_log_n(cell_counts)[context_ids]
    )

    # Correct the diagonal cells, which receive counts from both contexts at once.
    left, right = np.hsplit(contexts, 2)
    totals, total_indices = np.unique(
        left.sum(axis=1) + np.ravel(self_counts), return_inverse=True
    )
    overlap = np.nonzero(left * right + self_counts > 0)
    diagonal = np.diag(pair_counts)[overlap[1]]
    self_counts = np.ravel(self_counts)[overlap[0]]
    left, right = left[overlap], right[overlap]
    gains[overlap] += _removal_loss(
        diagonal + left + right + self_counts, right + self_counts
    ) - _removal_loss(diagonal + right, right)
    return (
        gains
        - 2
        * (_n_log_n(class_counts + totals[:, None]) - _n_log_n(class_counts))[
            total_indices
        ]
    )


def _log_likelihood(pair_counts: np.ndarray) -> float:
    """Compute the corpus log-likelihood from class bigram counts, up to a constant."""
    return _n_log_n(pair_counts).sum() - 2 * _n_log_n(pair_counts.sum(axis=0)).sum()


def _removal_loss(counts: np.ndarray, removed: np.ndarray) -> np.ndarray:
    return _n_log_n(counts) - _n_log_n(counts - removed)


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
