"""Document scoring with a class-based n-gram model (Brown et al., 1992).

A word's probability is the transition probability of its class given the preceding classes, times
its emission probability within that class. The transition table is small and fixed in size. The
vocabulary is a Spark table that grows with the corpus, so the most frequent words are broadcast and
the rest are looked up with a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsift.functions.arrays import get_parent_indices, to_lists
from starsift.llm.batches import (
    Words,
    rebatch_texts,
    count_cells,
    from_buffer,
    lookup_indices,
    to_buffer,
    append_end_markers,
)
from starsift.llm.word_classes import BOUNDARY, RARE, ClusteringConfig, cluster_words
from starsift.operators.skew import salted_join
from starsift.sources.scratch import stage, staged

_MAX_TRANSITIONS = 2**22
_BYTES_PER_WORD = 20
_CLASSES_PER_STEP = 2**20
# Per-document sums over in-vocabulary words of 1, log10(count) and log10(2 * count + 1).
_SUM_COLUMNS = ("n_known", "log_counts", "log_padded_counts")


@dataclass(frozen=True)
class LanguageModelConfig:
    """Settings for the class-based n-gram model.

    ``smoothing`` is the total pseudocount, distributed according to the next lower-order model.
    ``broadcast_bytes`` limits the size of the broadcast vocabulary and does not affect results.
    """

    clustering: ClusteringConfig = ClusteringConfig()
    order: int = 3
    smoothing: float = 100.0
    broadcast_bytes: int = 24 * 1024 * 1024

    def __post_init__(self) -> None:
        if self.order < 1 or self.clustering.n_classes**self.order > _MAX_TRANSITIONS:
            raise ValueError(
                f"the order must give 1 to {_MAX_TRANSITIONS} class n-grams"
            )
        if self.smoothing <= 0:
            raise ValueError("the smoothing must be positive")

    @property
    def shape(self) -> tuple[int, ...]:
        return (self.clustering.n_classes,) * self.order


@dataclass(frozen=True)
class ClassModel:
    """A fitted model: ``words`` comes from ``cluster_words``; ``ngrams`` holds class n-gram counts."""

    words: DataFrame
    ngrams: np.ndarray
    settings: LanguageModelConfig

    def save(self, path: str) -> None:
        """Write the word and n-gram counts as Parquet under a new ``path``."""
        self.words.write.parquet(f"{path}/words")
        indices = np.argwhere(self.ngrams)
        rows = zip(indices.tolist(), self.ngrams[tuple(indices.T)].astype(int).tolist())
        ngrams = self.words.sparkSession.createDataFrame(
            rows, "classes array<int>, n bigint"
        )
        ngrams.write.parquet(f"{path}/ngrams")

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        settings: LanguageModelConfig = LanguageModelConfig(),
    ) -> "ClassModel":
        """Load a saved model. ``settings`` must match the order and class count used to fit it."""
        ngrams = np.zeros(settings.shape)
        for classes, count in spark.read.parquet(f"{path}/ngrams").collect():
            ngrams.flat[np.ravel_multi_index(classes, settings.shape)] = count
        return cls(spark.read.parquet(f"{path}/words"), ngrams, settings)

    def score(self, docs: DataFrame) -> DataFrame:
        """Score new documents, returning the ``fit_and_score`` columns except ``held_out``."""
        return self._scores(
            _tag_word_classes(docs.select("doc_id", "text"), self.words, self.settings)
        )

    def transitions(self) -> np.ndarray:
        """Return the probability of each class (last axis) given the preceding classes."""
        class_counts = self._counts(order=1)
        can_occur = (class_counts > 0) | np.isin(
            np.arange(len(class_counts)), [BOUNDARY, RARE]
        )
        probs = can_occur / can_occur.sum()
        smoothing = self.settings.smoothing
        for order in range(1, self.settings.order + 1):
            counts = self._counts(order)
            probs = (counts + smoothing * probs) / (
                counts.sum(axis=-1, keepdims=True) + smoothing
            )
        return probs

    def _counts(self, order: int) -> np.ndarray:
        return self.ngrams.sum(axis=tuple(range(self.ngrams.ndim - order)))

    def _scores(self, tagged: DataFrame) -> DataFrame:
        n_words, n_singletons = self.words.agg(
            F.count("*"), F.count_if(F.col("count") == 1)
        ).first()
        class_counts = self._counts(order=1)
        train_tokens = int(class_counts.sum())
        n_end_markers = int(class_counts[BOUNDARY])

        # Treat unknown words as one extra member of the rare class, as frequent as all singletons.
        unknown_count = n_singletons + 1
        class_counts[RARE] += unknown_count
        class_counts[BOUNDARY] = 1
        # Emission probability is word count / class count; fold the divisor into the transitions.
        class_score = _sum_over_ngrams(
            np.ma.log10(self.transitions() / np.maximum(class_counts, 1)).data
        )

        n_tokens = F.col("n_tokens")
        n_known = F.col("n_known").cast("bigint")
        n_unknown = n_tokens - 1 - n_known
        score = class_score + F.col("log_counts") + n_unknown * np.log10(unknown_count)
        vocab_size = n_words + (n_end_markers > 0)
        log_smoothed_counts = F.col("log_padded_counts") + np.log10(
            2 * n_end_markers + 1
        )
        base_score = log_smoothed_counts - n_tokens * np.log10(
            2 * train_tokens + vocab_size + 1
        )
        output_columns = {
            "n_known": n_known + int(n_end_markers > 0),
            "train_tokens": F.lit(train_tokens).cast("bigint"),
            "base_score": base_score,
            "score": score,
        }
        scored = tagged.withColumns(output_columns).drop(
            "classes", "log_counts", "log_padded_counts"
        )
        return scored.withColumn("perplexity", F.pow(10, -F.col("score") / n_tokens))


def fit_and_score(
    docs: DataFrame,
    held_out: Column,
    settings: LanguageModelConfig = LanguageModelConfig(),
) -> tuple[ClassModel, DataFrame]:
    """Fit a model on the rows that are not ``held_out``, then score all rows with it.

    Each text is tokenised into words (see ``cluster_words``) plus an end marker. The output has one
    row per input row, with:

    * ``doc_id`` and ``held_out``, which is false where the condition is null.
    * ``n_tokens``, and ``n_known``: tokens seen in training. ``train_tokens`` is the training size.
    * ``score``: the text's log10 probability, and ``perplexity``: its per-token perplexity.
    * ``base_score``: the log10 probability under a unigram baseline with add-0.5 smoothing.

    Null text is treated as empty and has only an end marker. Duplicate rows are all counted and get
    the same scores. Scores are finite even without training rows, and empty input returns no rows.
    """
    texts = docs.select(
        "doc_id", F.ifnull(held_out, F.lit(False)).alias("held_out"), "text"
    )
    words = cluster_words(texts.filter(~F.col("held_out")), settings.clustering)
    tagged = _tag_word_classes(texts, words, settings)

    def iter_ngram_indices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for classes in rebatch_texts(
            (batch["classes"] for batch in batches), _CLASSES_PER_STEP
        ):
            yield _compute_ngram_indices(classes, settings.shape)[0]

    train_df = tagged.filter(~F.col("held_out")).select("classes")
    model = ClassModel(
        words, count_cells(train_df, iter_ngram_indices, settings.shape), settings
    )
    return model, model._scores(tagged)


def _compute_ngram_indices(
    classes: pa.Array, shape: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat index of the n-gram ending at each token, and the text offsets."""
    tokens, offsets = append_end_markers(*to_buffer(classes), BOUNDARY)
    indices = tokens.astype(np.int64)
    for lag in range(1, len(shape)):
        tokens = np.roll(tokens, 1)
        tokens[offsets[:-1]] = BOUNDARY
        indices += tokens * np.int64(shape[0] ** lag)
    return indices, offsets


def _sum_over_ngrams(values: np.ndarray) -> Column:
    @F.arrow_udf("double")
    def sum_over_ngrams(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for classes in rebatch_texts(batches, _CLASSES_PER_STEP):
            indices, offsets = _compute_ngram_indices(classes, values.shape)
            yield pa.array(np.add.reduceat(values.take(indices), offsets[:-1]))

    return sum_over_ngrams("classes")


def _tag_word_classes(
    texts: DataFrame, words: DataFrame, settings: LanguageModelConfig
) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``classes`` (one byte per word) and ``_SUM_COLUMNS``."""
    is_common = F.col("count") > _find_broadcast_count_threshold(
        words, settings.broadcast_bytes
    )
    broadcast_vocab = texts.sparkSession.sparkContext.broadcast(
        words.filter(is_common).toArrow()
    )
    sum_fields = ", ".join(f"{name} double" for name in _SUM_COLUMNS)
    unmatched_field = "others array<struct<position int, word string>>"

    @F.arrow_udf(
        f"struct<n_tokens bigint, classes binary, {sum_fields}, {unmatched_field}>"
    )
    def tag_common_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in rebatch_texts(batches):
            yield _tag_batch(Words.split(batch), broadcast_vocab.value)

    passthrough_cols = texts.drop("text").columns
    partial_df = texts.select(
        *passthrough_cols, tag_common_words("text").alias("tags")
    ).select(*passthrough_cols, "tags.*")
    # Row ids are non-deterministic, so materialise them before both branches read them.
    with staged(
        partial_df.withColumn("row", F.monotonically_increasing_id())
    ) as partial_df:
        untagged = partial_df.select("row", F.inline("others"))
        matched = salted_join(untagged, words.filter(~is_common), ["word"])
        count = F.col("count")
        position = F.col("position").cast("bigint")
        terms = zip(_SUM_COLUMNS, (F.lit(1), F.log10(count), F.log10(2 * count + 1)))
        matched = matched.groupBy("row").agg(
            F.collect_list(position * 256 + F.col("word_class")).alias("tags"),
            *[F.sum(term).alias(f"more_{name}") for name, term in terms],
        )
        totals = [
            (F.col(name) + F.zeroifnull(f"more_{name}")).alias(name)
            for name in _SUM_COLUMNS
        ]
        classes = F.arrow_udf(_apply_class_tags, "binary")("classes", "tags").alias(
            "classes"
        )
        return stage(
            partial_df.join(matched, "row", "left").select(
                *passthrough_cols, "n_tokens", *totals, classes
            )
        )


def _find_broadcast_count_threshold(words: DataFrame, broadcast_bytes: int) -> int:
    """Return the lowest count such that all more frequent words fit in ``broadcast_bytes``."""
    size = F.sum(F.octet_length("word") + _BYTES_PER_WORD).alias("size")
    cumulative_size = F.sum("size").over(Window.orderBy(F.desc("count")))
    size_by_count = words.groupBy("count").agg(size).withColumn("size", cumulative_size)
    return (
        size_by_count.filter(F.col("size") > broadcast_bytes)
        .agg(F.max("count"))
        .first()[0]
        or 0
    )


def _tag_batch(words: Words, vocab: pa.Table) -> pa.StructArray:
    lengths = np.diff(words.offsets)
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    vocab_indices = lookup_indices(words.distinct, vocab["word"])[words.codes]

    def gather(values: np.ndarray, default: int = 0) -> np.ndarray:
        return np.append(values, default)[vocab_indices]

    counts = vocab["count"].to_numpy()
    terms = np.ones(len(counts)), np.log10(counts), np.log10(2 * counts + 1)
    sums = [
        np.bincount(row_indices, gather(term), len(lengths)).astype(float)
        for term in terms
    ]
    classes = gather(vocab["word_class"].to_numpy(), RARE).astype(np.uint8)

    unmatched_indices = np.flatnonzero(vocab_indices < 0)
    positions = pa.array(
        unmatched_indices - words.offsets[row_indices[unmatched_indices]], pa.int32()
    )
    unmatched_words = words.distinct.take(words.codes[unmatched_indices]).cast(
        pa.string()
    )
    unmatched = pa.StructArray.from_arrays(
        [positions, unmatched_words], ["position", "word"]
    )
    unmatched = to_lists(unmatched, row_indices[unmatched_indices], len(lengths))
    fields = [lengths + 1, _to_binary(classes, words.offsets), *sums, unmatched]
    return pa.StructArray.from_arrays(
        fields, ["n_tokens", "classes", *_SUM_COLUMNS, "others"]
    )


def _apply_class_tags(classes: pa.Array, tags: pa.Array) -> pa.Array:
    """Return ``classes`` updated with ``tags``, each encoded as ``position * 256 + word_class``."""
    data, offsets = to_buffer(classes)
    positions, word_classes = np.divmod(tags.flatten().to_numpy(), 256)
    updated = data.copy()
    updated[offsets[get_parent_indices(tags)] + positions] = word_classes
    return _to_binary(updated, offsets)


def _to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return from_buffer(data, offsets).cast(pa.binary())
