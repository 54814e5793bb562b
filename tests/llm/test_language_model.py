import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from starsift.llm import queries
from starsift.llm.language_model import ClassModel, LanguageModelConfig, fit_and_score
from starsift.llm.word_classes import (
    BOUNDARY,
    RARE,
    ClusteringConfig,
    class_bigrams,
    cluster_words,
    run_exchange_clustering,
)
from tests.comparison import assert_rows
from tests.llm.samples import make_documents_df, make_edge_case_rows, extract_words

SMALL_SETTINGS = LanguageModelConfig(ClusteringConfig(n_classes=5, core_words=12))
BASE_COLUMNS = [
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
]


def reference_unigram_scores(rows, is_held_out):
    tokens = [(doc_id, [*extract_words(text), None]) for doc_id, text in rows]
    counts = Counter(
        token for n, sequence in tokens if not is_held_out(n) for token in sequence
    )
    n_train = counts.total()
    smoothed_total = n_train + 0.5 * (len(counts) + 1)
    for doc_id, sequence in tokens:
        score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in sequence
        )
        n_known = sum(token in counts for token in sequence)
        yield doc_id, is_held_out(doc_id), len(sequence), n_known, n_train, score


def make_cyclic_rows():
    """Generate synthetic documents whose words cycle through the prefixes a, b and c."""
    rng = random.Random(0)
    texts = [
        [f"{prefix}{rng.randrange(10)}" for prefix in "abc" * 15] for _ in range(60)
    ]
    return [(n, f"{' '.join(words)} once{n}") for n, words in enumerate(texts)]


def test_exchange_clustering_converges_to_local_optimum():
    def log_likelihood(classes):
        pairs = class_bigrams(bigrams, classes, 5)
        expected = np.outer(pairs.sum(axis=1), pairs.sum(axis=0))
        return (pairs[pairs > 0] * np.log(pairs[pairs > 0] / expected[pairs > 0])).sum()

    word_ids = np.random.default_rng(0).integers(0, 14, 300)
    bigrams = np.zeros((14, 14))
    np.add.at(bigrams, (word_ids, np.roll(word_ids, -1)), 1)
    classes = run_exchange_clustering(bigrams, n_classes=5, max_sweeps=50)
    moves = [
        np.where(np.arange(14) == w, c, classes)
        for w in range(2, 14)
        for c in range(2, 5)
    ]
    assert max(map(log_likelihood, moves)) == pytest.approx(log_likelihood(classes))


def test_non_core_word_assignments_are_locally_optimal(spark):
    # The synthetic text includes consecutive repeats of a word and words that occur only once.
    rng = random.Random(0)
    texts = [
        [*(f"w{rng.randrange(24)}" for _ in range(20)), f"once{n}"] for n in range(20)
    ]
    docs = make_documents_df(
        spark, [(n, " ".join(text)) for n, text in enumerate(texts)]
    ).repartition(3)
    config = ClusteringConfig(n_classes=5, core_words=3, block_words=10)
    class_of = {
        row.word: row.word_class for row in cluster_words(docs, config).collect()
    }

    def log_likelihood(class_of):
        classes = [
            class_of.get(word, BOUNDARY) for text in texts for word in [*text, None]
        ]
        pairs = Counter(zip(classes, np.roll(classes, -1)))
        totals = Counter(classes)
        return sum(
            n * math.log(n / (totals[a] * totals[b])) for (a, b), n in pairs.items()
        )

    moves = [class_of | {f"w{n}": c} for n in range(24) for c in range(2, 5)]
    assert max(map(log_likelihood, moves)) == pytest.approx(log_likelihood(class_of))


def test_classes_and_scores_match_known_grammar(spark, tmp_path):
    rows = make_cyclic_rows()
    docs = make_documents_df(spark, rows).repartition(3)
    # Force most words through the join path and split each word's rows across Arrow batches.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    config = replace(SMALL_SETTINGS, broadcast_bytes=200)
    try:
        model, scores = fit_and_score(docs, F.col("doc_id") < 9, config)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")

    words = model.words.collect()
    counts, class_of = (
        {row.word: row[name] for row in words} for name in ("count", "word_class")
    )
    assert counts == Counter(word for _, text in rows[9:] for word in text.split())
    assert len(counts) == len(words)
    prefix_classes = {(word[0], word_class) for word, word_class in class_of.items()}
    assert (
        len(prefix_classes) == len(set(class_of.values())) == 4
        and ("o", RARE) in prefix_classes
    )

    def trigrams(text):
        classes = (
            [BOUNDARY] * 2 + [class_of.get(w, RARE) for w in text.split()] + [BOUNDARY]
        )
        return zip(classes, classes[1:], classes[2:])

    trigram_counts = Counter(
        trigram for _, text in rows[9:] for trigram in trigrams(text)
    )
    assert {
        tuple(idx): model.ngrams[tuple(idx)] for idx in np.argwhere(model.ngrams)
    } == trigram_counts
    transitions = model.transitions()
    n_unknown = len(rows[9:]) + 1
    assert np.allclose(transitions.sum(axis=-1), 1)
    totals = Counter({RARE: n_unknown})
    for word, count in counts.items():
        totals[class_of[word]] += count

    def score(text):
        emissions = [
            counts.get(w, n_unknown) / totals[class_of.get(w, RARE)]
            for w in text.split()
        ]
        return sum(
            map(math.log10, [*emissions, *(transitions[idx] for idx in trigrams(text))])
        )

    expected = [(doc_id, score(text)) for doc_id, text in rows]
    assert_rows(scores.select("doc_id", "score"), expected)
    model.save(f"{tmp_path}/model")
    broadcast_model = ClassModel.load(spark, f"{tmp_path}/model", SMALL_SETTINGS)
    assert_rows(broadcast_model.score(docs).select("doc_id", "score"), expected)


@pytest.mark.parametrize("held_out", [[6, 7], "all"])
def test_edge_case_rows(spark, held_out):
    docs = make_documents_df(spark, make_edge_case_rows(), "row", "held_out", "score")
    condition = F.lit(True) if held_out == "all" else F.col("doc_id").isin(held_out)
    scores = (
        fit_and_score(docs, condition, SMALL_SETTINGS)[1]
        .select(*BASE_COLUMNS, "score")
        .collect()
    )
    expected = reference_unigram_scores(
        make_edge_case_rows(), lambda doc_id: held_out == "all" or doc_id in held_out
    )
    assert_rows([row[:-1] for row in scores], expected)
    assert all(-math.inf < row.score < 0 for row in scores)


def test_empty_input_returns_no_scores(spark):
    assert fit_and_score(make_documents_df(spark, []), F.lit(False))[1].collect() == []


def test_class_model_beats_unigram_baseline_on_held_out_data(
    spark, data_dir, sample_documents
):
    scores = (
        queries.language_model_scores(spark, data_dir)
        .select(*BASE_COLUMNS, "score")
        .collect()
    )
    rows = [(row.doc_id, row.text) for row in sample_documents]
    expected = reference_unigram_scores(
        rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 1
    )
    assert_rows([row[:-1] for row in scores], expected)
    beats_baseline = [row.score > row.base_score for row in scores if row.held_out]
    assert sum(beats_baseline) > 0.95 * len(beats_baseline)
