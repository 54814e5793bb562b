"""Evaluate models on a holdout set of newer reviews."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F

from starsift.models import helpfulness, sentiment
from starsift.models.recommender import recommend
from starsift.models.topics import fit_topics, learn_topics
from starsift.plans import predictions
from starsift.plans.predictions import CUTOFF
from starsift.schemas import ENCODED_SCHEMA, VOCABULARY_SCHEMA
from starsift.sources.tables import read_table
from tests import brute_force
from tests.builders import make_review, make_reviews_df
from tests.comparison import assert_rows


def split_reviews_at_cutoff(data_dir: str) -> tuple[list[dict], list[dict]]:
    dated_rows = [
        row for row in brute_force.read_rows(data_dir, "reviews") if row["review_date"]
    ]
    train_rows = [row for row in dated_rows if row["review_date"] < CUTOFF]
    return train_rows, [row for row in dated_rows if row["review_date"] >= CUTOFF]


def test_sentiment_meets_auc_threshold_on_holdout(spark, data_dir):
    scored = predictions.sentiment_model(spark, data_dir).toPandas()
    assert len(scored) == len(split_reviews_at_cutoff(data_dir)[1])
    assert scored.p_positive.between(0, 1).all()

    positive = scored.p_positive[scored.star_rating.isin([4, 5])].to_numpy()
    negative = scored.p_positive[scored.star_rating.isin([1, 2])].to_numpy()
    assert (positive[:, None] > negative).mean() >= 0.85


def test_sentiment_training_ignores_neutral_and_invalid_ratings(spark, lexicon):
    labeled = [
        ("lovely lamp", 5),
        ("lovely", 4),
        ("broken lamp", 1),
        ("broken", 2),
        (None, 5),
    ]
    excluded = [("broken", 9), ("broken", 3), ("lovely", 0), ("lovely", None)]
    rows = [
        make_review(review_body=body, star_rating=stars)
        for body, stars in labeled + excluded * 5
    ]
    model = sentiment.train(make_reviews_df(spark, rows * 10), lexicon, n_features=256)

    bodies = ["A LOVELY new kite", "a lovely, new kite!", "new kite, broken"]
    holdout_df = make_reviews_df(
        spark, [make_review(review_id=body, review_body=body) for body in bodies]
    )
    p_positive = dict(sentiment.score(model, holdout_df, lexicon).collect())
    assert (
        p_positive[bodies[0]]
        == p_positive[bodies[1]]
        > 0.8
        > 0.2
        > p_positive[bodies[2]]
    )


def test_reloaded_sentiment_model_scores_empty_and_null_text(spark, lexicon, tmp_path):
    reviews = make_reviews_df(
        spark, [make_review(review_body=body) for body in ("fine", "", None)]
    )
    model = sentiment.train(reviews, lexicon, n_features=64)
    model.save(f"{tmp_path}/model")

    scored = sentiment.score(model, reviews, lexicon).collect()
    assert all(0.5 < row.p_positive < 1 for row in scored)
    assert_rows(
        sentiment.score(PipelineModel.load(f"{tmp_path}/model"), reviews, lexicon),
        scored,
    )


def test_helpfulness_outperforms_mean_baseline(spark, data_dir):
    train, holdout = map(pd.DataFrame, split_reviews_at_cutoff(data_dir))
    labeled = train[
        (train.total_votes >= 5) & train.helpful_votes.between(0, train.total_votes)
    ]
    mean_share = (labeled.helpful_votes / labeled.total_votes).mean()

    scored = predictions.helpfulness_model(spark, data_dir).toPandas()

    def rmse(predicted) -> float:
        return np.sqrt(((scored.actual_share - predicted) ** 2).mean())

    assert len(scored) == len(holdout)
    assert rmse(scored.predicted_share) <= 0.95 * rmse(mean_share)


def test_helpfulness_training_ignores_low_and_invalid_vote_counts(spark):
    long_body, short_body = "word " * 200, "ok"
    votes = [
        (long_body, 9, 10),
        (short_body, 2, 10),
        (long_body, 0, 4),
        (short_body, 50, 10),
        (long_body, -3, 10),
    ]
    rows = [
        make_review(review_body=b, helpful_votes=h, total_votes=t) for b, h, t in votes
    ]
    model = helpfulness.train(make_reviews_df(spark, rows * 50))

    holdout = [
        make_review(review_id=body, review_body=body, total_votes=None)
        for body in (long_body, short_body)
    ]
    scored = helpfulness.score(model, make_reviews_df(spark, holdout)).drop(
        "actual_share"
    )
    assert dict(scored.collect()) == pytest.approx(
        {long_body: 0.9, short_body: 0.2}, abs=0.02
    )


def test_reloaded_helpfulness_model_scores_edge_case_rows(spark, odd_dir, tmp_path):
    reviews = read_table(spark, odd_dir, "reviews")
    model = helpfulness.train(reviews)
    model.save(f"{tmp_path}/model")

    scored = helpfulness.score(model, reviews).collect()
    assert len(scored) == reviews.count() and all(
        0 <= row.predicted_share <= 1 for row in scored
    )
    assert_rows(
        helpfulness.score(LinearRegressionModel.load(f"{tmp_path}/model"), reviews),
        scored,
    )


def baskets(rows: list[dict]) -> dict[str, set[str]]:
    reviewed = defaultdict(set)
    for row in rows:
        if row["customer_id"] is not None and row["product_parent"] is not None:
            reviewed[row["customer_id"]].add(row["product_parent"])
    return reviewed


def get_validated_recommendations(spark, data_dir: str) -> dict[str, list[str]]:
    """Return recommendations by customer, asserting they are complete and exclude reviewed products."""
    reviewed = baskets(split_reviews_at_cutoff(data_dir)[0])
    parents = set().union(*reviewed.values())
    recommendations = {customer: [] for customer in reviewed}
    for row in sorted(predictions.product_recommendations(spark, data_dir).collect()):
        recommendations[row.customer_id].append(row.product_parent)
        assert row.position == len(recommendations[row.customer_id])
    for customer, recommended in recommendations.items():
        candidates = parents - reviewed[customer]
        assert (
            len(recommended)
            == len(candidates.intersection(recommended))
            == min(10, len(candidates))
        )
    return recommendations


def test_recommendations_outperform_popularity_baseline(spark, data_dir):
    train, holdout = map(baskets, split_reviews_at_cutoff(data_dir))
    customer_counts = Counter(parent for basket in train.values() for parent in basket)
    by_popularity = sorted(
        customer_counts, key=lambda parent: (-customer_counts[parent], parent)
    )
    baseline = {
        c: [p for p in by_popularity if p not in basket][:10]
        for c, basket in train.items()
    }

    def count_hits(recommendations) -> int:
        return sum(
            len(holdout[customer].intersection(recommendations[customer]))
            for customer in train
        )

    assert count_hits(
        get_validated_recommendations(spark, data_dir)
    ) >= 1.1 * count_hits(baseline)


def test_recommends_all_candidates_when_fewer_than_limit(spark, odd_dir):
    assert min(map(len, get_validated_recommendations(spark, odd_dir).values())) < 10


def test_category_affinity_outweighs_popularity(spark):
    purchases = [
        ("reader", "novel", "Books"),
        ("other", "poems", "Books"),
        (None, "x", "Books"),
    ]
    purchases += [(f"fan{i}", "kite", "Toys") for i in range(3)] + [
        ("fan0", "mystery", None)
    ]
    rows = [
        make_review(customer_id=c, product_parent=p, product_category=k)
        for c, p, k in purchases
    ]
    recommendations = recommend(make_reviews_df(spark, rows * 2)).where(
        "customer_id = 'reader'"
    )
    assert_rows(
        recommendations.drop("customer_id"), [(1, "poems"), (2, "kite"), (3, "mystery")]
    )


def test_partition_size_stays_bounded_with_many_customers(spark, monkeypatch):
    monkeypatch.setattr("starsift.operators.partitioning._ROWS_PER_PARTITION", 500)
    rows = [
        make_review(customer_id=str(i), product_parent=str(i % 30)) for i in range(1000)
    ]
    recommendations = recommend(make_reviews_df(spark, rows))
    partition_sizes = Counter(
        row[0] for row in recommendations.select(F.spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 10_000 and max(partition_sizes.values()) <= 1000


def test_sliced_recommendation_ranking_matches_brute_force(
    spark, monkeypatch, nothing_fits
):
    monkeypatch.setattr("starsift.models.recommender._SLICE_LENGTH", 8)
    rng = random.Random(9)
    reviewed = [
        rng.sample(range(90), size)
        for size in [85, 60, 20, *rng.choices(range(1, 9), k=40)]
    ]
    customer_counts = Counter(parent for basket in reviewed for parent in basket)
    category_counts = Counter(parent % 3 for parent in customer_counts.elements())

    def rank_candidates(basket: list[int]) -> list[int]:
        affinity = Counter(parent % 3 for parent in basket)
        scores = {
            parent: affinity[parent % 3] * (n / category_counts[parent % 3])
            + n / customer_counts.total()
            for parent, n in customer_counts.items()
        }
        return sorted(
            scores.keys() - basket, key=lambda parent: (-scores[parent], str(parent))
        )

    rows = [
        make_review(
            customer_id=str(i),
            product_parent=str(parent),
            product_category=str(parent % 3),
        )
        for i, basket in enumerate(reviewed)
        for parent in basket
    ]
    expected = [
        (str(i), position, str(parent))
        for i, basket in enumerate(reviewed)
        for position, parent in enumerate(rank_candidates(basket)[:10], start=1)
    ]
    assert_rows(recommend(make_reviews_df(spark, rows)), expected)


def test_topic_model_recovers_synthetic_topics_and_downranks_shared_word(spark):
    rng = random.Random(6)
    true_topics = [range(0, 10), range(100, 110)]
    texts = [
        " ".join(map(str, [50, *rng.choices(true_topics[i % 2], k=12)]))
        for i in range(300)
    ]
    encoded = spark.createDataFrame(
        [(None, t) for t in [*texts, None, "", "x 77"]], ENCODED_SCHEMA
    )
    words = [(f"w{i}", i) for i in [50, *true_topics[0], *true_topics[1]]]
    vocabulary = spark.createDataFrame(words, VOCABULARY_SCHEMA)

    topics = learn_topics(encoded, vocabulary, 2, words_per_topic=10).toPandas()

    actual = sorted(sorted(topic.word) for _, topic in topics.groupby("topic_id"))
    assert actual == [[f"w{i}" for i in token_ids] for token_ids in true_topics]

    doc_freq = Counter(int(token) for text in texts for token in set(text.split()))
    shared_word_weight = doc_freq[50] / doc_freq.total()
    assert topics.weight.sum() == pytest.approx(2 * (1 - shared_word_weight), abs=0.05)
    counts = fit_topics(encoded, vocabulary, 2, passes=1).collect()
    assert {row.token_id: sum(row.counts) for row in counts} == pytest.approx(
        dict(doc_freq)
    )


def test_sample_topics_meet_coherence_threshold(spark, data_dir):
    encoded = brute_force.read_rows(data_dir, "encoded_reviews")
    word_to_id = {
        r["word"]: r["token_id"]
        for r in brute_force.read_rows(data_dir, "saved_vocabulary")
    }
    documents = [set((row["token_ids"] or "").split()) for row in encoded]

    def normalised_pmi(*words: str) -> float:
        left, right = (
            np.array([str(word_to_id[word]) in doc for doc in documents])
            for word in words
        )
        p_joint = (left & right).mean() + 1e-9
        return np.log(p_joint / left.mean() / right.mean()) / -np.log(p_joint)

    topics = predictions.review_topics(spark, data_dir).toPandas()
    assert topics.groupby("topic_id").size().tolist() == [50] * 12
    top_words = topics[topics.position <= 10].groupby("topic_id").word.agg(list)
    pairs = [pair for words in top_words for pair in combinations(words, 2)]
    assert np.mean([normalised_pmi(*pair) for pair in pairs]) > 0.3
