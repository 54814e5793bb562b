"""Queries that train models on historical reviews."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.jobs import models
from starsift.models.recommender import recommend
from starsift.models.topics import learn_topics
from starsift.plans.inputs import read_stored_lexicon, read_stored_reviews
from starsift.sources.scratch import new_scratch_path
from starsift.sources.tables import read_table

# Reviews before this date form the training set; those on or after it form the test set.
CUTOFF = date(2023, 1, 1)


def sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each test-set review is positive, using only its text."""
    train_df, test_df = _split_at_cutoff(read_stored_reviews(spark, data_dir))
    lexicon = read_stored_lexicon(spark, data_dir)
    model_path = new_scratch_path(spark, "sentiment-model")
    models.train_sentiment(train_df, model_path, lexicon)
    return models.score_sentiment(
        test_df, model_path, lexicon, ["review_id", "star_rating"]
    )


def helpfulness_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the helpful-vote ratio of each test-set review."""
    train_df, test_df = _split_at_cutoff(read_stored_reviews(spark, data_dir))
    model_path = new_scratch_path(spark, "helpfulness-model")
    models.train_helpfulness(train_df, model_path)
    return models.score_helpfulness(test_df, model_path)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen products for each customer, based on the training set."""
    train_df, _ = _split_at_cutoff(read_stored_reviews(spark, data_dir))
    return recommend(train_df)


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model on the encoded reviews and return word cloud weights for each topic."""
    encoded = read_table(spark, data_dir, "encoded_reviews")
    return learn_topics(encoded, read_table(spark, data_dir, "saved_vocabulary"))


def _split_at_cutoff(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    review_date = F.col("review_date")
    return reviews.filter(review_date < CUTOFF), reviews.filter(review_date >= CUTOFF)
