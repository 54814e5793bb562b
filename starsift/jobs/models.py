"""Train and save models, and score reviews with saved models."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame

from starsift.models import helpfulness, sentiment
from starsift.operators.terms import Lexicon
from starsift.sources import filesystem


def train_sentiment(reviews: DataFrame, model_path: str, lexicon: Lexicon) -> None:
    filesystem.require_absent(reviews.sparkSession, model_path)
    sentiment.train(reviews, lexicon).save(model_path)


def score_sentiment(
    reviews: DataFrame,
    model_path: str,
    lexicon: Lexicon,
    keep_cols: Sequence[str] = ("review_id",),
) -> DataFrame:
    """Score reviews with a saved model. ``lexicon`` should match the one used for training."""
    return sentiment.score(PipelineModel.load(model_path), reviews, lexicon, keep_cols)


def train_helpfulness(reviews: DataFrame, model_path: str) -> None:
    filesystem.require_absent(reviews.sparkSession, model_path)
    helpfulness.train(reviews).save(model_path)


def score_helpfulness(reviews: DataFrame, model_path: str) -> DataFrame:
    return helpfulness.score(LinearRegressionModel.load(model_path), reviews)
