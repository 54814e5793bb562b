"""Classify review text as positive or negative, using star ratings as labels."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.ratings import is_favourable
from starsift.operators.scores import drop_incomplete
from starsift.operators.terms import Lexicon
from starsift.sources.scratch import staged


def train(
    reviews: DataFrame, lexicon: Lexicon, n_features: int = 1 << 17
) -> PipelineModel:
    """Fit a logistic regression on the hashed terms of clearly positive or negative reviews.

    Feature hashing keeps the model size independent of the vocabulary. Persist the model with its
    ``save`` method and reload it with ``PipelineModel.load``.
    """
    labelled = reviews.withColumn("label", is_favourable().cast("double"))
    examples = lexicon.terms(drop_incomplete(labelled, ["label"]), ["label"])
    # Add one empty example per class to keep the odds finite if all reviews have the same label.
    smoothing_examples = reviews.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double").alias("label"),
        F.array().cast("array<string>").alias("terms"),
    )
    stages = [
        HashingTF(
            inputCol="terms", outputCol="features", numFeatures=n_features, binary=True
        ),
        LogisticRegression(maxIter=20, regParam=0.02),
    ]
    with staged(examples) as examples:
        return Pipeline(stages=stages).fit(examples.unionByName(smoothing_examples))


def score(
    model: PipelineModel,
    reviews: DataFrame,
    lexicon: Lexicon,
    keep_columns: Sequence[str] = ("review_id",),
) -> DataFrame:
    """Return ``keep_columns`` and ``p_positive``, the probability that the review is positive."""
    scored = model.transform(lexicon.terms(reviews, keep_columns))
    return scored.select(
        *keep_columns, vector_to_array("probability")[1].alias("p_positive")
    )
