"""Predict a review's share of helpful votes before it receives any votes."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.ratings import has_valid_votes, is_yes

# With fewer votes than this, the helpful share is too noisy to use as a label.
MIN_VOTES = 5

# Knots, in characters, at which the effect of review length can change slope.
_LENGTH_KNOTS = (100, 400, 1600)


def actual_share() -> Column:
    """Return the share of helpful votes, or null if the review has too few valid votes."""
    return F.when(
        has_valid_votes(MIN_VOTES), F.col("helpful_votes") / F.col("total_votes")
    )


def _build_features() -> list[Column]:
    """Build the features available when a review is posted. Nulls are filled with 0."""
    length = F.zeroifnull(F.length("review_body"))
    features = [
        *(F.log1p(F.least(length, F.lit(knot))) for knot in _LENGTH_KNOTS),
        *(F.col("star_rating") == stars for stars in range(1, 6)),
        is_yes("verified_purchase"),
        is_yes("vine"),
    ]
    return [F.zeroifnull(feature.cast("double")) for feature in features]


def _build_example_columns(features: list[Column], label: Column) -> list[Column]:
    return [
        array_to_vector(F.array(*features)).alias("features"),
        label.alias("actual_share"),
    ]


def train(reviews: DataFrame) -> LinearRegressionModel:
    """Fit a ridge regression on reviews with enough valid votes, solved in one aggregation pass.

    Persist the model with its ``save`` method and reload it with ``LinearRegressionModel.load``.
    """
    features = _build_features()
    examples = reviews.filter(has_valid_votes(MIN_VOTES)).select(
        *_build_example_columns(features, actual_share())
    )
    # Add one all-zero example with label 0.5 so that fitting works even with no labelled reviews.
    smoothing_columns = _build_example_columns([F.lit(0.0)] * len(features), F.lit(0.5))
    smoothing_example = reviews.sparkSession.range(1, numPartitions=1).select(
        *smoothing_columns
    )
    regression = LinearRegression(
        labelCol="actual_share", solver="normal", regParam=0.001
    )
    return regression.fit(examples.unionByName(smoothing_example))


def score(
    model: LinearRegressionModel,
    reviews: DataFrame,
    keep_columns: Sequence[str] = ("review_id",),
) -> DataFrame:
    """Return ``keep_columns``, ``actual_share`` (null if unknown) and ``predicted_share``."""
    scored = model.transform(
        reviews.select(
            *keep_columns, *_build_example_columns(_build_features(), actual_share())
        )
    )
    clipped_prediction = F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0))
    return scored.select(
        *keep_columns, "actual_share", clipped_prediction.alias("predicted_share")
    )
