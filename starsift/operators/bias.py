"""Product ratings adjusted for per-customer rating bias."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.ratings import PRIOR_WEIGHT
from starsift.operators.graph import PartitionedEdges
from starsift.operators.partitioning import shuffles_sized_for
from starsift.operators.scores import (
    drop_incomplete,
    compute_product_totals,
    compute_rating_totals,
    score_totals,
)
from starsift.operators.skew import join_lookup
from starsift.schemas import PRODUCT_KEY
from starsift.sources.scratch import checkpoint

CUSTOMER_WEIGHT = 10

_CHECKPOINT_EVERY = 2


def bias_adjusted_ratings(
    reviews: DataFrame,
    iterations: int = 10,
    prior_weight: float = PRIOR_WEIGHT,
    customer_weight: float = CUSTOMER_WEIGHT,
) -> DataFrame:
    """Fit ``rating = prior + product offset + customer offset`` by alternating regularized means.

    Customer offsets start at 0, so one iteration gives exactly the Bayesian average.
    """
    # A surrogate key keeps product titles out of every iteration's shuffle.
    scores = score_totals(compute_product_totals(reviews), (), prior_weight)
    products = checkpoint(scores.withColumn("product", F.monotonically_increasing_id()))

    totals = compute_rating_totals(
        drop_incomplete(reviews), ["customer_id", *PRODUCT_KEY]
    )
    ratings = join_lookup(
        totals, products.select(*PRODUCT_KEY, "product", "prior"), PRODUCT_KEY
    )
    residual = F.col("rating_sum") - F.col("n_ratings") * F.col("prior")
    ratings = checkpoint(
        ratings.select("product", "customer_id", "n_ratings", residual.alias("excess"))
    )

    offsets = products.select(
        "product", (F.col("bayes_rating") - F.col("prior")).alias("offset")
    )
    with (
        shuffles_sized_for(ratings.sparkSession, ratings.count()),
        PartitionedEdges(ratings, "product") as by_product,
        PartitionedEdges(ratings, "customer_id") as by_customer,
    ):
        for iteration in range(2, iterations + 1):
            customer_offsets = _estimate_offsets(
                by_product.join(offsets), "customer_id", customer_weight
            )
            offsets = _estimate_offsets(
                by_customer.join(customer_offsets), "product", prior_weight
            )
            if iteration % _CHECKPOINT_EVERY == 0 or iteration == iterations:
                offsets = checkpoint(offsets)

    adjusted = F.col("prior") + F.col("offset")
    return products.join(offsets, "product").select(
        *PRODUCT_KEY, "n_ratings", "bayes_rating", adjusted.alias("adjusted_rating")
    )


def _estimate_offsets(ratings: DataFrame, key: str, weight: float) -> DataFrame:
    """Return the regularized mean residual per ``key``, holding the input ``offset`` fixed."""
    residual_sum = F.sum(F.col("excess") - F.col("n_ratings") * F.col("offset"))
    return ratings.groupBy(key).agg(
        (residual_sum / (F.sum("n_ratings") + weight)).alias("offset")
    )
