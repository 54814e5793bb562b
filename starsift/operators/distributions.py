"""Distributions of ratings, customers and terms, as exact aggregates and mergeable sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.labels import ALL
from starsift.operators.nesting import unnest
from starsift.operators.scores import drop_incomplete, pooled_mean, score_products
from starsift.operators.skew import join_group_summary
from starsift.sources.scratch import checkpoint

ALL_YEARS = -1
PERCENTILES = (25, 50, 75, 90, 99)

# Indexed by the grouping id of (product_category, review_year).
_LEVELS = ["category_year", "category", "year", "total"]

# 2^14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
_HLL_BITS = 14

# Per-task term sketches are first merged in this many groups to avoid a single-task bottleneck.
_MERGE_GROUPS = 256


def rating_distribution(reviews: DataFrame) -> DataFrame:
    """Count reviews per star rating by category and year, with subtotals and a grand total."""
    rating = F.col("star_rating")
    buckets = {f"stars_{n}": rating == n for n in range(1, 6)}
    buckets["stars_other"] = rating.isNull() | ~rating.between(1, 5)
    aggregates = _aggregate_by_category_and_year(
        reviews,
        F.count(rating).alias("n_ratings"),
        F.sum(rating).alias("rating_sum"),
        *(F.count_if(condition).alias(name) for name, condition in buckets.items()),
    )
    return _cube_aggregates(
        aggregates,
        *(F.sum(name).alias(name) for name in buckets),
        pooled_mean().alias("avg_rating"),
    )


def reach_sketches(reviews: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build HyperLogLog sketches of customers and products per group, category and year."""

    def build_sketch(column: str) -> Column:
        # Hash the values first, because the sketch ignores empty strings.
        return F.hll_sketch_agg(
            F.when(F.col(column).isNotNull(), F.xxhash64(column)), _HLL_BITS
        )

    return _aggregate_by_category_and_year(
        reviews,
        build_sketch("customer_id").alias("customers"),
        build_sketch("product_parent").alias("products"),
        by=by,
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers and products at every cube level from ``reach_sketches`` output.

    Sketches from separate loads can be appended to the same table.
    """
    return _cube_aggregates(
        sketches,
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("est_customers"),
        F.hll_sketch_estimate(F.hll_union_agg("products")).alias("est_products"),
    )


def _aggregate_by_category_and_year(
    reviews: DataFrame, *measures: Column, by: Sequence[str] = ()
) -> DataFrame:
    return (
        drop_incomplete(reviews, ["product_category", "review_date"])
        .groupBy(*by, "product_category", F.year("review_date").alias("review_year"))
        .agg(F.count("*").alias("n_reviews"), *measures)
    )


def _cube_aggregates(aggregates: DataFrame, *measures: Column) -> DataFrame:
    """Cube the pre-aggregated rows; cubing the raw reviews would expand each into four rows."""
    cubed = aggregates.cube("product_category", "review_year").agg(
        F.get(F.lit(_LEVELS), F.grouping_id().cast("int")).alias("level"),
        F.sum("n_reviews").alias("n_reviews"),
        *measures,
    )
    reordered = cubed.select("level", *cubed.drop("level").columns)
    return reordered.fillna({"product_category": ALL, "review_year": ALL_YEARS})


def product_quantiles(
    reviews: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of rating counts and scores per category, with a rank error of 0.1%."""
    fractions = [percentile / 100 for percentile in percentiles]
    measures = ["n_ratings", "bayes_rating"]
    sketches = [
        F.percentile_approx(F.col(name).cast("double"), fractions, accuracy=1000).alias(
            name
        )
        for name in measures
    ]
    percentile_values = F.arrays_zip(
        F.lit(list(percentiles)).alias("percentile"), "value"
    )
    return (
        score_products(reviews)
        .groupBy("product_category")
        .agg(F.count("*").alias("n_products"), *sketches)
        .unpivot(["product_category", "n_products"], measures, "measure", "value")
        .select(
            "product_category", "measure", F.inline(percentile_values), "n_products"
        )
    )


def frequent_terms(documents: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find terms that make up at least ``min_share`` of all occurrences, using fixed-size sketches.

    The frequent-items sketch has an error below 15% of ``min_share``, and truncating its output
    adds at most 10%. A threshold of 75% of ``min_share`` therefore returns every qualifying term,
    and none below half of ``min_share``.
    """
    k = math.ceil(10 / min_share)
    max_items_tracked = math.ceil(24 / min_share)
    top_terms = F.call_function(
        "approx_top_k", "word", F.lit(k), F.lit(max_items_tracked)
    )
    partial_counts = checkpoint(
        unnest(documents, [], F.col("terms"), "word")
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(top_terms.alias("top"), F.count("*").alias("n_terms"))
    )
    estimates = (
        partial_counts.select(F.inline("top").alias("word", "count"))
        .groupBy("word")
        .agg(F.sum("count").alias("est_occurrences"))
    )
    with_total = join_group_summary(
        estimates, partial_counts.agg(F.sum("n_terms").alias("total_terms"))
    )
    return with_total.filter(
        F.col("est_occurrences") >= 0.75 * min_share * F.col("total_terms")
    )
