"""Queries on customer profiles, review activity and rating distributions."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import customers, distributions, history
from starsift.plans.inputs import read_stored_reviews
from starsift.sources.scratch import stage


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the star rating distribution by category and year, with subtotals."""
    return distributions.rating_distribution(read_stored_reviews(spark, data_dir))


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each customer's review volume, rating tendency, active period and top category."""
    return customers.customer_profiles(read_stored_reviews(spark, data_dir))


def most_helpful_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most helpful positive review and critical review for each product."""
    return customers.most_helpful_reviews(read_stored_reviews(spark, data_dir))


def invited_rating_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare invited and non-invited customers' ratings of the same products."""
    return customers.invited_rating_gap(read_stored_reviews(spark, data_dir))


def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a product's review count is far above its baseline."""
    return history.review_bursts(read_stored_reviews(spark, data_dir))


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer and product counts by category and year from stored sketches."""
    sketches = stage(distributions.reach_sketches(read_stored_reviews(spark, data_dir)))
    return distributions.estimate_reach(sketches)


def approx_product_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of product rating counts and scores per category."""
    return distributions.product_quantiles(read_stored_reviews(spark, data_dir))
