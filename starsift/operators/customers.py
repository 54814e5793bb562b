"""Customer profiles, review helpfulness and Vine rating comparisons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.ratings import has_valid_votes, is_no, is_yes
from starsift.operators.ordering import first_per_group
from starsift.operators.scores import drop_incomplete, pooled_mean


def customer_profiles(reviews: DataFrame) -> DataFrame:
    """Summarize each customer's review counts, average rating, date range and main category.

    Grouping sets aggregate by (customer, category) and (customer, parent); a second aggregation
    rolls both up per customer. No step collects a customer's products or reviews into a list.
    """
    by_category = ("customer_id", "product_category")
    by_parent = ("customer_id", "product_parent")
    subtotals = (
        drop_incomplete(reviews, ["customer_id"])
        .groupingSets([by_category, by_parent], *by_category, "product_parent")
        .agg(
            (F.grouping("product_parent") == 1).alias("is_category"),
            F.count("*").alias("n_reviews"),
            F.count_if(is_yes("verified_purchase")).alias("n_verified"),
            F.count("star_rating").alias("n_ratings"),
            F.sum("star_rating").alias("rating_sum"),
            F.min("review_date").alias("first_date"),
            F.max("review_date").alias("last_date"),
        )
    )
    is_category = F.col("is_category")
    category = F.col("product_category")
    top_category = F.min(
        F.when(category.isNotNull(), F.struct(-F.col("n_reviews"), category))
    )
    return subtotals.groupBy("customer_id").agg(
        F.sum(F.when(is_category, F.col("n_reviews"))).alias("n_reviews"),
        F.count("product_parent").alias("n_products"),
        F.sum(F.when(is_category, F.col("n_verified"))).alias("n_verified"),
        # Every rating is counted in both grouping sets, so the mean is unaffected.
        pooled_mean().alias("avg_rating"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        top_category["product_category"].alias("main_category"),
    )


def most_helpful_reviews(reviews: DataFrame) -> DataFrame:
    """Return each parent's most helpful favourable review and most helpful critical review.

    Laplace smoothing keeps a review with few votes from getting a perfect score.
    """
    rating = F.col("star_rating")
    candidates = (
        drop_incomplete(reviews, ["product_parent", "review_id"])
        .filter(rating.between(1, 5) & has_valid_votes(min_votes=1))
        .select(
            "product_parent",
            F.when(rating >= 4, "favourable").otherwise("critical").alias("side"),
            "review_id",
            "star_rating",
            "helpful_votes",
            "total_votes",
            ((F.col("helpful_votes") + 1.0) / (F.col("total_votes") + 2.0)).alias(
                "helpfulness"
            ),
        )
    )
    order = [F.desc("helpfulness"), F.desc("total_votes"), "review_id", "star_rating"]
    return first_per_group(candidates, order, ["product_parent", "side"])


def invited_rating_gap(reviews: DataFrame) -> DataFrame:
    """Compare mean Vine (invited) and non-Vine ratings per category, over parents that have both.

    Parents are weighted equally, so the gap is not biased by which products are selected for Vine.
    """
    vine_rating = F.when(is_yes("vine"), F.col("star_rating"))
    non_vine_rating = F.when(is_no("vine"), F.col("star_rating"))
    matched = (
        drop_incomplete(reviews, ["product_category", "product_parent", "star_rating"])
        .groupBy("product_category", "product_parent")
        .agg(
            F.count(vine_rating).alias("n_invited"),
            F.count(non_vine_rating).alias("n_ordinary"),
            F.avg(vine_rating).alias("invited_avg"),
            F.avg(non_vine_rating).alias("ordinary_avg"),
        )
        .filter((F.col("n_invited") > 0) & (F.col("n_ordinary") > 0))
    )
    return matched.groupBy("product_category").agg(
        F.count("*").alias("n_products"),
        F.sum("n_invited").alias("n_invited"),
        F.sum("n_ordinary").alias("n_ordinary"),
        F.avg("invited_avg").alias("invited_avg"),
        F.avg("ordinary_avg").alias("ordinary_avg"),
    )
