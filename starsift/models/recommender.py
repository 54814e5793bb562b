"""Recommend products based on each customer's review history.

A customer's next product is modelled as a mixture. Each category is weighted by the number of
products they reviewed in it, and the full catalogue is weighted by ``exploration``. Within each
component, a product's probability is proportional to its number of customers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.ordering import top_k, with_index
from starsift.operators.partitioning import repartition_for_row_count
from starsift.operators.scores import drop_incomplete
from starsift.operators.skew import join_group_summary, join_lookup
from starsift.sources.scratch import checkpoint, stage

_PAIR_KEY = ("customer_id", "product_parent")

# Popularity rankings are joined in pages of this many products.
_PAGE_LENGTH = 16

# To limit skew, a customer's candidates are salted into one slice per this many reviewed products.
_SLICE_LENGTH = 50_000


def recommend(reviews: DataFrame, k: int = 10, exploration: float = 1.0) -> DataFrame:
    """Return each customer's top ``k`` unreviewed parent products, or all of them if fewer remain.

    If a customer has reviewed ``n`` products in a popularity ranking, their top ``k`` unreviewed
    products are among its first ``n + k`` entries. Only those are scored, so the cost is linear in
    the number of reviews and the result is still exact.
    """
    reviewed = stage(
        drop_incomplete(reviews, _PAIR_KEY)
        .groupBy(*_PAIR_KEY)
        .agg(F.min("product_category").alias("product_category"))
    )
    products = checkpoint(_compute_popularity(reviewed))
    categories = products.select("product_parent", "category")
    reviewed_with_category = join_lookup(
        reviewed.select(*_PAIR_KEY), categories, ["product_parent"]
    )
    category_counts = stage(
        reviewed_with_category.groupBy("customer_id", "category").agg(
            F.count("*").alias("n_reviewed")
        )
    )
    customer_totals = stage(
        category_counts.groupBy("customer_id").agg(
            F.sum("n_reviewed").alias("n_reviewed")
        )
    )
    n_pairs = reviewed.count()
    n_customers = customer_totals.count()
    n_category_candidates = n_pairs + k * category_counts.count()
    n_global_candidates = n_pairs + k * n_customers

    global_score = exploration * F.col("overall_share")
    category_score = F.col("n_reviewed") * F.col("category_share") + global_score
    category_candidates = _generate_popular_candidates(
        category_counts,
        products,
        ["category"],
        k,
        category_score,
        n_category_candidates,
    )
    global_candidates = _generate_popular_candidates(
        customer_totals, products, [], k, global_score, n_global_candidates
    )
    known_pairs = reviewed.select(*_PAIR_KEY, F.lit(True).alias("is_known"))
    pairs = category_candidates.union(global_candidates).unionByName(
        known_pairs, allowMissingColumns=True
    )

    top_candidates = _select_top_unreviewed(
        pairs, customer_totals, k, n_category_candidates + n_global_candidates + n_pairs
    )
    top_candidates = repartition_for_row_count(
        top_candidates, k * n_customers, ["customer_id"]
    )
    recommendations = top_k(
        top_candidates, [F.desc("score"), "product_parent"], k, ["customer_id"]
    )
    return recommendations.select("customer_id", "position", "product_parent")


def _select_top_unreviewed(
    pairs: DataFrame, customers: DataFrame, k: int, n_rows: int
) -> DataFrame:
    """Return the top ``k`` unreviewed products in each slice of a customer's ``pairs``.

    A single shuffle deduplicates candidates, drops reviewed products and ranks the rest.
    """
    n_slices = F.ceil(F.col("n_reviewed") / _SLICE_LENGTH).alias("n_slices")
    skewed_customers = customers.select("customer_id", n_slices).filter(
        F.col("n_slices") > 1
    )
    salt = F.zeroifnull(F.pmod(F.xxhash64("product_parent"), F.col("n_slices")))
    salted_pairs = join_lookup(
        pairs, skewed_customers, ["customer_id"], "left"
    ).withColumn("slice", salt)
    partition_keys = ["customer_id", "slice"]
    unreviewed = (
        repartition_for_row_count(salted_pairs, n_rows, partition_keys)
        .groupBy(*partition_keys, "product_parent")
        .agg(F.max("score").alias("score"), F.max("is_known").alias("is_known"))
        .filter(F.col("is_known").isNull())
    )
    return top_k(
        unreviewed, [F.desc("score"), "product_parent"], k, partition_keys
    ).select(*_PAIR_KEY, "score")


def _compute_popularity(reviewed: DataFrame) -> DataFrame:
    """Return each parent's most frequent category and its in-category and overall customer share."""
    category = F.coalesce("product_category", F.lit("")).alias("category")
    products = checkpoint(
        reviewed.groupBy("product_parent", category)
        .count()
        .groupBy("product_parent")
        .agg(
            F.sum("count").alias("n_customers"),
            F.max(F.struct("count", "category"))["category"].alias("category"),
        )
    )
    shares = products
    for name, group_keys in (("category_share", ["category"]), ("overall_share", [])):
        totals = products.groupBy(*group_keys).agg(F.sum("n_customers").alias(name))
        shares = join_group_summary(shares, totals, group_keys).withColumn(
            name, F.col("n_customers") / F.col(name)
        )
    return shares


def _generate_popular_candidates(
    customers: DataFrame,
    products: DataFrame,
    group_keys: Sequence[str],
    k: int,
    score: Column,
    n_rows: int,
) -> DataFrame:
    """Score the ``n_reviewed + k`` most popular products in each of a customer's groups.

    The join fans out, so its partitions are sized for the expected ``n_rows`` output rows.
    """
    ranking = with_index(
        products, [F.desc("n_customers"), "product_parent"], "place", group_keys
    )
    ranking = ranking.withColumn("page", F.floor(F.col("place") / _PAGE_LENGTH))

    max_rank = F.col("n_reviewed") + k - 1
    pages = F.sequence(F.lit(0), F.floor(max_rank / _PAGE_LENGTH))
    customer_pages = customers.withColumn("page", F.explode(pages))
    ranking = ranking.filter(F.col("place") <= customers.agg(F.max(max_rank)).scalar())
    return (
        join_lookup(
            repartition_for_row_count(customer_pages, n_rows, ["customer_id", "page"]),
            ranking,
            [*group_keys, "page"],
        )
        .filter(F.col("place") <= max_rank)
        .select(*_PAIR_KEY, score.alias("score"))
    )
