"""Exact co-occurrence counts for products reviewed by the same customers.

The self-join on customer is quadratic in each customer's product count, so one prolific account
can make it prohibitively expensive. Products with an identical set of prolific customers share a
``signature``, and for prolific customers the self-join runs over signatures instead of products:

* For a pair that shares a regular customer, the overlap of its signatures is added to its count.
* For a pair that shares only prolific customers, the signatures determine the count. Only the few
  smallest product ids of each signature can reach the top k, so only those are evaluated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.ordering import top_k
from starsift.operators.scores import drop_incomplete
from starsift.operators.skew import SkewAwareLookup, join_lookup, tiled_join
from starsift.sources.scratch import checkpoint

MIN_SHARED_CUSTOMERS = 2

_PAIR_KEY = ["product_parent", "other_parent"]
_SIGNATURE_COLUMNS = ["signature", "other_signature"]
_OTHER_SIDE_RENAMES = dict([_PAIR_KEY, _SIGNATURE_COLUMNS])


def co_reviewed_products(
    reviews: DataFrame, k: int = 5, prolific_threshold: int = 500
) -> DataFrame:
    """Return each parent's top ``k`` other parents by shared customers, requiring at least two.

    Customers with more than ``prolific_threshold`` products are treated as prolific. The threshold
    affects performance only, and any number of customers may exceed it.
    """
    reviewed = checkpoint(_filter_pairable_reviews(reviews))
    prolific = reviewed.filter(F.col("n_products") > prolific_threshold).drop(
        "n_products"
    )
    regular = reviewed.filter(F.col("n_products") <= prolific_threshold).drop(
        "n_products"
    )
    if prolific.isEmpty():
        pairs = _symmetrize_pairs(_count_shared_customers(regular, prolific_threshold))
    else:
        pairs = _pairs_with_signatures(regular, prolific, k, prolific_threshold)
    top_pairs = top_k(
        pairs, [F.desc("n_shared"), "other_parent"], k, ["product_parent"]
    )
    return top_pairs.select("product_parent", "position", "other_parent", "n_shared")


def _filter_pairable_reviews(reviews: DataFrame) -> DataFrame:
    """Return distinct customer-product rows, pruning those that cannot contribute to any pair."""
    key = ["customer_id", "product_parent"]
    reviewed = checkpoint(drop_incomplete(reviews, key).select(*key).distinct())
    eligible_products = (
        reviewed.groupBy("product_parent")
        .count()
        .filter(F.col("count") >= MIN_SHARED_CUSTOMERS)
    )
    reviewed = join_lookup(
        reviewed, eligible_products.drop("count"), ["product_parent"]
    )
    customers = reviewed.groupBy("customer_id").agg(F.count("*").alias("n_products"))
    return join_lookup(
        reviewed, customers.filter(F.col("n_products") > 1), ["customer_id"]
    )


def _count_shared_customers(reviewed: DataFrame, tile_size: int) -> DataFrame:
    """Compute ``n_shared`` for every pair with a common customer, with the smaller parent first."""
    pairs = tiled_join(
        reviewed,
        reviewed.withColumnsRenamed(_OTHER_SIDE_RENAMES),
        ["customer_id"],
        tile_size,
    )
    pairs = pairs.filter(F.col("product_parent") < F.col("other_parent")).drop(
        "customer_id"
    )
    return pairs.groupBy(pairs.columns).agg(F.count("*").alias("n_shared"))


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    parent, other = map(F.col, _PAIR_KEY)
    symmetric_pairs = F.stack(F.lit(2), parent, other, other, parent).alias(*_PAIR_KEY)
    return pairs.filter(F.col("n_shared") >= MIN_SHARED_CUSTOMERS).select(
        symmetric_pairs, "n_shared"
    )


def _pairs_with_signatures(
    regular: DataFrame, prolific: DataFrame, k: int, tile_size: int
) -> DataFrame:
    # Build a 128-bit hash of the customer set without collecting it.
    hash_parts = {
        part: F.bit_xor(F.xxhash64(F.lit(part), "customer_id"))
        for part in ("low", "high")
    }
    signature = F.struct(
        [value.alias(part) for part, value in hash_parts.items()]
    ).alias("signature")
    signatures = checkpoint(prolific.groupBy("product_parent").agg(signature))
    signature_lookup = SkewAwareLookup(signatures, ["product_parent"])

    memberships = checkpoint(
        signature_lookup.join(prolific).drop("product_parent").distinct()
    )
    signature_pairs = tiled_join(
        memberships,
        memberships.withColumnsRenamed(_OTHER_SIDE_RENAMES),
        ["customer_id"],
        tile_size,
    )
    overlaps = checkpoint(
        signature_pairs.groupBy(_SIGNATURE_COLUMNS).agg(F.count("*").alias("overlap"))
    )

    pair_counts = checkpoint(
        _count_shared_customers(
            checkpoint(signature_lookup.join(regular, "left")), tile_size
        )
    )
    pair_counts = join_lookup(pair_counts, overlaps, _SIGNATURE_COLUMNS, "left")
    return (
        _symmetrize_pairs(
            pair_counts.withColumn(
                "n_shared", F.col("n_shared") + F.zeroifnull("overlap")
            )
        )
        .unionByName(_top_pairs_by_signature(signatures, overlaps, k))
        .groupBy(_PAIR_KEY)
        .agg(F.max("n_shared").alias("n_shared"))
    )


def _top_pairs_by_signature(
    signatures: DataFrame, overlaps: DataFrame, k: int
) -> DataFrame:
    """Return each product's top pairs, counting only prolific customers."""
    # Keep k + 1 candidates, because one of them may be a self-pair.
    representatives = top_k(signatures, ["product_parent"], k + 1, ["signature"]).drop(
        "position"
    )
    eligible_overlaps = overlaps.filter(
        F.col("overlap") >= MIN_SHARED_CUSTOMERS
    ).withColumnRenamed("overlap", "n_shared")
    matches = join_lookup(
        eligible_overlaps,
        representatives.withColumnsRenamed(_OTHER_SIDE_RENAMES),
        ["other_signature"],
    )
    top_matches = top_k(
        matches, [F.desc("n_shared"), "other_parent"], k + 1, ["signature"]
    )
    pairs = join_lookup(signatures, top_matches, ["signature"])
    return pairs.filter(F.col("product_parent") != F.col("other_parent")).select(
        *_PAIR_KEY, "n_shared"
    )
