"""Product families: connected components of parents linked by shared product ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.graph import connected_components
from starsift.operators.scores import (
    drop_incomplete,
    pooled_mean,
    compute_rating_totals,
)
from starsift.operators.skew import join_lookup
from starsift.sources.scratch import checkpoint


def product_families(reviews: DataFrame) -> DataFrame:
    """Return each parent's family id (the smallest parent in it) and pooled family ratings."""
    reviews = drop_incomplete(reviews, ["product_parent"])
    variants = checkpoint(
        compute_rating_totals(reviews, ["product_parent", "product_id"])
    )

    # Link each parent of a product id to the smallest one to avoid generating all pairs.
    shared_ids = (
        drop_incomplete(variants, ["product_id"])
        .groupBy("product_id")
        .agg(
            F.min("product_parent").alias("first_parent"),
            F.count("*").alias("n_parents"),
        )
        .filter(F.col("n_parents") > 1)
    )
    edges = join_lookup(variants, shared_ids, ["product_id"])
    components = connected_components(edges.select("product_parent", "first_parent"))

    members = checkpoint(
        variants.groupBy("product_parent")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            F.sum("rating_sum").alias("rating_sum"),
        )
        .join(components.toDF("product_parent", "family_id"), "product_parent", "left")
        .withColumn("family_id", F.coalesce("family_id", "product_parent"))
    )
    families = members.groupBy("family_id").agg(
        F.count("*").alias("n_parents"),
        F.sum("n_ratings").alias("n_ratings"),
        pooled_mean().alias("avg_rating"),
    )
    enriched = join_lookup(
        members.select("product_parent", "family_id"), families, ["family_id"]
    )
    return enriched.select("product_parent", *families.columns)
