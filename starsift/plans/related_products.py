"""Related-product queries: co-reviews, families, text similarity and clustering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.models.segments import cluster_products
from starsift.operators import co_reviews, families, similarity
from starsift.operators.similarity import PARENT_KEY
from starsift.plans.inputs import read_stored_lexicon, read_stored_reviews


def co_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, return the five others most often reviewed by the same customers."""
    return co_reviews.co_reviewed_products(read_stored_reviews(spark, data_dir))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group parents that share product ids into families and pool their ratings."""
    return families.product_families(read_stored_reviews(spark, data_dir))


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, return the five in its category with the most similar review text."""
    reviews = read_stored_reviews(spark, data_dir)
    lexicon = read_stored_lexicon(spark, data_dir)
    return similarity.find_similar_products(
        similarity.build_product_vectors(reviews, lexicon)
    )


def product_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into twenty segments using TF-IDF vectors of their reviews."""
    reviews = read_stored_reviews(spark, data_dir)
    lexicon = read_stored_lexicon(spark, data_dir)
    clusters = cluster_products(similarity.build_product_vectors(reviews, lexicon))
    review_counts = reviews.groupBy(*PARENT_KEY).agg(F.count("*").alias("n_reviews"))
    return review_counts.join(clusters, list(PARENT_KEY))
