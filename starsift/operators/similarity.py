"""Product similarity based on TF-IDF vectors of review text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.neighbours import NeighbourSearch
from starsift.operators.scores import drop_incomplete
from starsift.operators.skew import join_lookup
from starsift.operators.terms import Lexicon
from starsift.operators.vocabulary import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    assign_token_ids,
    roll_up_term_counts,
    count_terms,
    with_idf,
)
from starsift.sources.scratch import stage

PARENT_KEY = ("product_category", "product_parent")

DEFAULT_SEARCH = NeighbourSearch()


def build_product_vectors(
    reviews: DataFrame, lexicon: Lexicon, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build a sparse, L2-normalised TF-IDF vector per product, as ``token_ids`` and ``weights``.

    A vector has at most ``n_words`` entries (the vocabulary size), regardless of the product's
    review count. Products with an all-zero vector are excluded.
    """
    term_counts = stage(count_terms(lexicon.terms(reviews, PARENT_KEY), PARENT_KEY))
    words = with_idf(
        roll_up_term_counts(term_counts).filter(thresholds.are_met()), reviews
    )
    vocabulary = assign_token_ids(words.filter(F.col("idf") > 0).select("word", "idf"))

    weight = (F.col("n_occurrences") * F.col("idf")).alias("weight")
    vectors = (
        join_lookup(drop_incomplete(term_counts, PARENT_KEY), vocabulary, ["word"])
        .groupBy(*PARENT_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("token_id", weight))).alias("entries"),
            F.sqrt(F.sum(weight * weight)).alias("length"),
        )
    )
    return vectors.select(
        *PARENT_KEY,
        vocabulary.agg(F.count("*")).scalar().alias("n_words"),
        F.col("entries.token_id").cast("array<int>").alias("token_ids"),
        F.transform("entries.weight", lambda value: value / F.col("length")).alias(
            "weights"
        ),
    )


def find_similar_products(
    vectors: DataFrame, search: NeighbourSearch = DEFAULT_SEARCH
) -> DataFrame:
    """Find each product's nearest neighbours within its category.

    ``vectors`` is the output of ``build_product_vectors``.
    """
    indexed = stage(
        vectors.drop("n_words").withColumn("id", F.monotonically_increasing_id())
    )
    matches = search.run(indexed.withColumnRenamed("product_category", "group"))
    parent_lookup = indexed.select("id", "product_parent").toDF(
        "match", "similar_parent"
    )
    return (
        join_lookup(matches, parent_lookup, ["match"])
        .join(indexed, "id")
        .select(*PARENT_KEY, "similar_parent", "similarity")
    )
