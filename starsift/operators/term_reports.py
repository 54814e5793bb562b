"""Term and vocabulary reports that need only counts, not TF-IDF scores."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.lookups import combined_flags, split_by_presence
from starsift.functions.ratings import PRIOR_WEIGHT
from starsift.operators.dictionary import LookupTable
from starsift.operators.ordering import top_k
from starsift.operators.scores import drop_incomplete, with_scores
from starsift.operators.skew import join_group_summary, join_lookup
from starsift.operators.terms import Lexicon
from starsift.operators.vocabulary import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    count_documents,
    count_terms_per_document,
    roll_up_term_counts,
    count_terms,
)
from starsift.sources.scratch import checkpoint

THRESHOLD_GRID = tuple(
    Thresholds(min_occurrences, min_documents)
    for min_occurrences in (20, 100, 500, 2500)
    for min_documents in (5, 50, 100)
)

_MAX_SETTINGS = 63


def term_ratings(
    reviews: DataFrame,
    lexicon: Lexicon,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    prior_weight: float = PRIOR_WEIGHT,
) -> DataFrame:
    """Compute the Bayesian average rating of reviews using each vocabulary word, per category."""
    rating_cols = ["product_category", "star_rating"]
    term_stats = checkpoint(
        count_terms_per_document(lexicon.terms(reviews, rating_cols), rating_cols)
        .groupBy("product_category", "word")
        .agg(
            F.sum("term_count").alias("n_occurrences"),
            F.count("*").alias("n_documents"),
            F.count("star_rating").alias("n_ratings"),
            F.sum("star_rating").alias("rating_sum"),
        )
    )
    vocabulary = (
        roll_up_term_counts(term_stats).filter(thresholds.are_met()).select("word")
    )
    priors = (
        drop_incomplete(reviews, rating_cols)
        .groupBy("product_category")
        .agg(F.avg("star_rating").alias("prior"))
    )
    totals = join_lookup(
        term_stats.filter(F.col("n_ratings") > 0), vocabulary, ["word"], "left_semi"
    )
    return with_scores(
        join_group_summary(totals, priors, ["product_category"]), prior_weight
    ).select(
        "product_category",
        "word",
        F.col("n_ratings").alias("n_reviews"),
        "avg_rating",
        "prior",
        "bayes_rating",
    )


def find_distinctive_terms(
    reviews: DataFrame, lexicon: Lexicon, n: int = 20, min_category_documents: int = 5
) -> DataFrame:
    """Return each category's top ``n`` words by lift relative to all other categories."""
    by = ["product_category"]
    reviews = drop_incomplete(reviews, by)
    term_counts = checkpoint(count_terms(lexicon.terms(reviews, by), by))
    n_inside = F.col("n_inside")
    n_outside = F.col("n_outside")

    per_category = term_counts.select(
        *by, "word", F.col("n_documents").alias("n_inside")
    )
    overall = roll_up_term_counts(term_counts).filter(
        F.col("n_documents") >= min_category_documents
    )
    candidates = join_lookup(
        per_category.filter(n_inside >= min_category_documents), overall, ["word"]
    ).withColumn("n_outside", F.col("n_documents") - n_inside)
    odds = n_inside / (n_outside + 1)
    top_terms = top_k(candidates, [odds.desc(), "word"], n, by)

    corpus_sizes = count_documents(reviews, by)
    corpus_sizes = join_group_summary(
        corpus_sizes, corpus_sizes.agg(F.sum("corpus_size").alias("total_size"))
    )
    corpus_size = F.col("corpus_size")
    lift = odds * ((F.col("total_size") - corpus_size + 1) / corpus_size)
    return top_terms.join(corpus_sizes, by).select(
        *by, "position", "word", n_inside, n_outside, lift.alias("lift")
    )


def sweep_thresholds(
    documents: DataFrame, settings: Sequence[Thresholds] = THRESHOLD_GRID
) -> DataFrame:
    """Compute vocabulary size, text coverage and empty document count per threshold setting.

    Each word gets a bitmask of the settings it satisfies, so all settings are evaluated in the
    same passes over the data.
    """
    if not 0 < len(settings) <= _MAX_SETTINGS:
        raise ValueError(f"between 1 and {_MAX_SETTINGS} settings can be swept at once")
    bits = [
        F.when(s.are_met(), 1 << i).otherwise(0).cast("bigint")
        for i, s in enumerate(settings)
    ]
    words = checkpoint(
        count_terms(documents).withColumn("flags", reduce(operator.add, bits))
    )

    flags = F.col("flags")
    flag_lookup = LookupTable(
        words.filter(flags != 0), "word", "flags", rarity=-F.col("n_documents")
    )
    per_document = flag_lookup.apply(documents, combined_flags, "flags", "bigint")
    histogram = (
        words.groupBy(flags)
        .agg(
            F.count("*").alias("n_words"), F.sum("n_occurrences").alias("n_occurrences")
        )
        .unionByName(per_document.groupBy(flags).count(), allowMissingColumns=True)
    )

    def sum_where_bit(column: str, bit_index: int, bit_value: int) -> Column:
        matches = F.getbit(flags, F.lit(bit_index)) == bit_value
        return F.zeroifnull(F.sum(F.when(matches, F.col(column))))

    rows = [
        F.struct(
            F.lit(setting.min_occurrences).alias("min_occurrences"),
            F.lit(setting.min_documents).alias("min_documents"),
            sum_where_bit("n_words", i, 1).alias("n_words"),
            sum_where_bit("n_occurrences", i, 1).alias("n_occurrences"),
            (sum_where_bit("n_occurrences", i, 1) / F.sum("n_occurrences")).alias(
                "coverage"
            ),
            sum_where_bit("count", i, 0).alias("n_empty"),
        )
        for i, setting in enumerate(settings)
    ]
    return histogram.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def vocabulary_coverage(
    reviews: DataFrame, lexicon: Lexicon, vocabulary: DataFrame
) -> DataFrame:
    """Compute out-of-vocabulary term statistics per category and year."""
    by = ["product_category", "review_year"]
    reviews_with_year = drop_incomplete(
        reviews.withColumn("review_year", F.year("review_date")), by
    )
    token_id_lookup = LookupTable(vocabulary, "word", "token_id")
    lookup_results = token_id_lookup.apply(
        lexicon.terms(reviews_with_year, by),
        split_by_presence,
        "split",
        "struct<n_found: int, missing: array<string>>",
    )

    # The outer explode keeps one null-word row for a review without unknown terms. Review-level
    # metrics are counted only on each review's first row, so one pass counts reviews and words.
    unknown_terms = lookup_results.select(*by, "split.*").select(
        *by, "n_found", F.posexplode_outer("missing").alias("at", "word")
    )
    is_first = F.zeroifnull("at") == 0
    word = F.col("word")
    per_word = unknown_terms.groupBy(*by, word).agg(
        F.count_if(is_first).alias("n_reviews"),
        F.sum(F.when(is_first, F.col("n_found")).otherwise(0)).alias("n_known"),
        F.count(word).alias("n_unknown"),
        F.count_if(is_first & (F.col("n_found") == 0)).alias("n_empty"),
    )
    top_unknown = F.min(F.when(word.isNotNull(), F.struct(-F.col("n_unknown"), word)))
    return per_word.groupBy(*by).agg(
        F.sum("n_reviews").alias("n_reviews"),
        F.sum(F.col("n_known") + F.col("n_unknown")).alias("n_terms"),
        F.sum("n_unknown").alias("n_unknown"),
        F.sum("n_empty").alias("n_empty"),
        top_unknown["word"].alias("top_unknown"),
    )
