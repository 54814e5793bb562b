"""Find the top-scoring reviews for each word in two passes over the text.

The vocabulary pass also computes a cutoff (``bar``) per word and category: a term frequency that
enough distinct reviews are guaranteed to reach. The scoring pass shuffles only rows that meet it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.keywords import KeywordScorer
from starsift.operators.ordering import top_k
from starsift.operators.scores import drop_incomplete
from starsift.operators.skew import broadcast_join, join_lookup
from starsift.operators.terms import Lexicon
from starsift.operators.vocabulary import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    count_terms_per_document,
    roll_up_term_counts,
    with_idf,
)
from starsift.sources.scratch import checkpoint, staged

_REVIEW_KEY = ["product_category", "review_id"]
_GROUP_KEY = ["word", "product_category"]

# These two settings only control how much is pruned and never affect the result.
_MAX_WORDS_WITH_CUTOFF = 5000
_BUCKETS_PER_EXAMPLE = 2


def example_reviews(
    reviews: DataFrame,
    lexicon: Lexicon,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    n: int = 3,
) -> DataFrame:
    """Return the top ``n`` reviews by TF-IDF ``score`` for each vocabulary word and category.

    Rows are deduplicated by id and category, keeping the highest score. Ties are broken by the
    smallest id. Rows without an id or a category count only towards the vocabulary.
    """
    with staged(
        _compute_counts_and_cutoffs(lexicon.terms(reviews, _REVIEW_KEY), n)
    ) as counts:
        vocabulary = checkpoint(
            roll_up_term_counts(counts).filter(thresholds.are_met())
        )
        top_words = vocabulary.orderBy(F.desc("n_documents"), "word").limit(
            _MAX_WORDS_WITH_CUTOFF
        )
        cutoffs = broadcast_join(
            counts.select(*_GROUP_KEY, "bar"), top_words, ["word"], "left_semi"
        )
        documents = lexicon.terms(drop_incomplete(reviews, _REVIEW_KEY), _REVIEW_KEY)
        term_scores = KeywordScorer(with_idf(vocabulary, reviews)).matrix(documents)
        term_scores = join_lookup(term_scores, cutoffs, _GROUP_KEY, "left")

    candidates = (
        term_scores.filter(F.col("tf") >= F.zeroifnull("bar"))
        .groupBy("word", *_REVIEW_KEY)
        .agg(F.max("tf").alias("tf"), F.max("tfidf").alias("score"))
    )
    top_reviews = top_k(candidates, [F.desc("tf"), "review_id"], n, _GROUP_KEY)
    return top_reviews.select(*_GROUP_KEY, "position", "review_id", "score")


def _compute_counts_and_cutoffs(documents: DataFrame, n: int) -> DataFrame:
    """Compute word counts per category and, if known, a cutoff (``bar``) that ``n`` reviews reach.

    A word's frequency among all terms of a review is a lower bound on its frequency among the
    vocabulary terms. Reviews are hash-bucketed by id, so bucket maxima come from distinct reviews.
    """
    n_buckets = _BUCKETS_PER_EXAMPLE * n
    bucket = F.when(
        F.col("review_id").isNotNull(), F.pmod(F.hash("review_id"), F.lit(n_buckets))
    )
    bucketed = documents.withColumns({"bucket": bucket, "n_terms": F.size("terms")})
    frequency = F.col("term_count") / F.col("n_terms")
    bucket_maxima = [
        F.max(F.when(F.col("bucket") == i, frequency)) for i in range(n_buckets)
    ]
    return (
        count_terms_per_document(bucketed, ["product_category", "bucket", "n_terms"])
        .groupBy(*_GROUP_KEY)
        .agg(
            F.sum("term_count").alias("n_occurrences"),
            F.count("*").alias("n_documents"),
            F.get(F.sort_array(F.array(bucket_maxima), asc=False), n - 1).alias("bar"),
        )
    )
