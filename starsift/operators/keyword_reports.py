"""Review topic reports built from per-review TF-IDF keywords."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.ratings import is_favourable
from starsift.functions.text import make_bigrams
from starsift.operators.documents import ALL_RATINGS
from starsift.operators.keywords import (
    MAX_CLOUD_WORDS,
    KEYWORDS_PER_DOCUMENT,
    KeywordScorer,
    top_words_by_votes,
)
from starsift.operators.nesting import unnest
from starsift.operators.ordering import top_k
from starsift.operators.rankings import top_products
from starsift.operators.scores import drop_incomplete
from starsift.operators.skew import join_group_summary, join_lookup
from starsift.operators.terms import Lexicon
from starsift.operators.vocabulary import (
    DEFAULT_THRESHOLDS,
    LOW_THRESHOLDS,
    Thresholds,
    build_vocabulary,
    count_documents,
    roll_up_term_counts,
    count_terms,
    with_idf,
)
from starsift.schemas import PRODUCT_KEY
from starsift.sources.scratch import checkpoint


def build_word_cloud(
    documents: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    n: int = MAX_CLOUD_WORDS,
    by: Sequence[str] = (),
    keywords_per_document: int = KEYWORDS_PER_DOCUMENT,
) -> DataFrame:
    """Compute word-cloud weights from tokenized documents, one cloud per ``by`` group."""
    vocabulary = build_vocabulary(documents, thresholds, by)
    scorer = KeywordScorer(
        vocabulary, by=by, keywords_per_document=keywords_per_document
    )
    return top_words_by_votes(scorer.votes(documents, by), n, by)


def build_clouds_by_category_and_rating(
    reviews: DataFrame, lexicon: Lexicon, thresholds: Thresholds = LOW_THRESHOLDS
) -> DataFrame:
    """Build six word clouds per category: one per star rating and one across all ratings."""
    rating_key = ["product_category", "star_rating"]
    corpus_key = ["product_category", "rating"]
    reviews = drop_incomplete(reviews, ["product_category"])
    documents = lexicon.terms(reviews, rating_key)

    def explode_corpora(df: DataFrame) -> DataFrame:
        rating = F.col("star_rating")
        ratings = F.array(F.lit(ALL_RATINGS), F.when(rating.between(1, 5), rating))
        return unnest(df, df.columns, ratings, "rating")

    # A review belongs to two corpora. Count its terms once, then roll the counts up into both.
    term_counts = roll_up_term_counts(
        explode_corpora(count_terms(documents, rating_key)), corpus_key
    )
    frequent_terms = checkpoint(term_counts.filter(thresholds.are_met()))
    scorer = KeywordScorer(
        with_idf(frequent_terms, explode_corpora(reviews), corpus_key), by=corpus_key
    )
    return top_words_by_votes(
        scorer.votes(explode_corpora(documents), corpus_key), by=corpus_key
    )


def phrase_cloud(
    reviews: DataFrame, lexicon: Lexicon, thresholds: Thresholds = LOW_THRESHOLDS
) -> DataFrame:
    """Compute word-cloud weights for bigrams."""
    bigrams = lexicon.terms(reviews).select(make_bigrams(F.col("terms")).alias("terms"))
    return build_word_cloud(bigrams, thresholds).withColumnRenamed("word", "phrase")


class KeywordReports:
    """Keyword reports that share one vocabulary, built from all ``reviews`` on construction."""

    def __init__(
        self,
        reviews: DataFrame,
        lexicon: Lexicon,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ):
        self._reviews = reviews
        self._terms = lexicon.terms
        self._scorer = KeywordScorer(
            build_vocabulary(lexicon.terms(reviews), thresholds)
        )

    def per_review(self) -> DataFrame:
        """Return each review's space-separated keywords, highest score first, and its top score."""
        return self._scorer.keywords(self._terms(self._reviews, ["review_id"])).select(
            "review_id",
            F.array_join("keywords.terms", " ").alias("keywords"),
            F.get("keywords.scores", 0).alias("top_score"),
        )

    def of_winners(self, n: int = 20) -> DataFrame:
        """Return the top ``n`` keywords by votes in each category winner's complete reviews."""
        winner_columns = [*PRODUCT_KEY, "bayes_rating"]
        winners = top_products(self._reviews).select(*winner_columns)
        reviews = join_lookup(drop_incomplete(self._reviews), winners, PRODUCT_KEY)
        return top_words_by_votes(
            self._scorer.votes(self._terms(reviews, winner_columns), winner_columns),
            n,
            winner_columns,
        )

    def pros_and_cons(self, n: int = 5) -> DataFrame:
        """Return the top ``n`` keywords by votes per parent product and side (pros or cons)."""
        side = F.when(is_favourable(), "pros").when(~is_favourable(), "cons")
        by = ["product_parent", "side"]
        reviews = drop_incomplete(self._reviews.withColumn("side", side), by)
        return top_words_by_votes(
            self._scorer.votes(self._terms(reviews, by), by), n, by
        )

    def trends(self) -> DataFrame:
        """Return each keyword's share of reviews per year, along with its previous-year share."""
        year, by = F.col("review_year"), ["review_year"]
        dated_reviews = drop_incomplete(self._reviews, ["review_date"])
        dated_reviews = dated_reviews.withColumn("review_year", F.year("review_date"))

        corpus_sizes = count_documents(dated_reviews, by)
        previous_sizes = corpus_sizes.select(year + 1, "corpus_size").toDF(
            *by, "size_before"
        )
        votes = self._scorer.votes(self._terms(dated_reviews, by), by)
        previous_year_window = (
            Window.partitionBy("word").orderBy(year).rangeBetween(-1, -1)
        )
        previous_votes = F.zeroifnull(F.sum("votes").over(previous_year_window))
        return join_group_summary(
            checkpoint(votes), corpus_sizes.join(previous_sizes, by, "left"), by
        ).select(
            year,
            "word",
            "votes",
            (F.col("votes") / F.col("corpus_size")).alias("share"),
            (previous_votes / F.col("size_before")).alias("previous_share"),
        )

    def pairs(self, min_cooccurrences: int = 5) -> DataFrame:
        """Return keyword pairs that co-occur in reviews, with their counts and lift.

        A review has at most ten keywords, so it yields at most 55 pairs. Self-pairs are included
        so that each word's votes are counted in the same pass.
        """
        keywords = self._scorer.keywords(self._terms(self._reviews))
        keyword_arrays = keywords.select(F.col("keywords.terms").alias("words"))
        exploded = unnest(keyword_arrays, ["words"], F.col("words"), "word_a")
        word_a, word_b = F.col("word_a"), F.col("word_b")
        pair_counts = checkpoint(
            unnest(exploded, ["word_a"], F.col("words"), "word_b")
            .filter(word_a <= word_b)
            .groupBy(word_a, word_b)
            .agg(F.count("*").alias("n_together"))
            .filter(F.col("n_together") >= min_cooccurrences)
        )
        votes = pair_counts.filter(word_a == word_b).select(word_a, "n_together")
        pairs = join_group_summary(
            pair_counts.filter(word_a != word_b), count_documents(self._reviews)
        )
        pairs = join_lookup(pairs, votes.toDF("word_a", "votes_a"), ["word_a"])
        pairs = join_lookup(pairs, votes.toDF("word_b", "votes_b"), ["word_b"])
        lift_numerator = F.col("n_together").cast("double") * F.col("corpus_size")
        lift = lift_numerator / (F.col("votes_a").cast("double") * F.col("votes_b"))
        return pairs.select(
            word_a, word_b, "n_together", "votes_a", "votes_b", lift.alias("lift")
        )
