"""Plans for term and keyword analysis of review text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators import term_reports
from starsift.operators.centrality import word_centrality
from starsift.operators.distributions import frequent_terms
from starsift.operators.examples import example_reviews
from starsift.operators.keyword_reports import KeywordReports
from starsift.operators.morphology import build_english_lexicon
from starsift.operators.vocabulary import DEFAULT_THRESHOLDS, count_terms
from starsift.plans.inputs import (
    read_stored_documents,
    read_stored_lexicon,
    read_stored_reviews,
)
from starsift.sources.tables import read_table


def review_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's terms: case-folded lemmas with stop words removed."""
    return _concat_terms(read_stored_documents(spark, data_dir, "review_id"))


def review_terms_linguistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's terms using sentence-aware tokenization and dictionary lemmatization."""
    table_names = ("stop_words", "noun_dictionary", "abbreviations")
    lexicon = build_english_lexicon(
        *(read_table(spark, data_dir, name) for name in table_names)
    )
    return _concat_terms(
        lexicon.terms(read_stored_reviews(spark, data_dir), ["review_id"])
    )


def term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences and documents per term, and flag terms meeting the vocabulary thresholds."""
    term_counts = count_terms(read_stored_documents(spark, data_dir))
    return term_counts.withColumn("in_vocabulary", DEFAULT_THRESHOLDS.are_met())


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent terms (stop word candidates) with a fixed-size sketch."""
    return frequent_terms(read_stored_documents(spark, data_dir))


def term_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review ratings by category and term to identify positive and negative terms."""
    reviews = read_stored_reviews(spark, data_dir)
    lexicon = read_stored_lexicon(spark, data_dir)
    return term_reports.term_ratings(reviews, lexicon)


def category_distinctive_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most distinctive terms per category."""
    reviews = read_stored_reviews(spark, data_dir)
    lexicon = read_stored_lexicon(spark, data_dir)
    return term_reports.find_distinctive_terms(reviews, lexicon)


def vocabulary_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vocabulary size and coverage across values of the two frequency thresholds."""
    return term_reports.sweep_thresholds(read_stored_documents(spark, data_dir))


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure out-of-vocabulary text per category and year against the saved vocabulary."""
    reviews = read_stored_reviews(spark, data_dir)
    lexicon = read_stored_lexicon(spark, data_dir)
    saved_vocabulary = read_table(spark, data_dir, "saved_vocabulary")
    return term_reports.vocabulary_coverage(reviews, lexicon, saved_vocabulary)


def review_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 keywords per review by TF-IDF."""
    return _build_keyword_reports(spark, data_dir).per_review()


def winner_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 keywords for the highest-ranked product in each category."""
    return _build_keyword_reports(spark, data_dir).of_winners()


def product_pros_and_cons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five keywords from each product's positive reviews and five from its negative ones."""
    return _build_keyword_reports(spark, data_dir).pros_and_cons()


def keyword_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keyword's share of reviews by year."""
    return _build_keyword_reports(spark, data_dir).trends()


def keyword_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keyword pairs that co-occur in reviews, with their lift."""
    return _build_keyword_reports(spark, data_dir).pairs()


def keyword_example_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each keyword and category, return the three reviews where the keyword scores highest."""
    return example_reviews(
        read_stored_reviews(spark, data_dir), read_stored_lexicon(spark, data_dir)
    )


def keyword_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight words by centrality in the word co-occurrence graph, as an alternative to votes."""
    return word_centrality(read_stored_documents(spark, data_dir))


def _build_keyword_reports(spark: SparkSession, data_dir: str) -> KeywordReports:
    return KeywordReports(
        read_stored_reviews(spark, data_dir), read_stored_lexicon(spark, data_dir)
    )


def _concat_terms(documents: DataFrame) -> DataFrame:
    terms_text = F.array_join("terms", " ").alias("terms")
    return documents.select("review_id", terms_text, F.size("terms").alias("n_terms"))
