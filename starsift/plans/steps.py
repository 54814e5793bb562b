"""Intermediate tables of the ranking and word cloud jobs, for tracing and debugging results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.labels import category_label, corpus_label
from starsift.functions.ratings import MIN_AVERAGE
from starsift.jobs.line_archive import restored_files
from starsift.jobs.word_cloud import DEFAULT_RATING
from starsift.operators import rankings, scores, vocabulary
from starsift.operators.documents import extract_documents, filter_by_rating
from starsift.operators.terms import tokenize
from starsift.plans.inputs import (
    read_stored_documents,
    read_stored_lexicon,
    read_stored_reviews,
)
from starsift.schemas import RATED_COLUMNS, REQUIRED_COLUMNS
from starsift.sources.review_files import read_lines, read_reviews
from starsift.sources.scratch import stage
from starsift.sources.tables import read_table


def ranked_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input to the category rankings: the required columns of complete reviews."""
    return scores.drop_incomplete(read_stored_reviews(spark, data_dir)).select(
        *REQUIRED_COLUMNS
    )


def selected_file_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input to the per-file ranking, with categories derived from the file names."""
    category = category_label(F.col("file_name")).alias("product_category")
    with restored_files(spark, data_dir) as input_dir:
        reviews = read_reviews(spark, input_dir, rankings.SELECTED_FILE_PATTERN)
        rated_reviews = scores.drop_incomplete(reviews, RATED_COLUMNS)
        return stage(rated_reviews.select("file_name", category, *RATED_COLUMNS))


def top_rated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with an unweighted average rating of at least 4.5 stars."""
    return rankings.filter_by_min_average(
        scores.score_products(read_stored_reviews(spark, data_dir)), MIN_AVERAGE
    )


def file_top_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source file's top score and count of products meeting the minimum average."""
    reviews = read_stored_reviews(spark, data_dir).withColumnRenamed(
        "source_file", "file_name"
    )
    return rankings.top_scores_per_file(reviews)


def five_star_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-star documents that a default word cloud run reads from the review files."""
    with restored_files(spark, data_dir) as input_dir:
        documents = filter_by_rating(
            extract_documents(read_lines(spark, input_dir)), DEFAULT_RATING
        )
        return stage(documents.drop("star_rating"))


def corpus_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents per file and rating, giving the corpus size N used in IDF."""
    documents = extract_documents(read_table(spark, data_dir, "review_lines"))
    document_counts = vocabulary.count_documents(
        documents, ["file_name", "star_rating"]
    )
    return document_counts.withColumn("corpus_label", corpus_label(F.col("file_name")))


def review_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's case-folded tokens, before lemmatization and stop word removal."""
    tokenized = tokenize(read_stored_reviews(spark, data_dir), ["review_id"])
    return tokenized.select("review_id", F.array_join("terms", " ").alias("words"))


def review_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's lemmatized tokens, before stop word removal."""
    tokenized = tokenize(read_stored_reviews(spark, data_dir), ["review_id"])
    lemmatized = read_stored_lexicon(spark, data_dir).lemmatize(tokenized)
    return lemmatized.select("review_id", F.array_join("terms", " ").alias("lemmas"))


def review_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term frequencies for each review."""
    documents = read_stored_documents(spark, data_dir, "review_id")
    return vocabulary.count_terms_per_document(documents, ["review_id"])


def decoded_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode token IDs back to words, dropping reviews with no in-vocabulary tokens."""
    encoded = read_table(spark, data_dir, "encoded_reviews")
    saved_vocabulary = read_table(spark, data_dir, "saved_vocabulary")
    decoded = vocabulary.decode_documents(encoded, saved_vocabulary, ["review_id"])
    return decoded.select("review_id", F.array_join("terms", " ").alias("words"))
