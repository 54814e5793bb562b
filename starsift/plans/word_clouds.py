"""Plans for the word cloud job and its individual stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.jobs import word_cloud
from starsift.jobs.line_archive import restored_files
from starsift.jobs.word_cloud import ENCODED, VOCABULARY, WordCloudRun
from starsift.operators import keyword_reports, vocabulary
from starsift.operators.documents import ALL_RATINGS, filter_by_rating
from starsift.operators.keywords import KeywordScorer
from starsift.operators.ordering import with_index
from starsift.plans.inputs import (
    read_stored_documents,
    read_stored_lexicon,
    read_stored_reviews,
)
from starsift.sources.scratch import checkpoint, new_scratch_path
from starsift.sources.tables import read_table

_SAVED_STAGES = {VOCABULARY: "saved_vocabulary", ENCODED: "encoded_reviews"}


def word_cloud_all_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four stages on all review files and return the top 500 words by votes."""
    lexicon = read_stored_lexicon(spark, data_dir)
    output_dir = new_scratch_path(spark, "word-cloud")
    with restored_files(spark, data_dir) as input_dir:
        return word_cloud.make_word_cloud(
            spark, input_dir, output_dir, lexicon, ALL_RATINGS
        )


def word_cloud_five_star_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 500 words by votes for each file's five-star reviews."""
    lexicon = read_stored_lexicon(spark, data_dir)
    output_dir = new_scratch_path(spark, "word-clouds")
    with restored_files(spark, data_dir) as input_dir:
        return word_cloud.make_word_clouds_per_file(
            spark, input_dir, output_dir, lexicon
        ).drop("position")


def word_cloud_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 500 words by votes in stored five-star reviews, writing no stage outputs."""
    reviews = filter_by_rating(
        read_stored_reviews(spark, data_dir), word_cloud.DEFAULT_RATING
    )
    return keyword_reports.build_word_cloud(
        read_stored_lexicon(spark, data_dir).terms(reviews)
    )


def word_clouds_by_category_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a word cloud per category and star rating, writing each to its own CSV directory."""
    reviews = read_stored_reviews(spark, data_dir)
    lexicon = read_stored_lexicon(spark, data_dir)
    return word_cloud.make_category_clouds(
        reviews, new_scratch_path(spark, "word-clouds"), lexicon
    )


def phrase_cloud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 500 bigrams by votes."""
    reviews = read_stored_reviews(spark, data_dir)
    lexicon = read_stored_lexicon(spark, data_dir)
    return keyword_reports.phrase_cloud(reviews, lexicon)


def vocabulary_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the first stage: assign token IDs to the review files' frequent terms and save them."""
    with restored_files(spark, data_dir) as input_dir:
        documents = word_cloud.read_documents(
            spark, input_dir, read_stored_lexicon(spark, data_dir)
        )
        vocab = _restore_run(spark, data_dir).build_vocabulary(documents)
    return vocab.select("word", "token_id", "n_occurrences", "n_documents")


def vocabulary_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the saved vocabulary with newly frequent terms, assigning them new token IDs."""
    saved_vocabulary = read_table(spark, data_dir, "saved_vocabulary")
    return _restore_run(spark, data_dir).extend_vocabulary(
        saved_vocabulary, read_stored_documents(spark, data_dir)
    )


def reviews_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the second stage: encode the files' reviews as token IDs from the saved vocabulary."""
    run = _restore_run(spark, data_dir, VOCABULARY)
    with restored_files(spark, data_dir) as input_dir:
        documents = word_cloud.read_documents(
            spark, input_dir, read_stored_lexicon(spark, data_dir)
        )
        run.encode(documents, run.read(VOCABULARY))
    return run.read(ENCODED)


def keyword_votes_from_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the final stages: score the saved encoded reviews and rank tokens by votes."""
    votes = _restore_run(spark, data_dir, ENCODED).score_encoded()
    ranked = with_index(votes, [F.desc("votes"), "token_id"], "position", start=1)
    return ranked.select("position", "token_id", "votes")


def word_cloud_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an interrupted run from its saved vocabulary and encoded reviews."""
    return _restore_run(spark, data_dir, VOCABULARY, ENCODED).resume()


def encoded_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the document frequency and IDF of each token in the encoded reviews."""
    encoded = read_table(spark, data_dir, "encoded_reviews")
    return vocabulary.token_idf(vocabulary.parse_documents(encoded))


def encoded_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full TF-IDF matrix of the encoded reviews."""
    encoded = read_table(spark, data_dir, "encoded_reviews")
    documents = vocabulary.parse_documents(encoded, ["review_id"])
    return KeywordScorer(
        checkpoint(vocabulary.token_idf(documents)), "token_id"
    ).matrix(documents)


def _restore_run(spark: SparkSession, data_dir: str, *stages: str) -> WordCloudRun:
    """Create a run in a new directory and restore the outputs of ``stages`` from saved tables."""
    run = WordCloudRun(spark, new_scratch_path(spark, "word-cloud"))
    for stage in stages:
        run.write(stage, read_table(spark, data_dir, _SAVED_STAGES[stage]))
    return run
