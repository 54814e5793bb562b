"""Plans that run each streaming job by replaying a stored table in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs.line_archive import restored_files
from starsift.operators.keywords import KeywordScorer
from starsift.operators.quality import summarize_load
from starsift.operators.vocabulary import build_vocabulary
from starsift.plans.inputs import (
    read_stored_deliveries,
    read_stored_lexicon,
    read_stored_reviews,
)
from starsift.schemas import REQUIRED_COLUMNS
from starsift.sources.review_files import read_lines, stream_reviews
from starsift.sources.scratch import new_scratch_path
from starsift.streaming.activity import (
    CustomerSessions,
    LowRatingAlerts,
    TrendingProducts,
)
from starsift.streaming.files import ReviewFileLoader
from starsift.streaming.ratings import DailyRatings, LatestReviews, TopProducts
from starsift.streaming.replay import files_per_batch, replay
from starsift.streaming.text import GrowingVocabulary, KeywordVotes


def stream_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each review file exactly once as a stream, and summarize the loaded table."""
    job = ReviewFileLoader(spark, new_scratch_path(spark, "file-loader"))
    with restored_files(spark, data_dir) as input_dir:
        n_files = len(read_lines(spark, input_dir).inputFiles())
        return summarize_load(
            job.catch_up(stream_reviews(spark, input_dir, files_per_batch(n_files)))
        )


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the top product per category from a stream of reviews."""
    job = TopProducts(spark, new_scratch_path(spark, "top-products"))
    return replay(job, read_stored_reviews(spark, data_dir).select(*REQUIRED_COLUMNS))


def stream_latest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each delivered review, along with its first rating."""
    job = LatestReviews(spark, new_scratch_path(spark, "latest-reviews"))
    return replay(job, _read_deliveries_without_text(spark, data_dir))


def stream_daily_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by category and review date, counting late deliveries separately."""
    job = DailyRatings(spark, new_scratch_path(spark, "daily-ratings"))
    return replay(job, read_stored_deliveries(spark, data_dir))


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most reviewed products per category over a sliding seven-day window."""
    job = TrendingProducts(spark, new_scratch_path(spark, "trending"))
    return replay(job, _read_deliveries_without_text(spark, data_dir))


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each customer's deliveries into sessions."""
    job = CustomerSessions(spark, new_scratch_path(spark, "sessions"))
    return replay(job, _read_deliveries_without_text(spark, data_dir))


def stream_low_rating_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for products with three or more consecutive low ratings."""
    job = LowRatingAlerts(spark, new_scratch_path(spark, "alerts"))
    return replay(job, _read_deliveries_without_text(spark, data_dir))


def stream_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build a vocabulary with stable token IDs from a stream of reviews."""
    job = GrowingVocabulary(
        spark,
        new_scratch_path(spark, "vocabulary"),
        read_stored_lexicon(spark, data_dir),
    )
    return replay(job, read_stored_reviews(spark, data_dir).select("review_body"))


def stream_keyword_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update per-category word cloud weights using the stored reviews' vocabulary."""
    lexicon = read_stored_lexicon(spark, data_dir)
    scorer = KeywordScorer(
        build_vocabulary(lexicon.terms(read_stored_reviews(spark, data_dir)))
    )
    job = KeywordVotes(spark, new_scratch_path(spark, "keyword-votes"), lexicon, scorer)
    return replay(job, read_stored_deliveries(spark, data_dir))


def _read_deliveries_without_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stored_deliveries(spark, data_dir).drop(
        "review_headline", "review_body"
    )
