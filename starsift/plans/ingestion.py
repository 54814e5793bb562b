"""Queries that load, audit and update the review tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.ratings import all_not_null
from starsift.jobs.ingest import load_review_files, quarantine_lines
from starsift.jobs.line_archive import restored_files
from starsift.jobs.repair import repair_reviews
from starsift.jobs.review_store import ReviewStore
from starsift.jobs.score_store import ScoreStore
from starsift.operators import quality
from starsift.operators.documents import extract_documents
from starsift.plans.inputs import read_stored_deliveries, read_stored_reviews
from starsift.schemas import REQUIRED_COLUMNS, REVIEW_COLUMNS
from starsift.sources.scratch import new_scratch_path
from starsift.sources.tables import read_table


def review_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the review files into a stored table with a typed schema."""
    with restored_files(spark, data_dir) as files:
        return load_review_files(spark, files, new_scratch_path(spark, "reviews"))


def review_lines_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the review id, rating and body from each raw line, as parsed by the text jobs."""
    return extract_documents(read_table(spark, data_dir, "review_lines"))


def review_lines_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw lines and return the quarantined ones with their rejection reasons."""
    lines = read_table(spark, data_dir, "review_lines")
    return quarantine_lines(lines, new_scratch_path(spark, "checked-lines"))


def review_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each review file's labels and the number of reviews each job type parses from it."""
    return quality.build_file_catalog(read_table(spark, data_dir, "review_lines"))


def review_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values that exclude reviews from the rankings, per file."""
    return quality.profile_completeness(read_stored_reviews(spark, data_dir))


def repeated_review_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate review ids and report whether their records conflict."""
    return quality.repeated_review_ids(read_stored_reviews(spark, data_dir))


def reviews_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all deliveries into a copy of the stored reviews and return the result."""
    store = ReviewStore(spark, new_scratch_path(spark, "review-store"))
    store.create(read_stored_reviews(spark, data_dir))
    for batch in _split_at_median_id(read_stored_deliveries(spark, data_dir)):
        store.merge(batch)
    return store.read().select(*REVIEW_COLUMNS, "delivery_id")


def product_scores_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh stored product scores using only the deliveries."""
    store = ScoreStore(spark, new_scratch_path(spark, "score-store"))
    store.create(read_stored_reviews(spark, data_dir))
    for batch in _split_at_median_id(read_stored_deliveries(spark, data_dir)):
        store.merge(batch)
    return store.scores()


def _split_at_median_id(deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the deliveries into two batches at the approximate median delivery id."""
    median = deliveries.agg(F.percentile_approx("delivery_id", 0.5, 100)).first()[0]
    in_first_batch = F.col("delivery_id") <= F.lit(median)
    return deliveries.filter(in_first_batch), deliveries.filter(~in_first_batch)


def reviews_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews with missing parents, titles and categories backfilled where known."""
    repaired = repair_reviews(
        read_stored_reviews(spark, data_dir), new_scratch_path(spark, "repaired")
    )
    product_cols = ["product_id", "product_parent", "product_title", "product_category"]
    is_complete = all_not_null(REQUIRED_COLUMNS).alias("complete")
    return repaired.select(
        "source_file", "review_id", *product_cols, "n_filled", is_complete
    )
