"""Input readers shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.terms import Lexicon
from starsift.sources.tables import read_table


def read_stored_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def read_stored_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_deliveries")


def read_stored_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    return Lexicon(
        read_table(spark, data_dir, "stop_words"),
        read_table(spark, data_dir, "noun_lemmas"),
    )


def read_stored_documents(
    spark: SparkSession, data_dir: str, *keep_cols: str
) -> DataFrame:
    """Read the stored reviews and extract their ``terms``, retaining ``keep_cols``."""
    return read_stored_lexicon(spark, data_dir).terms(
        read_stored_reviews(spark, data_dir), keep_cols
    )
