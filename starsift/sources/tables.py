"""Read the Parquet tables in a data directory with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from starsift import schemas

TABLE_SCHEMAS = {
    "reviews": schemas.STORED_REVIEW_SCHEMA,
    "review_lines": schemas.ARCHIVED_LINE_SCHEMA,
    "review_deliveries": schemas.DELIVERY_SCHEMA,
    "encoded_reviews": schemas.ENCODED_SCHEMA,
    "saved_vocabulary": schemas.VOCABULARY_SCHEMA,
    "noun_lemmas": schemas.LEMMA_SCHEMA,
    "stop_words": schemas.STOP_WORD_SCHEMA,
    "noun_dictionary": schemas.NOUN_SCHEMA,
    "abbreviations": schemas.ABBREVIATION_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
