"""Ingest raw review files into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators.distributions import estimate_reach, reach_sketches
from starsift.operators.quality import validate_lines
from starsift.operators.skew import fits_broadcast, salted_join
from starsift.schemas import LOADED_REVIEW_SCHEMA
from starsift.sources.review_files import read_reviews
from starsift.sources.scratch import checkpoint
from starsift.sources.versioned import NO_VERSION, AppendTable

CLEAN, QUARANTINE = "clean", "quarantine"

_SKETCH_SCHEMA = """
    file_name string, product_category string, review_year int, n_reviews bigint,
    customers binary, products binary
"""


def load_review_files(
    spark: SparkSession, input_path: str, table_path: str
) -> DataFrame:
    """Append typed rows from files that have not been loaded yet, and return the table.

    Each load is one atomic commit, so a file is never partially loaded, and reruns are
    idempotent. Files are identified by name.
    """
    table = AppendTable(spark, table_path, LOADED_REVIEW_SCHEMA)
    table.commit(_filter_new_files(read_reviews(spark, input_path), table))
    return table.read()


def sketch_review_files(
    spark: SparkSession, input_path: str, table_path: str
) -> DataFrame:
    """Append sketches for new files, and estimate reach across all files in the table.

    The estimate reads only the sketches, so earlier files need not be retained. As with a load,
    files are identified by name and reruns are idempotent.
    """
    table = AppendTable(spark, table_path, _SKETCH_SCHEMA)
    reviews = _filter_new_files(read_reviews(spark, input_path), table)
    table.commit(reach_sketches(reviews, by=["file_name"]))
    return estimate_reach(table.read())


def _filter_new_files(reviews: DataFrame, table: AppendTable) -> DataFrame:
    if table.latest_version() == NO_VERSION:
        return reviews
    loaded_df = checkpoint(table.read().select("file_name").distinct())
    if not fits_broadcast(loaded_df):
        return salted_join(reviews, loaded_df, ["file_name"], "left_anti")
    # Unlike a join, an IN filter lets Spark prune these files without opening them.
    return reviews.filter(
        ~F.col("file_name").isin([row.file_name for row in loaded_df.collect()])
    )


def quarantine_lines(lines: DataFrame, output_path: str) -> DataFrame:
    """Sort archived lines into ``status=clean`` and ``status=quarantine``; return the latter.

    Both folders come from one write, so each line lands in exactly one. Fails if ``output_path``
    exists.
    """
    status = F.when(F.col("reason").isNull(), CLEAN).otherwise(QUARANTINE)
    validated_df = validate_lines(lines).withColumn("status", status)
    validated_df.write.partitionBy("status").parquet(output_path)
    output_df = lines.sparkSession.read.schema(validated_df.schema).parquet(output_path)
    return output_df.filter(F.col("status") == QUARANTINE).drop("status")
