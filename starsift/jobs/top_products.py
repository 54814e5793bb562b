"""Rank products from a directory of review files and write the top products to one CSV file."""

from pyspark.sql import DataFrame, SparkSession

from starsift.functions.ratings import MIN_AVERAGE, PRIOR_WEIGHT
from starsift.operators import rankings
from starsift.sources import filesystem
from starsift.sources.csv_files import write_report
from starsift.sources.review_files import read_reviews
from starsift.sources.scratch import checkpoint


def rank_categories(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    prior_weight: float = PRIOR_WEIGHT,
    min_average: float | None = None,
) -> DataFrame:
    """Write and return each category's top product. Fails if ``output_path`` exists."""
    filesystem.require_absent(spark, output_path)
    reviews = read_reviews(spark, input_path)
    top_products = checkpoint(rankings.top_products(reviews, prior_weight, min_average))
    write_report(top_products, output_path)
    return top_products


def rank_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    prior_weight: float = PRIOR_WEIGHT,
    min_average: float | None = MIN_AVERAGE,
    name_contains: str = rankings.SELECTED_FILE_PATTERN,
) -> DataFrame:
    """Write and return the top products for each matching file. Fails if ``output_path`` exists.

    The output file has the same six columns as that of ``rank_categories``; the returned DataFrame
    also includes ``file_name``.
    """
    filesystem.require_absent(spark, output_path)
    reviews = read_reviews(spark, input_path, name_contains)
    top_products = checkpoint(
        rankings.top_products_per_file(reviews, prior_weight, min_average)
    )
    write_report(top_products.drop("file_name"), output_path)
    return top_products
