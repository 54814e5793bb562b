"""Data quality checks for dropped, malformed and duplicate reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.labels import category_label, corpus_label
from starsift.functions.lines import is_blank, is_document, get_line_error
from starsift.functions.ratings import all_not_null
from starsift.operators.rankings import SELECTED_FILE_PATTERN
from starsift.operators.scores import drop_incomplete
from starsift.operators.skew import broadcast_join, fits_broadcast, salted_join
from starsift.schemas import RATED_COLUMNS, REQUIRED_COLUMNS, REVIEW_COLUMNS
from starsift.sources.review_files import parse_review
from starsift.sources.scratch import checkpoint


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return each archived line after the header with its failure ``reason`` (null if valid)."""
    return lines.filter(F.col("line_no") != 1).select(
        "file_name", "line_no", get_line_error(F.col("line")).alias("reason"), "line"
    )


def build_file_catalog(
    lines: DataFrame, name_contains: str = SELECTED_FILE_PATTERN
) -> DataFrame:
    """Return each archived file's labels and the number of reviews usable by each job type."""
    line = F.col("line")
    parsed = lines.select(
        "file_name",
        is_document(line).alias("is_document"),
        F.when(~is_blank(line), F.col("line_no")).alias("text_line_no"),
        parse_review(line).alias("review"),
    )
    rules = {
        "n_parsed": F.col("text_line_no").isNotNull(),
        "n_rated": all_not_null([f"review.{name}" for name in RATED_COLUMNS]),
        "n_complete": all_not_null([f"review.{name}" for name in REQUIRED_COLUMNS]),
    }
    # The first non-blank line is treated as the header regardless of its content. Subtracting it
    # from the counts avoids sorting each file's lines.
    count_exprs = [
        (
            F.count_if(rule) - F.zeroifnull(F.min_by(rule.cast("int"), "text_line_no"))
        ).alias(name)
        for name, rule in rules.items()
    ]
    file_name = F.col("file_name")
    return (
        parsed.groupBy(file_name)
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if("is_document").alias("n_documents"),
            *count_exprs,
        )
        .select(
            file_name,
            file_name.contains(name_contains).alias("selected"),
            category_label(file_name).alias("category_label"),
            corpus_label(file_name).alias("corpus_label"),
            "n_lines",
            "n_documents",
            *rules,
        )
    )


def summarize_load(reviews: DataFrame) -> DataFrame:
    """Return each loaded file's row count and summary statistics for its complete rows."""
    is_complete = all_not_null(REQUIRED_COLUMNS)
    return reviews.groupBy("file_name").agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_complete).alias("n_complete"),
        F.avg(F.when(is_complete, F.col("star_rating"))).alias("avg_rating"),
        F.max(F.when(is_complete, F.col("review_date"))).alias("last_date"),
    )


def profile_completeness(
    reviews: DataFrame, file_column: str = "source_file"
) -> DataFrame:
    """Count nulls per file and required column.

    ``n_only_null`` counts the rows where that column is the only missing required value.
    """
    n_missing = sum(F.isnull(name).cast("int") for name in REQUIRED_COLUMNS)
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(F.isnull(name)).alias("n_null"),
            F.count_if(F.isnull(name) & (F.col("n_missing") == 1)).alias("n_only_null"),
        )
        for name in REQUIRED_COLUMNS
    ]
    return (
        reviews.withColumn("n_missing", n_missing)
        .groupBy(file_column)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("n_missing") > 0).alias("n_dropped"),
            F.array(*column_stats).alias("per_column"),
        )
        .select("*", F.inline("per_column"))
        .select(
            file_column, "column_name", "n_rows", "n_dropped", "n_null", "n_only_null"
        )
    )


def repeated_review_ids(
    reviews: DataFrame, file_column: str = "source_file"
) -> DataFrame:
    """Find duplicate review ids and summarize how their rows differ.

    Ids are counted first. Only rows with a duplicate id are then compared, using SHA-256 digests
    so that review text is never shuffled.
    """
    id_counts = drop_incomplete(reviews, ["review_id"]).groupBy("review_id").count()
    duplicate_ids = checkpoint(id_counts.filter(F.col("count") > 1).select("review_id"))
    digest = F.unhex(F.sha2(F.to_json(F.struct(*REVIEW_COLUMNS)), 256))
    version_key = ["review_id", file_column, "star_rating", digest.alias("digest")]
    if fits_broadcast(duplicate_ids):
        version_counts = (
            broadcast_join(reviews, duplicate_ids, ["review_id"])
            .groupBy(version_key)
            .count()
        )
    else:
        version_counts = salted_join(
            checkpoint(reviews.groupBy(version_key).count()),
            duplicate_ids,
            ["review_id"],
        )
    return version_counts.groupBy("review_id").agg(
        F.sum("count").alias("n_rows"),
        F.count_distinct("digest").alias("n_versions"),
        F.count_distinct(file_column).alias("n_files"),
        F.min("star_rating").alias("min_rating"),
        F.max("star_rating").alias("max_rating"),
    )
