"""Parse raw lines into documents for the text jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.lines import field, is_document, try_parse_int, split_fields

# Sentinel rating that selects every review, including those with a missing rating.
ALL_RATINGS = -1


def extract_documents(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with ``review_id``, ``star_rating`` and ``review_body``, parsed by position.

    Header rows are dropped wherever they appear. The body is indexed from the end of the line, so
    an extra tab in an earlier field does not shift it.
    """
    fields = F.col("_fields")
    return (
        lines.filter(is_document(F.col("line")))
        .withColumn("_fields", split_fields(F.col("line")))
        .select(
            *lines.drop("line").columns,
            field(fields, "review_id").alias("review_id"),
            try_parse_int(field(fields, "star_rating")).alias("star_rating"),
            F.try_element_at(fields, F.lit(-2)).alias("review_body"),
        )
    )


def filter_by_rating(documents: DataFrame, rating: int) -> DataFrame:
    """Return the documents with the given star rating, or all documents for ``ALL_RATINGS``."""
    return (
        documents
        if rating == ALL_RATINGS
        else documents.filter(F.col("star_rating") == rating)
    )
