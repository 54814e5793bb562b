"""Helpers for adding intermediate columns to DataFrames with arbitrary column names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.names import make_unique_column_name


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a column, replacing any column of the same name."""
    temp_name = make_unique_column_name(df, "record")
    df = df.withColumn(temp_name, struct_col)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: F.col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def document_key() -> Column:
    """Build a composite key from ``doc_id`` and a ``text`` hash, allowing null or duplicate ids.

    Keys are never null and sort by id, with null ids last.
    """
    is_null_id = F.col("doc_id").isNull().alias("no_id")
    return F.struct(is_null_id, "doc_id", F.xxhash64("text").alias("text_hash"))
