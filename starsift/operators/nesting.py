"""Explode array columns into rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unnest(
    df: DataFrame,
    keep_columns: Sequence[str],
    array_column: Column,
    name: str | None = None,
) -> DataFrame:
    """Explode an array into column ``name``, or into its struct fields if no name is given.

    Null elements are dropped, as are inlined structs whose first field is null.

    Use this instead of ``explode`` for arrays computed by a UDF. Catalyst infers a non-empty filter
    for a plain ``explode``, and pushing that predicate down evaluates the UDF a second time.
    """
    generator = (
        F.explode_outer("_items").alias(name) if name else F.inline_outer("_items")
    )
    exploded = df.select(*keep_columns, array_column.alias("_items")).select(
        *keep_columns, generator
    )
    return exploded.filter(F.col(exploded.columns[len(keep_columns)]).isNotNull())
