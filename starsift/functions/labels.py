"""Labels parsed from file names such as ``shop_reviews_us_Garden_Tools_v1_02.tsv``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label for data that spans all categories.
ALL = "ALL"

# Captures the category in a file name.
_CATEGORY_IN_NAME = r"(?s)_us_(.*)_v1_"


def category_label(file_name: Column) -> Column:
    """Extract the full category (``Garden_Tools``) from a file name, or null if it has none."""
    return F.nullif(F.regexp_extract(file_name, _CATEGORY_IN_NAME, 1), F.lit(""))


def corpus_label(file_name: Column) -> Column:
    """Extract the short label (``Garden``) that identifies word-cloud outputs.

    This is the fourth underscore-delimited field, or ``ALL`` for a name without underscores.
    """
    return F.when(file_name.contains("_"), F.get(F.split(file_name, "_"), 3)).otherwise(
        ALL
    )
