"""CSV readers and writers for single-file reports and multi-part stage outputs."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.sources.filesystem import SUCCESS_MARKER_OPTIONS

# RFC 4180 quoting. Leading and trailing whitespace is preserved because it distinguishes products.
_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Headerless files need one line per row to stay splittable, so line breaks in values are
# percent-encoded.
_ESCAPES = (("%", "%25"), ("\n", "%0A"), ("\r", "%0D"))


def write_report(df: DataFrame, path: str) -> None:
    """Write a small DataFrame as one sorted CSV file with a header. Fails if ``path`` exists.

    Uses ``repartition(1)`` because ``coalesce(1)`` would also run upstream work in a single task.
    """
    sorted_df = df.repartition(1).sortWithinPartitions(*df.columns)
    sorted_df.write.options(header=True, **_CSV_OPTIONS).csv(path)


def write_parts(
    df: DataFrame,
    path: str,
    partition_columns: Sequence[str] = (),
    *,
    header: bool = False,
    append: bool = False,
) -> None:
    """Write multi-part CSV, partitioned by ``partition_columns``.

    Fails if ``path`` exists, unless ``append`` is set. Existing data is never overwritten.
    """
    if not header:
        df = _replace_in_string_columns(df, _ESCAPES, skip=partition_columns)
    writer = df.write.mode("append" if append else "errorifexists").partitionBy(
        *partition_columns
    )
    writer.options(header=header, **_CSV_OPTIONS, **SUCCESS_MARKER_OPTIONS).csv(path)


def read_parts(
    spark: SparkSession, path: str, schema: StructType, *, header: bool = False
) -> DataFrame:
    """Read the output of ``write_parts`` or ``write_report``, preserving values exactly."""
    # By default, quoted empty strings are also read as null. A Unicode noncharacter as ``nullValue``
    # prevents that.
    options = {
        "header": header,
        "multiLine": header,
        "nullValue": "\uffff",
        **_CSV_OPTIONS,
    }
    df = spark.read.schema(schema).options(**options).csv(path)
    return (
        df
        if header
        else _replace_in_string_columns(df, [pair[::-1] for pair in reversed(_ESCAPES)])
    )


def _replace_in_string_columns(
    df: DataFrame, replacements: Iterable[tuple[str, str]], skip: Sequence[str] = ()
) -> DataFrame:
    exprs = {
        name: F.col(name) for name, dtype in df.drop(*skip).dtypes if dtype == "string"
    }
    for old, new in replacements:
        exprs = {
            name: F.replace(expr, F.lit(old), F.lit(new))
            for name, expr in exprs.items()
        }
    return df.withColumns(exprs)
