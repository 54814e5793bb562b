"""Read TSV review files as typed rows or raw lines.

A path can be a single file, a directory of files, or a partitioned directory. The partitioned layout
stores each file's header under ``file_name=<name>/section=header/`` and its remaining lines as part
files under ``file_name=<name>/section=body/``, so that tasks can write them in parallel.

Every reader adds a ``file_name`` column identifying each row's source file.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from starsift.schemas import REVIEW_COLUMNS, REVIEW_SCHEMA
from starsift.sources import filesystem

# Malformed values become null and the row is kept. Backslashes are literal. ``maxColumns`` is set
# high because the parser fails on lines that exceed it, even though it ignores extra fields.
TSV_OPTIONS = {
    "sep": "\t",
    "escape": '"',
    "mode": "PERMISSIVE",
    "dateFormat": "yyyy-MM-dd",
    "maxColumns": "1000000",
}

PARTITION_COLUMNS = ("file_name", "section")
HEADER, BODY = "header", "body"

_LINE_SCHEMA = StructType([StructField("line", StringType())])

Reader = DataFrameReader | DataStreamReader


def read_reviews(
    spark: SparkSession, path: str, name_contains: str | None = None
) -> DataFrame:
    """Read typed reviews. If ``name_contains`` is set, non-matching files are never opened."""
    reviews = _load_reviews(spark, spark.read, path)
    return (
        reviews.filter(F.col("file_name").contains(name_contains))
        if name_contains
        else reviews
    )


def stream_reviews(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream typed reviews from files as they arrive in ``input_dir``."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _load_reviews(spark, reader, input_dir)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines, including headers, into a ``line`` column without parsing quotes."""
    load = _load_partitioned if _is_partitioned(spark, path) else _load_unpartitioned
    return load(spark.read.format("text"), path, _LINE_SCHEMA).select(
        "file_name", "line"
    )


def parse_review(line: Column) -> Column:
    """Parse a line into a review struct with the same schema and options as ``read_reviews``."""
    return F.from_csv(line, REVIEW_SCHEMA.simpleString(), TSV_OPTIONS)


def _load_reviews(spark: SparkSession, reader: Reader, path: str) -> DataFrame:
    reader = reader.format("csv").options(**TSV_OPTIONS)
    if _is_partitioned(spark, path):
        reviews = _load_partitioned(reader, path, REVIEW_SCHEMA).filter(
            F.col("section") == BODY
        )
    else:
        reviews = _load_unpartitioned(
            reader.option("header", True), path, REVIEW_SCHEMA
        )
    return reviews.select("file_name", *REVIEW_COLUMNS)


def _is_partitioned(spark: SparkSession, path: str) -> bool:
    return bool(filesystem.glob(spark, f"{path}/file_name=*"))


def _load_partitioned(reader: Reader, path: str, schema: StructType) -> DataFrame:
    partition_fields = [StructField(name, StringType()) for name in PARTITION_COLUMNS]
    return reader.schema(StructType([*schema, *partition_fields])).load(path)


def _load_unpartitioned(reader: Reader, path: str, schema: StructType) -> DataFrame:
    # Spark URI-encodes the name but leaves "+" literal. Escape it so it isn't decoded as a space.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return reader.schema(schema).load(path).withColumn("file_name", file_name)
