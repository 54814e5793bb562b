"""Review files archived as a table of ``(file_name, line_no, line)``."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.lines import is_blank
from starsift.operators.partitioning import ensure_parallelism
from starsift.operators.skew import join_lookup
from starsift.sources.review_files import BODY, HEADER, PARTITION_COLUMNS
from starsift.sources.scratch import temporary_folder
from starsift.sources.tables import read_table

# Consecutive lines of a file kept together when a small archive is repartitioned for parallelism.
_BLOCK_LINES = 4000


def restore_files(lines: DataFrame, output_path: str) -> None:
    """Restore archived lines as partitioned review files that the file-based jobs can read.

    Only the header's position in a file matters. Writing it to a separate partition lets each task
    write its own lines, which avoids shuffling a large archive or writing a huge file in one task.
    """
    headers = (
        lines.filter(~is_blank(F.col("line")))
        .groupBy("file_name")
        .agg(F.min("line_no").alias("header_no"))
    )
    section = F.when(F.col("line_no") == F.col("header_no"), HEADER).otherwise(BODY)
    block_id = F.floor(F.col("line_no") / _BLOCK_LINES)
    (
        join_lookup(
            ensure_parallelism(lines, ["file_name", block_id]),
            headers,
            ["file_name"],
            "left",
        )
        .select("file_name", section.alias("section"), "line")
        .write.partitionBy(*PARTITION_COLUMNS)
        .text(output_path)
    )


@contextmanager
def restored_files(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Yield a temporary directory containing the files restored from the ``review_lines`` table."""
    with temporary_folder(spark, "review-files") as temp_dir:
        restore_files(read_table(spark, data_dir, "review_lines"), temp_dir)
        yield temp_dir
