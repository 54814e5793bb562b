"""Partition sizing for cases that adaptive query execution (AQE) does not handle."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_ROWS_PER_PARTITION = 500_000


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


def ensure_parallelism(df: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """Repartition a scan across all cores before expensive work, co-locating each ``by`` group.

    Only batch scans that would leave at least half the cores idle are repartitioned, so large
    inputs avoid the shuffle.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or 2 * df.rdd.getNumPartitions() > n_cores:
        return df
    return df.repartition(n_cores, *by)


def repartition_for_row_count(
    df: DataFrame, n_rows: int, by: Sequence[str]
) -> DataFrame:
    """Repartition ``df`` on the ``by`` columns, with enough partitions to process ``n_rows``.

    Spark never splits the partitions of an aggregate or a window. With the session's fixed shuffle
    partition count, per-task memory would grow with the input.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(n_cores, n_rows // _ROWS_PER_PARTITION), *by)


@contextmanager
def shuffles_sized_for(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Temporarily lower the session's shuffle partition count to suit ``n_rows``.

    Spark coalesces small partitions automatically, except for cached tables and streaming state.
    In those cases, empty partitions add overhead to every iteration or micro-batch.
    """
    original_partitions = shuffle_partitions(spark)
    target_partitions = max(
        spark.sparkContext.defaultParallelism, n_rows // _ROWS_PER_PARTITION
    )
    spark.conf.set(_SHUFFLE_PARTITIONS, min(original_partitions, target_partitions))
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS, original_partitions)
