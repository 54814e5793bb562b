"""Top-k, row numbering and ranking without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.operators.skew import broadcast_join, join_lookup
from starsift.sources.scratch import checkpoint

Order = Sequence[Column | str]


def top_k(df: DataFrame, order_by: Order, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``k`` rows of each group with a 1-based ``position`` column.

    Each task keeps only ``k`` rows per group before the shuffle, so large groups don't cause skew.
    With ``by``, this holds for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``
    (default 1000).
    """
    if not by:
        df = df.orderBy(*order_by).limit(k)
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def first_per_group(df: DataFrame, order_by: Order, by: Sequence[str]) -> DataFrame:
    return top_k(df, order_by, 1, by).drop("position")


def first_with_ties(df: DataFrame, order_by: Order, by: Sequence[str]) -> DataFrame:
    """Return the top-ranked rows of each group, including ties."""
    rank = F.rank().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def with_index(
    df: DataFrame,
    order_by: Order,
    name: str,
    by: Sequence[str] = (),
    start: int | Column = 0,
) -> DataFrame:
    """Add a consecutive row index within each group, beginning at ``start``.

    Rows are range-partitioned, numbered within each partition, then offset by the row counts of
    the preceding partitions. The window therefore only sees one summary row per group and
    partition. ``order_by`` must be unique within a group, and the ``by`` columns must be non-null.
    """
    partitioned = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    id_columns = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    # Range boundaries are randomly sampled, so checkpoint to give both branches the same ids.
    with_ids = checkpoint(partitioned.withColumns(id_columns))

    range_key = [*by, "_range"]
    n_preceding = F.sum("_size").over(
        Window.partitionBy(*by).orderBy("_range")
    ) - F.col("_size")
    offsets = (
        with_ids.groupBy(*range_key)
        .agg(F.count("*").alias("_size"), F.min("_place").alias("_first"))
        .select(*range_key, (n_preceding - F.col("_first") + start).alias("_shift"))
    )
    index = F.col("_place") + F.col("_shift")
    # Without groups there is only one offset per partition, so broadcast without a size check.
    join = join_lookup if by else broadcast_join
    return join(with_ids, offsets, range_key).select(*df.columns, index.alias(name))


def with_rank(
    df: DataFrame, score_column: str, key: str, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's rank within its group by descending ``score_column``, like SQL ``RANK``.

    ``key`` must be unique within a group. It mitigates skew by letting rows with the same score
    span several range partitions.
    """
    indexed = with_index(df, [F.desc(score_column), key], "_index", by, start=1)
    ranks = indexed.groupBy(*by, score_column).agg(F.min("_index").alias(name))
    return join_lookup(indexed, ranks, [*by, score_column]).select(*df.columns, name)
