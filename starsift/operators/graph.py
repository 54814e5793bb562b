"""Building blocks for iterative algorithms on graphs with highly skewed node degrees."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.partitioning import shuffle_partitions
from starsift.operators.skew import (
    KeySalter,
    broadcast_join,
    fits_broadcast,
    salted_join,
)
from starsift.sources.scratch import IterationCheckpointer


class PartitionedEdges:
    """Edges pre-partitioned for repeated joins with updated node values.

    Edges are partitioned by ``node_column`` once, with hot keys salted, so each iteration shuffles
    only the values. They are cached, not checkpointed: a lost partition is recomputed from
    ``edges``. Use as a context manager and materialize the result before exiting.
    """

    def __init__(self, edges: DataFrame, node_column: str):
        self._salting = KeySalter(edges, [node_column])
        keys = self._salting.keys
        n_partitions = shuffle_partitions(edges.sparkSession)
        partitioned = self._salting.split(edges).repartition(n_partitions, *keys)
        self._edges = partitioned.sortWithinPartitions(*keys)

    def __enter__(self) -> "PartitionedEdges":
        self._edges.persist()
        return self

    def __exit__(self, *_) -> None:
        self._edges.unpersist()

    def join(self, values: DataFrame) -> DataFrame:
        return self._salting.join(self._edges, values.hint("merge"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label nodes with the smallest node of their component, as ``(node, component)``.

    ``edges`` has two columns of node ids. The smallest node itself gets no row. Alternating the
    large-star and small-star steps (Kiveris et al., 2014) shortens every path by half or more per
    step, and no step collects a node's neighbours in a single task.
    """
    endpoints = edges.columns
    edges = edges.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )
    checkpointer = IterationCheckpointer()
    edges = checkpointer.stage(edges.filter(F.col("high") != F.col("low")).distinct())
    # Neither step adds edges or nodes, so one broadcast size check covers all iterations.
    join = broadcast_join if fits_broadcast(edges) else salted_join
    while not _is_star_forest(edges):
        edges = checkpointer.stage(_small_star(_large_star(edges, join), join))
    return edges.toDF("node", "component")


def _large_star(edges: DataFrame, join: Callable[..., DataFrame]) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    smallest = _smallest_neighbours(edges).withColumnRenamed("high", "low")
    joined = join(edges, smallest, ["low"], "left")
    return joined.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame, join: Callable[..., DataFrame]) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    low, smallest = F.col("low"), F.col("smallest")
    high = F.when(low == smallest, F.col("high")).otherwise(low)
    joined = join(edges, _smallest_neighbours(edges), ["high"])
    return joined.select(high.alias("high"), smallest.alias("low")).distinct()


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        edges.unpivot([], ["high", "low"], "end", "node")
        .groupBy("node")
        .agg(
            F.count("*").alias("degree"),
            F.bool_or(F.col("end") == "high").alias("is_leaf"),
        )
    )
    return degrees.filter(F.col("is_leaf") & (F.col("degree") > 1)).isEmpty()
