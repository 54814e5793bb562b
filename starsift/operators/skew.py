"""Joins that stay balanced when one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType, StructField

from starsift.functions.names import quote_identifier, make_unique_column_name
from starsift.operators.partitioning import shuffle_partitions
from starsift.settings import BROADCAST_BYTES
from starsift.sources.scratch import checkpoint

_MAX_HOT_KEYS = 1000
_BYTES_PER_VALUE = 16


def fits_broadcast(table: DataFrame) -> bool:
    """Measure ``table`` against the broadcast limit. Runs a job, so pass a stored result."""
    row_bytes = sum(map(_estimate_value_bytes, table.schema), F.lit(0).cast("bigint"))
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES.get(
        table.sparkSession
    )


def _estimate_value_bytes(column: StructField) -> Column | int:
    if isinstance(column.dataType, AtomicType) and not isinstance(
        column.dataType, StringType
    ):
        return _BYTES_PER_VALUE
    return (
        F.zeroifnull(F.octet_length(F.col(column.name).cast("string")))
        + _BYTES_PER_VALUE
    )


class KeySalter:
    """Splits the hot keys of a table over all shuffle partitions.

    A key is hot if it alone fills a quarter of an even partition and holds over a thousandth of
    the rows, so there are fewer than a thousand. Salts are hashed from the row, which makes a
    retried task send every row to the same place; equal rows should be aggregated first.
    """

    def __init__(self, rows: DataFrame, on: Sequence[str]):
        self._n_salts = shuffle_partitions(rows.sparkSession)
        key_hash = F.xxhash64(*on)
        counts = rows.groupBy(key_hash.alias("key_hash")).count()
        fair_share = counts.agg(F.sum("count")).scalar() / min(
            4 * self._n_salts, _MAX_HOT_KEYS
        )
        hot = [
            row.key_hash for row in counts.filter(F.col("count") > fair_share).collect()
        ]
        self._is_hot = key_hash.isin(hot) if hot else None
        self._salt = make_unique_column_name(rows, "_salt")
        self.keys = [*on, self._salt] if hot else list(on)

    def split(self, rows: DataFrame) -> DataFrame:
        """Give each row of a hot key one of the salts."""
        if self._is_hot is None:
            return rows
        hashable = [
            quote_identifier(name) for name, kind in rows.dtypes if "map<" not in kind
        ]
        salt = F.pmod(F.hash(*hashable), F.lit(self._n_salts))
        return rows.withColumn(self._salt, F.when(self._is_hot, salt).otherwise(0))

    def join(
        self, split_rows: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join the result of ``split`` with ``lookup``, whose hot keys are copied to every salt."""
        if self._is_hot is not None:
            last_salt = F.when(self._is_hot, self._n_salts - 1).otherwise(0)
            lookup = lookup.withColumn(
                self._salt, F.explode(F.sequence(F.lit(0), last_salt))
            )
        return split_rows.join(lookup, self.keys, how).drop(self._salt)


def salted_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Shuffle join that splits the hot keys of ``rows``, found by one more pass over the keys."""
    salting = KeySalter(rows, on)
    return salting.join(salting.split(rows), lookup, how)


def broadcast_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join without shuffling ``rows``. The caller must know that ``lookup`` is small."""
    return rows.join(F.broadcast(lookup), list(on), how)


class SkewAwareLookup:
    """A table of few rows per key, to be joined onto rows that may have hot keys.

    It is computed and measured on construction. A join broadcasts it if it is small enough, and
    uses salting if not.
    """

    def __init__(self, table: DataFrame, on: Sequence[str]):
        self._table = checkpoint(table)
        self._on = on
        self._join = broadcast_join if fits_broadcast(self._table) else salted_join

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """``how`` is an inner, left, left semi or left anti join, with ``rows`` on the left."""
        return self._join(rows, self._table, self._on, how)


def join_lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with a ``Lookup`` that is needed only once."""
    return SkewAwareLookup(table, on).join(rows, how)


def join_group_summary(
    rows: DataFrame, summary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Give every row the figures of its group, from a ``summary`` of one row per group.

    Without ``by`` the summary is a single row, which stays in the plan as a scalar subquery.
    """
    if by:
        return join_lookup(rows, summary, by)
    return rows.withColumns(
        {name: summary.select(name).scalar() for name in summary.columns}
    )


def tile_join_inputs(
    left: DataFrame, right: DataFrame, on: Sequence[str], size: int
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Cut a many-to-many match into tiles of about ``size`` by ``size`` rows.

    Returns both sides and the columns that name a tile. Two rows with the same key meet in exactly
    one tile. A key with no more than ``size`` rows on either side stays one tile.
    """
    sides = (
        left.select(*on, F.lit(True).alias("is_left"))
        .union(right.select(*on, F.lit(False)))
        .groupBy(*on)
    )
    blocks = sides.agg(
        F.ceil(F.count_if("is_left") / size).alias("_n_left"),
        F.ceil(F.count_if(~F.col("is_left")) / size).alias("_n_right"),
    )
    large_keys = SkewAwareLookup(
        blocks.filter(F.col("_n_left") * F.col("_n_right") > 1), on
    )

    def place(rows: DataFrame, own: str, other: str) -> DataFrame:
        own_block = F.pmod(F.xxhash64(*rows.columns), F.col(f"_n{own}")).alias(own)
        other_blocks = F.explode(F.sequence(F.lit(0), F.col(f"_n{other}") - 1)).alias(
            other
        )
        sized = large_keys.join(rows, "left").fillna(1, ["_n_left", "_n_right"])
        return sized.select(*rows.columns, own_block, other_blocks)

    return (
        place(left, "_left", "_right"),
        place(right, "_right", "_left"),
        [*on, "_left", "_right"],
    )


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], size: int
) -> DataFrame:
    """Many-to-many inner join in which no task handles more than a tile of any key."""
    left, right, keys = tile_join_inputs(left, right, on, size)
    return left.join(right, keys).drop(*keys[len(on) :])
