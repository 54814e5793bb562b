"""Look up document terms in a table without exploding the documents.

Exploding documents into words, joining and regrouping would shuffle the whole corpus. Instead,
``LookupTable`` broadcasts a limited number of the most frequent entries (the head) and resolves
them map-side. A Bloom filter of any remaining entries (the tail) flags the documents that may
contain one. Only those documents are staged and shuffled, and only the terms that pass the filter
are joined.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from starsift.functions.arrays import vectorized, with_items
from starsift.functions.bloom import build_bloom_filter
from starsift.functions.lookups import lookup_values, find_candidate_keys
from starsift.operators.skew import salted_join
from starsift.settings import DICTIONARY_ENTRIES
from starsift.sources.scratch import stage

# Takes a batch of term lists and the value of each term; returns one result per list.
Kernel = Callable[[pa.ListArray, pa.Array], pa.Array]


class LookupTable:
    """Maps the ``key`` column of a table to its ``value`` column; neither may be null.

    With ``by``, entries are scoped per group, and the documents must have the same group columns.
    ``rarity`` is a numeric expression that is lowest for the most frequent entries. It defaults to
    the length of the key, because short words tend to be common.
    """

    def __init__(
        self,
        table: DataFrame,
        key: str,
        value: str,
        by: Sequence[str] = (),
        rarity: Column | None = None,
    ):
        spark = table.sparkSession
        self._group = [F.to_json(F.struct(*by)).alias("_group")] if by else []
        self._value_type = table.schema[value].dataType

        rarity = F.length(F.col(key).cast("string")) if rarity is None else rarity
        entry_columns = (
            *self._group,
            F.col(key).alias("_term"),
            F.col(value).alias("_value"),
        )
        broadcast_limit = DICTIONARY_ENTRIES.get(spark)
        head = table.select(*entry_columns).take(broadcast_limit + 1)
        self._tail = None
        if len(head) > broadcast_limit:
            entries = stage(
                table.select(*entry_columns, rarity.alias("_rarity")).distinct()
            )
            is_frequent = _most_frequent_predicate(entries, broadcast_limit)
            head = entries.where(is_frequent).drop("_rarity").collect()
            self._tail = entries.where(~is_frequent).drop("_rarity")
            bloom_key = F.concat_ws("", *self._tail.drop("_value").columns)
            self._tail_filter = spark.sparkContext.broadcast(
                build_bloom_filter(self._tail, bloom_key)
            )
        self._head = spark.sparkContext.broadcast(
            {(row[:-1] if by else row[0]): row[-1] for row in head}
        )

    def apply(
        self, documents: DataFrame, kernel: Kernel, output_column: str, return_type: str
    ) -> DataFrame:
        """Replace ``terms`` with ``output_column``, computed as ``kernel(terms, values)``."""
        other_columns = documents.drop("terms").columns
        head_result = self._with_head(kernel, return_type).alias(output_column)
        if self._tail is None:
            return documents.select(*other_columns, head_result)

        documents = documents.withColumn("_wanted", self._possible_tail_terms())
        needs_join = F.size("_wanted") > 0
        kernel_udf = vectorized(
            lambda terms, values: kernel(terms, values.flatten()), return_type
        )
        joined = self._join_tail(documents.where(needs_join))
        joined = joined.select(
            *other_columns, kernel_udf("terms", "_values").alias(output_column)
        )
        return (
            documents.where(~needs_join)
            .select(*other_columns, head_result)
            .unionByName(joined)
        )

    def _with_head(self, kernel: Kernel, return_type: str) -> Column:
        head = self._head
        value_type = to_arrow_type(self._value_type)

        def look_up(terms: pa.ListArray, *group: pa.Array) -> pa.Array:
            return kernel(terms, lookup_values(head.value, value_type, terms, *group))

        return vectorized(look_up, return_type)("terms", *self._group)

    def _possible_tail_terms(self) -> Column:
        head, tail_filter = self._head, self._tail_filter

        def find_candidates(terms: pa.ListArray, *group: pa.Array) -> pa.ListArray:
            return find_candidate_keys(head.value, tail_filter.value, terms, *group)

        return vectorized(find_candidates, self._array_of("_term"))(
            "terms", *self._group
        )

    def _join_tail(self, documents: DataFrame) -> DataFrame:
        """Add ``_values``, resolving the candidate terms in ``_wanted`` by joining the tail."""
        # Generated row ids are nondeterministic until they are materialized.
        indexed = stage(documents.withColumn("_row", F.monotonically_increasing_id()))
        term = F.explode(F.array_distinct("_wanted")).alias("_term")
        candidates = indexed.select("_row", *self._group, term)
        matches = (
            salted_join(candidates, self._tail, candidates.drop("_row").columns)
            .groupBy("_row")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("_term", "_value"))).alias(
                    "_found"
                )
            )
        )
        values = F.zip_with(
            "terms",
            self._with_head(with_items, self._array_of("_value")),
            lambda term, value: F.coalesce(value, F.try_element_at("_found", term)),
        )
        return indexed.join(matches, "_row", "left").withColumn("_values", values)

    def _array_of(self, column: str) -> str:
        return f"array<{self._tail.schema[column].dataType.simpleString()}>"


def _most_frequent_predicate(entries: DataFrame, n: int) -> Column:
    """Build a predicate that selects at most ``n`` entries with the lowest rarity.

    A quantile cutoff avoids a single-partition sort, and a hash of the key breaks ties at the
    cutoff. The quantiles are approximate, so the result is verified with a count.
    """
    rarity = F.col("_rarity")
    key_hash = F.hash(*entries.drop("_value", "_rarity").columns)
    fraction = n / max(entries.count(), n, 1)
    while fraction < 1:
        cutoff = entries.agg(F.percentile_approx(rarity, fraction)).first()[0]
        fraction_exprs = [
            F.avg(condition.cast("int"))
            for condition in (rarity < cutoff, rarity == cutoff)
        ]
        fraction_below, fraction_tied = entries.agg(*fraction_exprs).first()
        hash_cutoff = F.percentile_approx(
            key_hash, min(max((fraction - fraction_below) / fraction_tied, 0.0), 1.0)
        )
        hash_cutoff = entries.where(rarity == cutoff).agg(hash_cutoff).first()[0]
        is_frequent = (rarity < cutoff) | (
            (rarity == cutoff) & (key_hash < hash_cutoff)
        )
        if entries.where(is_frequent).count() <= n:
            return is_frequent
        fraction *= 0.9
    return F.lit(True)
