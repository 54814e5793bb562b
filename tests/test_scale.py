"""Check that operators for large and skewed data produce exact results and balanced plans."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starsift.functions.lookups import found_values
from starsift.operators.dictionary import LookupTable
from starsift.operators.ordering import with_index, with_rank
from starsift.operators.partitioning import (
    shuffle_partitions,
    shuffles_sized_for,
    ensure_parallelism,
)
from starsift.operators.skew import KeySalter, join_lookup, tile_join_inputs, tiled_join
from starsift.plans.catalog import QUERIES
from tests.comparison import assert_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and a few have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 50 > 0, F.col("id") % 200)
    return spark.range(3000).select(key.alias("key"), "id")


@pytest.fixture
def many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def get_final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().finalPhysicalPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, nothing_fits, how):
    lookup = spark.range(0, 200, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    joined = join_lookup(skewed, lookup, ["key"], how)
    assert "Broadcast" not in get_final_plan(joined)
    assert_rows(joined, skewed.join(lookup, "key", how).collect())


def test_salted_join_preserves_columns_with_special_names(spark, skewed, nothing_fits):
    df = skewed.withColumns(dict.fromkeys(["_Salt", "a.b", "c`d"], F.lit("mine")))
    lookup = spark.range(5).toDF("key")
    assert_rows(join_lookup(df, lookup, ["key"]), df.filter("key < 5").collect())


def test_salting_splits_a_hot_key(skewed):
    salter = KeySalter(skewed, ["key"])
    bucket_sizes = salter.split(skewed).groupBy(*salter.keys).count()
    assert bucket_sizes.agg(F.max("count")).first()[0] < 200


def test_ensure_parallelism_only_repartitions_underpartitioned_input(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism)
    assert ensure_parallelism(partitioned_df) is partitioned_df
    assert (
        ensure_parallelism(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == parallelism
    )


def test_shuffle_partitions_never_increase_and_are_restored_on_exit(spark):
    configured = shuffle_partitions(spark)
    with shuffles_sized_for(spark, 10**12):
        assert shuffle_partitions(spark) == configured
    with shuffles_sized_for(spark, 10):
        assert (
            shuffle_partitions(spark)
            == spark.sparkContext.defaultParallelism
            < configured
        )
    assert shuffle_partitions(spark) == configured


def test_tiled_join_bounds_tile_size_and_emits_each_pair_once(skewed):
    left = skewed.filter("id < 600")
    right = skewed.filter("id >= 2700").withColumnRenamed("id", "other")
    assert_rows(tiled_join(left, right, ["key"], 20), left.join(right, "key").collect())

    *sides, join_keys = tile_join_inputs(left, right, ["key"], 20)
    for side in sides:
        assert side.groupBy(*join_keys).count().agg(F.max("count")).first()[0] <= 40


def test_range_partitioned_index_and_rank_match_window_functions(
    skewed, many_partitions
):
    df = skewed.selectExpr("id % 4 = 0 AS group", "zeroifnull(key) AS s", "id")
    window = Window.partitionBy("group")
    index = F.row_number().over(window.orderBy(F.desc("s"), "id")) - 1
    rank = F.rank().over(window.orderBy(F.desc("s")))
    indexed = with_index(df, [F.desc("s"), "id"], "n", ["group"])
    ranked = with_rank(df, "s", "id", "n", ["group"])
    assert_rows(indexed, df.withColumn("n", index).collect())
    assert_rows(ranked, df.withColumn("n", rank).collect())


def test_lookup_resolves_entries_beyond_broadcast_limit(spark, nothing_fits):
    rng = random.Random(3)
    groups = ["a", "a1", "unknown"]
    entries = {
        (group, term): rng.randrange(99)
        for group in groups[:2]
        for term in range(0, 20, 2)
    }
    documents = [
        (i, rng.choice(groups), rng.choices(range(20), k=i % 9)) for i in range(80)
    ]
    lookup = spark.createDataFrame(
        [(*key, value) for key, value in entries.items()],
        "group string, term bigint, value bigint",
    )

    result = LookupTable(lookup, "term", "value", by=["group"]).apply(
        spark.createDataFrame(documents, "id int, group string, terms array<bigint>"),
        found_values,
        "values",
        "array<bigint>",
    )

    expected = [
        (i, group, [entries[group, term] for term in terms if (group, term) in entries])
        for i, group, terms in documents
    ]
    assert_rows(result, expected)


def test_ranking_plan_prunes_columns_reuses_exchange_and_pushes_down_limit(
    spark, data_dir
):
    plan = get_final_plan(QUERIES["top_products"](spark, data_dir))
    assert "ReusedExchange" in plan
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "PushedFilters: [IsNotNull(customer_id)" in plan
    assert "review_body" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "name",
    ["term_statistics", "review_keywords", "phrase_cloud", "vocabulary_coverage"],
)
def test_text_query_plan_has_single_arrow_udf_evaluation(spark, odd_dir, name):
    plan = get_final_plan(QUERIES[name](spark, odd_dir))
    assert plan.count("ArrowEvalPython") == 1
    assert "BatchEvalPython" not in plan
