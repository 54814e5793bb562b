import pytest
from pyspark.sql import functions as F

from starsift.functions.lookups import found_values
from starsift.operators.dictionary import LookupTable
from starsift.settings import DICTIONARY_ENTRIES
from tests.comparison import assert_rows


@pytest.mark.parametrize("by", [[], ["shelf"]])
def test_only_documents_with_rare_entries_are_shuffled(spark, by):
    # All keys have the same length, so they rank as equally rare. Most terms have no lookup entry.
    entries_df = spark.range(200).withColumn("word", F.format_string("w%03d", "id"))
    rows = [(n, [f"x{n}", f"w{n:03d}", f"y{n}", f"w{n:03d}"]) for n in range(400)]
    docs_df = spark.createDataFrame(rows, "n int, terms array<string>")
    entries_df, docs_df = (
        df.withColumn("shelf", F.lit("é")) for df in (entries_df, docs_df)
    )

    spark.conf.set(DICTIONARY_ENTRIES.key, 195)
    try:
        lookup_table = LookupTable(entries_df, "word", "id", by)
    finally:
        spark.conf.unset(DICTIONARY_ENTRIES.key)
    result_df = lookup_table.apply(docs_df, found_values, "ids", "array<bigint>")

    assert_rows(
        result_df.drop("shelf"), [(n, [n, n] if n < 200 else []) for n in range(400)]
    )
    staged_df = spark.read.option("mergeSchema", True).parquet(*result_df.inputFiles())
    assert 5 <= staged_df.filter("terms IS NOT NULL").count() <= 8
