"""Recover reviews that the rankings would drop for a missing parent, title or category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.ratings import all_not_null
from starsift.operators.skew import join_lookup
from starsift.schemas import PRODUCT_KEY
from starsift.sources import filesystem


def repair_reviews(reviews: DataFrame, output_path: str) -> DataFrame:
    """Write the result of ``fill_product_gaps`` to a new Parquet table and return that table."""
    filesystem.require_absent(reviews.sparkSession, output_path)
    repaired = fill_product_gaps(reviews)
    repaired.write.parquet(output_path)
    return reviews.sparkSession.read.schema(repaired.schema).parquet(output_path)


def fill_product_gaps(reviews: DataFrame) -> DataFrame:
    """Impute each null parent, title or category with the mode for its ``product_id``.

    Ties resolve to the smallest value; nulls remain if the product has no non-null value.
    ``n_filled`` counts the imputed values per row. Only rows with missing values are joined; all
    others pass through unchanged.
    """
    needs_imputation = F.col("product_id").isNotNull() & ~all_not_null(PRODUCT_KEY)
    incomplete = reviews.filter(needs_imputation)
    modes = _get_modal_values(reviews, incomplete.select("product_id").distinct())

    filled_cols = {
        name: F.coalesce(name, F.col("_usual")[name]) for name in PRODUCT_KEY
    }
    filled_flags = [
        F.col(name).isNull() & value.isNotNull() for name, value in filled_cols.items()
    ]
    n_filled = sum(flag.cast("int") for flag in filled_flags)
    imputed = join_lookup(incomplete, modes, ["product_id"], "left")
    imputed = imputed.withColumns({**filled_cols, "n_filled": n_filled}).drop("_usual")
    return (
        reviews.filter(~needs_imputation)
        .withColumn("n_filled", F.lit(0))
        .unionByName(imputed)
    )


def _get_modal_values(reviews: DataFrame, product_ids: DataFrame) -> DataFrame:
    """Return a map from column name to most frequent value for each id in ``product_ids``."""
    return (
        reviews.groupBy("product_id", *PRODUCT_KEY)
        .count()
        .join(product_ids, "product_id")
        .unpivot(["product_id", "count"], list(PRODUCT_KEY), "name", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("product_id", "name", "value")
        .agg(F.sum("count").alias("count"))
        .groupBy("product_id", "name")
        .agg(F.min(F.struct(-F.col("count"), "value"))["value"].alias("value"))
        .groupBy("product_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("name", "value"))).alias(
                "_usual"
            )
        )
    )
