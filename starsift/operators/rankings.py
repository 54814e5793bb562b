"""Top products per category or file under several ranking strategies."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.labels import category_label
from starsift.functions.ratings import MIN_AVERAGE, PRIOR_WEIGHT, is_yes
from starsift.operators.ordering import first_per_group, first_with_ties, top_k
from starsift.operators.scores import (
    drop_incomplete,
    score_products,
    compute_product_totals,
    compute_rating_totals,
    score_totals,
    with_prior,
    with_scores,
)
from starsift.schemas import PRODUCT_KEY, RATED_COLUMNS, SCORE_COLUMNS
from starsift.sources.scratch import checkpoint

# The per-file ranking only uses the shop's own exports, whose file names contain this substring.
SELECTED_FILE_PATTERN = "shop"

PRIOR_WEIGHT_GRID = (10, 50, 200, 1000)

_TIE_BREAK_COLUMNS = ("product_parent", "product_title")
_WINNER_COLUMNS = (*_TIE_BREAK_COLUMNS, "bayes_rating", "avg_rating", "n_ratings")


def ranking_order() -> list[Column | str]:
    """Return the sort order: score descending, with ties broken by parent, then title ascending."""
    return [F.desc("bayes_rating"), *_TIE_BREAK_COLUMNS]


def select_category_winners(
    scores: DataFrame, min_average: float | None = None
) -> DataFrame:
    """Return the top-scoring product per category among those that meet ``min_average``."""
    return first_per_group(
        filter_by_min_average(scores, min_average),
        ranking_order(),
        ["product_category"],
    )


def filter_by_min_average(scores: DataFrame, min_average: float | None) -> DataFrame:
    """Keep products whose ``avg_rating`` is at least ``min_average``; ``None`` keeps them all."""
    return (
        scores
        if min_average is None
        else scores.filter(F.col("avg_rating") >= min_average)
    )


def top_products(
    reviews: DataFrame,
    prior_weight: float = PRIOR_WEIGHT,
    min_average: float | None = None,
) -> DataFrame:
    """Return the top product per category using the global prior.

    The ``min_average`` filter is applied after the prior is computed. It can change a winner or
    exclude a category entirely.
    """
    return select_category_winners(score_products(reviews, prior_weight), min_average)


def score_products_per_file(
    reviews: DataFrame,
    prior_weight: float = PRIOR_WEIGHT,
    min_average: float | None = MIN_AVERAGE,
) -> DataFrame:
    """Score each file's products using that file's prior, then filter by ``min_average``."""
    totals = compute_rating_totals(
        drop_incomplete(reviews, RATED_COLUMNS), ["file_name", *_TIE_BREAK_COLUMNS]
    )
    return filter_by_min_average(
        score_totals(checkpoint(totals), ["file_name"], prior_weight), min_average
    )


def top_scores_per_file(reviews: DataFrame) -> DataFrame:
    """Return each file's prior, number of eligible products and highest score."""
    return (
        score_products_per_file(reviews)
        .groupBy("file_name", "prior")
        .agg(
            F.count("*").alias("n_competing"), F.max("bayes_rating").alias("top_score")
        )
    )


def top_products_per_file(
    reviews: DataFrame,
    prior_weight: float = PRIOR_WEIGHT,
    min_average: float | None = MIN_AVERAGE,
) -> DataFrame:
    """Return each file's top products, including ties, with a category derived from its name."""
    scores = score_products_per_file(reviews, prior_weight, min_average)
    return (
        first_with_ties(scores, [F.desc("bayes_rating")], ["file_name"])
        .withColumn("product_category", category_label(F.col("file_name")))
        .select("file_name", *SCORE_COLUMNS)
    )


def top_products_by_year(
    reviews: DataFrame, prior_weight: float = PRIOR_WEIGHT
) -> DataFrame:
    """Return the top product per year and category, using only that year's ratings and prior."""
    year = F.year("review_date").alias("review_year")
    totals = checkpoint(
        compute_rating_totals(drop_incomplete(reviews), [year, *PRODUCT_KEY])
    )
    scores = score_totals(totals, ["review_year"], prior_weight)
    winners = first_per_group(
        scores, ranking_order(), ["review_year", "product_category"]
    )
    return winners.select("review_year", *SCORE_COLUMNS)


def top_trusted_products(
    reviews: DataFrame, prior_weight: float = PRIOR_WEIGHT
) -> DataFrame:
    """Return the top product per category using verified purchases only.

    Ratings are deduplicated to the latest per customer and product. Same-day ties keep the lowest
    rating, so reposting cannot inflate a product's score.
    """
    latest_ratings = first_per_group(
        drop_incomplete(reviews).filter(is_yes("verified_purchase")),
        [F.desc("review_date"), "star_rating"],
        ["customer_id", *PRODUCT_KEY],
    )
    scores = score_totals(compute_rating_totals(latest_ratings), (), prior_weight)
    return select_category_winners(scores).select(*SCORE_COLUMNS)


def top_products_by_helpfulness(
    reviews: DataFrame, prior_weight: float = PRIOR_WEIGHT
) -> DataFrame:
    """Return the top product per category, weighting each review by 1 plus its helpful votes."""
    weight = F.greatest(F.col("helpful_votes").cast("bigint"), F.lit(0)) + 1
    weighted_totals = (
        drop_incomplete(reviews)
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.sum(weight).alias("n_ratings"),
            F.sum(weight * F.col("star_rating").cast("double")).alias("rating_sum"),
            F.count("*").alias("n_rows"),
        )
    )
    return select_category_winners(
        score_totals(checkpoint(weighted_totals), (), prior_weight)
    ).select(
        *PRODUCT_KEY,
        "bayes_rating",
        F.col("avg_rating").alias("weighted_avg"),
        F.col("n_ratings").alias("total_weight"),
        F.col("n_rows").alias("n_ratings"),
    )


def build_leaderboard(
    reviews: DataFrame, k: int = 10, prior_weight: float = PRIOR_WEIGHT
) -> DataFrame:
    """Return the top and bottom ``k`` products per category, using the category's prior."""
    scores = score_totals(
        checkpoint(compute_product_totals(reviews)), ["product_category"], prior_weight
    )
    rankings_by_side = {
        "best": top_k(scores, ranking_order(), k, ["product_category"]),
        "worst": top_k(
            scores, ["bayes_rating", *_TIE_BREAK_COLUMNS], k, ["product_category"]
        ),
    }
    return _union_with_label(rankings_by_side, "side").select(
        "product_category", "side", "position", *_WINNER_COLUMNS
    )


def compare_variants(reviews: DataFrame, file_column: str = "source_file") -> DataFrame:
    """Return the winners of the three ranking variants and how many variants each product wins."""
    scores = checkpoint(score_products(reviews))
    selected_reviews = reviews.withColumnRenamed(file_column, "file_name").filter(
        F.col("file_name").contains(SELECTED_FILE_PATTERN)
    )

    def select_winner_columns(group_column: str, winners: DataFrame) -> DataFrame:
        return winners.select(F.col(group_column).alias("ranked_in"), *_WINNER_COLUMNS)

    variants = {
        "global_prior": select_winner_columns(
            "product_category", select_category_winners(scores)
        ),
        "min_average": select_winner_columns(
            "product_category", select_category_winners(scores, MIN_AVERAGE)
        ),
        "per_file": select_winner_columns(
            "file_name", top_products_per_file(selected_reviews)
        ),
    }
    variants_won = F.collect_set("variant").over(
        Window.partitionBy(*_TIE_BREAK_COLUMNS)
    )
    return _union_with_label(variants, "variant").withColumn(
        "n_variants", F.size(variants_won)
    )


def sweep_parameters(
    reviews: DataFrame,
    prior_weights: Sequence[int] = PRIOR_WEIGHT_GRID,
    min_average: float = MIN_AVERAGE,
) -> DataFrame:
    """Return each category's winner for every prior weight, with and without ``min_average``."""
    totals_by_weight = with_prior(compute_product_totals(reviews)).withColumn(
        "prior_weight", F.explode(F.lit(list(prior_weights)))
    )
    floor_flags = F.when(F.col("avg_rating") >= min_average, F.lit([False, True]))
    winner = F.min(F.struct(-F.col("bayes_rating"), *_WINNER_COLUMNS))
    group_key = ("prior_weight", "floor_applied", "product_category")
    return (
        with_scores(totals_by_weight, F.col("prior_weight"))
        .withColumn("floor_applied", F.explode(floor_flags.otherwise(F.lit([False]))))
        .groupBy(*group_key)
        .agg(winner.alias("winner"), F.count("*").alias("n_competing"))
        .select(
            *group_key, *(f"winner.{name}" for name in _WINNER_COLUMNS), "n_competing"
        )
    )


def _union_with_label(
    dfs_by_label: dict[str, DataFrame], label_column: str
) -> DataFrame:
    """Union the DataFrames by name, storing each one's dictionary key in ``label_column``."""
    labelled_dfs = (
        df.select(F.lit(label).alias(label_column), "*")
        for label, df in dfs_by_label.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)
