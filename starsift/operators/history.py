"""Rating time series.

Reviews are pre-aggregated to one row per product and day or month. A product's window partition is
then bounded by the number of periods, regardless of how many reviews the product has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.ratings import PRIOR_WEIGHT, is_yes
from starsift.operators.ordering import first_per_group
from starsift.operators.rankings import ranking_order
from starsift.operators.scores import (
    drop_incomplete,
    compute_rating_totals,
    with_prior,
    with_scores,
)
from starsift.operators.skew import join_lookup
from starsift.schemas import PRODUCT_KEY
from starsift.sources.scratch import checkpoint


def score_history(
    reviews: DataFrame, recent_months: int = 12, prior_weight: float = PRIOR_WEIGHT
) -> DataFrame:
    """Compute the cumulative score and rolling average for each product and month with ratings."""
    window = Window.partitionBy(*PRODUCT_KEY).orderBy(_month_number())
    rolling_window = window.rangeBetween(1 - recent_months, Window.currentRow)
    running_totals = with_prior(_compute_monthly_totals(reviews)).select(
        *PRODUCT_KEY,
        "month_start",
        "prior",
        F.col("n_ratings").alias("n_month"),
        (
            F.sum("rating_sum").over(rolling_window)
            / F.sum("n_ratings").over(rolling_window)
        ).alias("recent_avg"),
        F.sum("n_ratings").over(window).alias("n_ratings"),
        F.sum("rating_sum").over(window).alias("rating_sum"),
    )
    return with_scores(running_totals, prior_weight).select(
        *PRODUCT_KEY,
        "month_start",
        "n_month",
        "n_ratings",
        "bayes_rating",
        "recent_avg",
    )


def compute_leader_history(
    reviews: DataFrame, prior_weight: float = PRIOR_WEIGHT
) -> DataFrame:
    """Return each category's top product at the end of every month the category was rated in."""
    monthly = checkpoint(_compute_monthly_totals(reviews))
    candidates = join_lookup(
        _find_leader_candidates(monthly),
        _compute_monthly_priors(monthly),
        ["product_category"],
    )
    month = F.col("month_start")
    active_candidates = candidates.filter(
        (month >= F.col("since")) & (F.col("until").isNull() | (month < F.col("until")))
    )
    leaders = first_per_group(
        with_scores(active_candidates, prior_weight),
        ranking_order(),
        ["product_category", "month_start"],
    )
    leader = F.struct("product_parent", "product_title")
    previous_leader = F.lag(leader).over(
        Window.partitionBy("product_category").orderBy(month)
    )
    return leaders.select(
        "product_category",
        "month_start",
        "product_parent",
        "product_title",
        "bayes_rating",
        "n_ratings",
        (~leader.eqNullSafe(previous_leader)).alias("changed"),
    )


def _find_leader_candidates(monthly: DataFrame) -> DataFrame:
    """Return running totals with their validity intervals, pruning those that cannot rank first.

    Among products with the same rating count and interval, only the highest sum can rank first
    under any prior. This prunes the long tail before the join fans it out by month.
    """
    window = Window.partitionBy(*PRODUCT_KEY).orderBy("month_start")
    intervals = monthly.select(
        *PRODUCT_KEY,
        F.col("month_start").alias("since"),
        F.lead("month_start").over(window).alias("until"),
        F.sum("n_ratings").over(window).alias("n_ratings"),
        F.sum("rating_sum").over(window).alias("rating_sum"),
    )
    return first_per_group(
        intervals,
        [F.desc("rating_sum"), "product_parent", "product_title"],
        ["product_category", "since", "until", "n_ratings"],
    )


def _compute_monthly_priors(monthly: DataFrame) -> DataFrame:
    """Return the global cumulative mean rating at month end for each rated category and month."""
    global_totals = monthly.groupBy("month_start").agg(
        F.sum("n_ratings").alias("n_ratings"), F.sum("rating_sum").alias("rating_sum")
    )
    window = Window.orderBy("month_start")
    prior = F.sum("rating_sum").over(window) / F.sum("n_ratings").over(window)
    category_months = monthly.select("product_category", "month_start").distinct()
    return category_months.join(
        global_totals.select("month_start", prior.alias("prior")), "month_start"
    )


def _compute_monthly_totals(reviews: DataFrame) -> DataFrame:
    month = F.trunc("review_date", "month").alias("month_start")
    return compute_rating_totals(drop_incomplete(reviews), [*PRODUCT_KEY, month])


def _month_number() -> Column:
    return F.year("month_start") * 12 + F.month("month_start")


def review_bursts(
    reviews: DataFrame, min_reviews: int = 5, factor: int = 5, lookback_days: int = 30
) -> DataFrame:
    """Find days when a parent's review count reaches ``factor`` times its trailing daily mean."""
    daily = (
        drop_incomplete(reviews, ["product_parent", "review_date"])
        .groupBy("product_parent", "review_date")
        .agg(
            F.count("*").alias("n_reviews"),
            F.count_if(F.col("star_rating") == 5).alias("n_five_star"),
            F.count_if(is_yes("verified_purchase")).alias("n_verified"),
        )
    )
    window = Window.partitionBy("product_parent").orderBy(F.unix_date("review_date"))
    n_before = F.zeroifnull(
        F.sum("n_reviews").over(window.rangeBetween(-lookback_days, -1))
    )
    n_reviews = F.col("n_reviews")
    return daily.select(
        "product_parent",
        "review_date",
        "n_reviews",
        n_before.alias("n_before"),
        "n_five_star",
        "n_verified",
    ).filter(
        (n_reviews >= min_reviews)
        & (n_reviews * lookback_days >= F.col("n_before") * factor)
    )
