"""Ranking reliability: backtests against later ratings and win probability estimates."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.ratings import PRIOR_WEIGHT, bayesian_average
from starsift.operators.scores import drop_incomplete, score_totals
from starsift.operators.skew import broadcast_join, join_lookup
from starsift.schemas import PRODUCT_KEY
from starsift.sources.scratch import checkpoint

_GRID_STEPS = 512
# Integration bounds: assume the true rating is within this many standard deviations of the score.
_REACH_BELOW, _REACH_ABOVE = 5, 8
# Scale and coefficients of the normal tail approximation (Abramowitz and Stegun, 26.2.17).
_TAIL_SCALE = 0.2316419
_TAIL_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def backtest(reviews: DataFrame, prior_weight: float = PRIOR_WEIGHT) -> DataFrame:
    """Evaluate how well scores from all earlier years predict each year's ratings, per category.

    Compares the RMSE of three predictors: a product's Bayesian average, its simple average, and the
    prior alone. Ratings of products with no earlier ratings are counted in ``n_untested``.
    """
    yearly_moments = _compute_moments(
        reviews, F.year("review_date").alias("review_year")
    )

    def sum_previous_years(column: str, *by: str) -> Column:
        window = Window.partitionBy(*by).orderBy("review_year")
        return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))

    yearly_totals = yearly_moments.groupBy("review_year").sum("n_ratings", "rating_sum")
    prior = sum_previous_years("sum(rating_sum)") / sum_previous_years("sum(n_ratings)")
    # One row per calendar year, so this is small enough to broadcast.
    priors = yearly_totals.select("review_year", prior.alias("prior"))
    n_before = sum_previous_years("n_ratings", *PRODUCT_KEY)
    history_columns = {
        "n_before": n_before,
        "average": sum_previous_years("rating_sum", *PRODUCT_KEY) / n_before,
    }
    with_history = broadcast_join(
        yearly_moments.withColumns(history_columns), priors, ["review_year"]
    )

    n = F.col("n_ratings")
    has_history = F.col("n_before").isNotNull()
    n_tested = F.sum(F.when(has_history, n))

    def rmse(prediction: Column) -> Column:
        return F.sqrt(
            F.sum(F.when(has_history, _sum_squared_deviations(prediction))) / n_tested
        )

    score = bayesian_average(
        F.col("average"), F.col("n_before"), F.col("prior"), prior_weight
    )
    return (
        with_history.groupBy("review_year", "product_category")
        .agg(
            n_tested.alias("n_tested"),
            F.count_if(has_history).alias("n_products"),
            (F.sum(n) - n_tested).alias("n_untested"),
            rmse(score).alias("rmse_bayes"),
            rmse(F.col("average")).alias("rmse_average"),
            rmse(F.col("prior")).alias("rmse_prior"),
        )
        .filter(F.col("n_products") > 0)
    )


def compute_win_probabilities(
    reviews: DataFrame, prior_weight: float = PRIOR_WEIGHT
) -> DataFrame:
    """Compute ``p_best``, the probability that a product has its category's highest true rating.

    Each true rating is modelled as a normal distribution centred on the Bayesian average, with the
    global rating variance divided by ``n_ratings + prior_weight``. If all ratings are equal, the
    products in a category are equally likely to win.
    """
    scores = score_totals(_compute_moments(reviews), (), prior_weight)
    variance = scores.agg(
        F.sum(_sum_squared_deviations(F.col("prior"))) / F.sum("n_ratings")
    ).first()[0]
    mean, stddev = F.lit(0.0), F.lit(1.0)
    if variance:
        mean = F.col("bayes_rating")
        stddev = F.sqrt(variance / (F.col("n_ratings") + prior_weight))

    # Most products have few ratings and share totals, so integrate each distinct posterior once.
    posterior_key = ["product_category", "n_ratings", "rating_sum"]
    posteriors = scores.groupBy(
        *posterior_key, mean.alias("mean"), stddev.alias("deviation")
    ).count()
    probabilities = _integrate_win_probabilities(checkpoint(posteriors), posterior_key)
    return join_lookup(scores, probabilities, posterior_key).select(
        *PRODUCT_KEY, "bayes_rating", "n_ratings", "p_best"
    )


def _compute_moments(reviews: DataFrame, *by: Column) -> DataFrame:
    return checkpoint(
        drop_incomplete(reviews)
        .groupBy(*PRODUCT_KEY, *by)
        .agg(
            F.count("*").alias("n_ratings"),
            F.sum("star_rating").alias("rating_sum"),
            F.var_pop("star_rating").alias("variance"),
        )
    )


def _sum_squared_deviations(centre: Column) -> Column:
    """Sum the ratings' squared deviations from ``centre``, using ``_compute_moments`` columns."""
    n = F.col("n_ratings")
    return n * (F.col("variance") + F.pow(F.col("rating_sum") / n - centre, 2))


def _integrate_win_probabilities(
    posteriors: DataFrame, posterior_key: list[str]
) -> DataFrame:
    """Integrate numerically over each category's maximum true rating, avoiding a self-join.

    The log CDF of the maximum is the sum of the products' log CDFs. Each grid step's probability
    mass is allocated to products in proportion to their contribution to the increase in that sum.
    Steps widen geometrically, since narrow distributions only matter near the grid's lower bound.
    """
    mean = F.col("mean")
    stddev = F.col("deviation")
    category = "product_category"
    lower_bound = F.max(mean - _REACH_BELOW * stddev)
    grid_width = F.max(mean + _REACH_ABOVE * stddev) - lower_bound
    growth_rate = F.log1p(grid_width / F.min(stddev)) / _GRID_STEPS
    grid_params = posteriors.groupBy(category).agg(
        lower_bound.alias("low"),
        F.min(stddev).alias("unit"),
        growth_rate.alias("growth"),
    )

    def log_cdf_at(step: Column) -> Column:
        grid_point = F.col("low") + F.col("unit") * F.expm1(step * F.col("growth"))
        return _log_normal_cdf((grid_point - mean) / stddev)

    posterior_steps = (
        join_lookup(posteriors, grid_params, [category])
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(_GRID_STEPS))))
        .withColumn("level", log_cdf_at(F.col("step")))
        .withColumn("rise", F.col("level") - log_cdf_at(F.col("step") - 1))
    )
    log_cdf, log_cdf_delta = (
        F.sum(F.col("count") * F.col(name)) for name in ("level", "rise")
    )
    step_masses = posterior_steps.groupBy(category, "step").agg(
        (-F.exp(log_cdf) * F.expm1(-log_cdf_delta)).alias("chance"),
        log_cdf_delta.alias("total_rise"),
    )
    normalized_mass = F.col("chance") / F.sum("chance").over(
        Window.partitionBy(category)
    )
    step_weights = step_masses.select(
        category, "step", F.try_divide(normalized_mass, "total_rise").alias("rate")
    )
    p_best = F.round(F.sum(F.col("rise") * F.col("rate")), 12).alias("p_best")
    return (
        join_lookup(posterior_steps, step_weights, [category, "step"])
        .groupBy(posterior_key)
        .agg(p_best)
    )


def _log_normal_cdf(z: Column) -> Column:
    t = 1 / (1 + _TAIL_SCALE * F.abs(z))
    polynomial = reduce(
        lambda acc, coeff: (acc + coeff) * t, reversed(_TAIL_COEFFICIENTS), 0
    )
    log_tail = F.log(polynomial) - z * z / 2 - math.log(2 * math.pi) / 2
    return F.when(z < 0, log_tail).otherwise(F.log1p(-F.exp(log_tail)))
