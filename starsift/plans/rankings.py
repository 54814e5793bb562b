"""Product scoring and ranking queries."""

from pyspark.sql import DataFrame, SparkSession

from starsift.functions.ratings import MIN_AVERAGE
from starsift.jobs.line_archive import restored_files
from starsift.jobs.top_products import rank_categories, rank_files
from starsift.operators import bias, history, rankings, reliability, scores
from starsift.plans.inputs import read_stored_reviews
from starsift.sources.scratch import new_scratch_path


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top product by Bayesian average, from the stored reviews."""
    return rankings.top_products(read_stored_reviews(spark, data_dir))


def top_products_global_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the review files and write each category's top product to a single CSV file."""
    with restored_files(spark, data_dir) as files:
        return rank_categories(spark, files, new_scratch_path(spark, "winners"))


def top_products_min_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the review files and write each category's top product averaging 4.5+ stars to CSV."""
    with restored_files(spark, data_dir) as files:
        return rank_categories(
            spark, files, new_scratch_path(spark, "winners"), min_average=MIN_AVERAGE
        )


def top_products_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top products, with ties, in each of the shop's review files, using its own prior."""
    with restored_files(spark, data_dir) as files:
        return rank_files(spark, files, new_scratch_path(spark, "winners"))


def top_products_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top product for each category and year."""
    return rankings.top_products_by_year(read_stored_reviews(spark, data_dir))


def top_products_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top products from verified purchases only, deduplicated by customer and product."""
    return rankings.top_trusted_products(read_stored_reviews(spark, data_dir))


def top_products_helpfulness_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top products with ratings weighted by helpful votes."""
    return rankings.top_products_by_helpfulness(read_stored_reviews(spark, data_dir))


def product_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's rating count, mean rating and Bayesian average."""
    return scores.score_products(read_stored_reviews(spark, data_dir))


def parent_scores_merged_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scores and category ranks per parent, so title changes don't split a product."""
    return scores.score_parents(read_stored_reviews(spark, data_dir))


def bias_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product ratings adjusted for each customer's rating bias."""
    return bias.bias_adjusted_ratings(read_stored_reviews(spark, data_dir))


def category_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten products in each category."""
    return rankings.build_leaderboard(read_stored_reviews(spark, data_dir))


def rating_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute global, per-category and per-file mean ratings for use as priors."""
    return scores.rating_priors(read_stored_reviews(spark, data_dir))


def prior_weight_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's prior weight from its own ratings."""
    return scores.fit_prior_weights(read_stored_reviews(spark, data_dir))


def ranking_variants_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top products across the three ranking variants."""
    return rankings.compare_variants(read_stored_reviews(spark, data_dir))


def ranking_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the top products vary with the prior weight and minimum average rating."""
    return rankings.sweep_parameters(read_stored_reviews(spark, data_dir))


def category_leader_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top product by month, and when it changed."""
    return history.compute_leader_history(read_stored_reviews(spark, data_dir))


def product_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's cumulative score and twelve-month rolling average by month."""
    return history.score_history(read_stored_reviews(spark, data_dir))


def ranking_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest how well past Bayesian averages, means and the prior predict each year's ratings."""
    return reliability.backtest(read_stored_reviews(spark, data_dir))


def winner_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each product has the highest true rating in its category."""
    return reliability.compute_win_probabilities(read_stored_reviews(spark, data_dir))
