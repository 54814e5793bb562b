"""Product scoring by Bayesian average.

Scores are computed from rating totals: a count and a sum per product. These are partially
aggregated before the shuffle, so popular products don't cause skew. Priors are derived from the
same totals, so the reviews are scanned only once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.labels import ALL
from starsift.functions.ratings import PRIOR_WEIGHT, all_not_null, bayesian_average
from starsift.operators.ordering import with_rank
from starsift.operators.skew import join_group_summary
from starsift.schemas import PRODUCT_KEY, RATED_COLUMNS, REQUIRED_COLUMNS, SCORE_COLUMNS

# Excess between-product variance below this threshold is treated as zero.
_MIN_EXCESS_VARIANCE = 1e-6


def drop_incomplete(
    reviews: DataFrame, required_columns: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    return reviews.filter(all_not_null(required_columns))


def compute_rating_totals(
    reviews: DataFrame, key: Sequence[Column | str] = PRODUCT_KEY
) -> DataFrame:
    """Aggregate ``n_ratings`` and ``rating_sum`` per key.

    Duplicate rows and out-of-range ratings are included.
    """
    return reviews.groupBy(*key).agg(
        F.count("star_rating").alias("n_ratings"),
        F.sum("star_rating").alias("rating_sum"),
    )


def compute_product_totals(reviews: DataFrame) -> DataFrame:
    """Compute rating totals per product from complete reviews."""
    return compute_rating_totals(drop_incomplete(reviews))


def pooled_mean() -> Column:
    """Return an aggregate for the count-weighted mean of rating totals, not a mean of means."""
    return F.try_divide(F.sum("rating_sum"), F.sum("n_ratings"))


def with_prior(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add a ``prior`` column with the mean rating, computed globally or per ``by`` group."""
    return join_group_summary(
        totals, totals.groupBy(*by).agg(pooled_mean().alias("prior")), by
    )


def with_scores(
    totals: DataFrame, prior_weight: float | Column = PRIOR_WEIGHT
) -> DataFrame:
    """Add ``avg_rating`` and ``bayes_rating`` to totals that have a ``prior`` column."""
    average = F.col("rating_sum") / F.col("n_ratings")
    score = bayesian_average(average, F.col("n_ratings"), F.col("prior"), prior_weight)
    return totals.withColumns({"avg_rating": average, "bayes_rating": score})


def score_totals(
    totals: DataFrame, prior_by: Sequence[str] = (), prior_weight: float = PRIOR_WEIGHT
) -> DataFrame:
    """Score totals using their mean rating as the prior, globally or per ``prior_by`` group."""
    return with_scores(with_prior(totals, prior_by), prior_weight)


def score_products(reviews: DataFrame, prior_weight: float = PRIOR_WEIGHT) -> DataFrame:
    """Score every product using the global prior."""
    return score_totals(compute_product_totals(reviews), (), prior_weight).select(
        *SCORE_COLUMNS
    )


def score_parents(reviews: DataFrame, prior_weight: float = PRIOR_WEIGHT) -> DataFrame:
    """Score parent products and rank them within each category.

    Ratings are aggregated across a parent's titles, and the most frequent title is reported.
    """
    most_frequent_title = F.min(F.struct(-F.col("n_ratings"), "product_title"))[
        "product_title"
    ]
    parent_totals = (
        compute_product_totals(reviews)
        .groupBy("product_category", "product_parent")
        .agg(
            most_frequent_title.alias("product_title"),
            F.count("*").alias("n_titles"),
            F.sum("n_ratings").alias("n_ratings"),
            F.sum("rating_sum").alias("rating_sum"),
        )
    )
    scores = score_totals(parent_totals, (), prior_weight)
    ranked = with_rank(
        scores,
        "bayes_rating",
        key="product_parent",
        name="category_rank",
        by=["product_category"],
    )
    return ranked.select(
        *PRODUCT_KEY,
        "n_titles",
        "bayes_rating",
        "avg_rating",
        "n_ratings",
        "category_rank"
    )


def rating_priors(reviews: DataFrame, file_column: str = "source_file") -> DataFrame:
    """Compute global, per-category and per-file mean ratings over the rows each ranking uses."""
    category = F.when(all_not_null(REQUIRED_COLUMNS), F.col("product_category")).alias(
        "category"
    )
    totals = compute_rating_totals(
        drop_incomplete(reviews, RATED_COLUMNS),
        [category, F.col(file_column).alias("file")],
    )
    return (
        totals.withColumn("all", F.when(F.col("category").isNotNull(), ALL))
        .unpivot(
            ["n_ratings", "rating_sum"],
            ["all", "category", "file"],
            "scope",
            "group_name",
        )
        .filter(F.col("group_name").isNotNull())
        .groupBy("scope", "group_name")
        .agg(F.sum("n_ratings").alias("n_ratings"), pooled_mean().alias("prior"))
    )


def fit_prior_weights(reviews: DataFrame) -> DataFrame:
    """Estimate each category's prior weight as the ratio of within- to between-product variance.

    Uses the method-of-moments estimator for one-way ANOVA with unequal group sizes. The weight is
    null when the ratings show no difference between products.
    """
    rating = F.col("star_rating")
    product_stats = (
        drop_incomplete(reviews)
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.count("*").alias("n_ratings"),
            F.sum(rating).alias("rating_sum"),
            F.var_pop(rating).alias("variance"),
        )
    )
    n = F.col("n_ratings").cast("double")
    category_stats = product_stats.groupBy("product_category").agg(
        F.count("*").alias("n_products"),
        F.sum("n_ratings").alias("n_ratings"),
        pooled_mean().alias("prior"),
        F.sum(n * F.col("variance")).alias("squares_within"),
        F.sum(F.pow("rating_sum", 2) / n).alias("squared_means"),
        F.sum(n * n).alias("squared_sizes"),
    )

    n_products = F.col("n_products")
    n_ratings = F.col("n_ratings")
    mean_square_within = F.try_divide("squares_within", n_ratings - n_products)
    mean_square_between = F.try_divide(
        F.col("squared_means") - n_ratings * F.pow("prior", 2), n_products - 1
    )
    effective_group_size = F.try_divide(
        n_ratings - F.col("squared_sizes") / n_ratings, n_products - 1
    )
    excess_variance = mean_square_between - mean_square_within
    prior_weight = F.when(
        excess_variance >= _MIN_EXCESS_VARIANCE,
        effective_group_size * mean_square_within / excess_variance,
    )
    return category_stats.select(
        "product_category",
        "n_products",
        "n_ratings",
        "prior",
        mean_square_within.alias("within_variance"),
        prior_weight.alias("prior_weight"),
    )
