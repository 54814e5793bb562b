"""Expressions over the typed columns of a review."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pseudo-count of ratings at the prior mean that is added to every product.
PRIOR_WEIGHT = 200

# Minimum unweighted average rating, for rankings that apply a threshold.
MIN_AVERAGE = 4.5


def bayesian_average(
    average: Column,
    count: Column,
    prior: Column,
    prior_weight: float | Column = PRIOR_WEIGHT,
) -> Column:
    """Shrink ``average`` towards ``prior``. Smaller counts get stronger shrinkage."""
    if not isinstance(prior_weight, Column) and prior_weight < 0:
        raise ValueError(f"prior_weight must not be negative: {prior_weight}")
    return (average * count + prior * prior_weight) / (count + prior_weight)


def all_not_null(columns: Sequence[str]) -> Column:
    """True if none of ``columns`` is null. Unlike ``dropna``, this is pushed down to the scan."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in columns))


def is_yes(flag_col: str) -> Column:
    return F.col(flag_col).isin("Y", "y")


def is_no(flag_col: str) -> Column:
    return F.col(flag_col).isin("N", "n")


def is_favourable() -> Column:
    """True for four or five stars, false for one or two, null for any other rating."""
    rating = F.col("star_rating")
    return F.when(rating.isin(4, 5), True).when(rating.isin(1, 2), False)


def has_valid_votes(min_votes: int) -> Column:
    """True if there are at least ``min_votes`` votes and ``0 <= helpful_votes <= total_votes``."""
    total = F.col("total_votes")
    return (total >= min_votes) & F.col("helpful_votes").between(0, total)
