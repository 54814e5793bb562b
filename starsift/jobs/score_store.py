"""Stored product scores, updated incrementally from new and edited reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.ratings import PRIOR_WEIGHT
from starsift.jobs.review_store import ReviewStore
from starsift.operators.scores import (
    drop_incomplete,
    compute_product_totals,
    score_totals,
)
from starsift.schemas import PRODUCT_KEY, REQUIRED_COLUMNS, SCORE_COLUMNS
from starsift.sources.versioned import NO_VERSION, KeyedTable, summed_per

_TOTALS_SCHEMA = """
    product_category string, product_parent string, product_title string,
    n_ratings bigint, rating_sum bigint, n_ratings_before bigint
"""


class ScoreStore:
    """Per-product rating counts and sums, maintained by applying each batch's deltas.

    A ledger of reviews, without their text, provides the previous values to retract on an update.
    The totals share the ledger's version numbers, so they can catch up after a failure between the
    two writes.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._ledger = ReviewStore(spark, f"{path}/ledger", REQUIRED_COLUMNS)
        self._totals = KeyedTable(
            spark, f"{path}/totals", _TOTALS_SCHEMA, summed_per(*PRODUCT_KEY)
        )

    def create(self, reviews: DataFrame) -> None:
        self._ledger.create(drop_incomplete(reviews))
        self._catch_up()

    def merge(self, deliveries: DataFrame) -> None:
        """Apply a batch of deliveries. This operation is idempotent."""
        self._ledger.merge(deliveries)
        self._catch_up()

    def scores(self, prior_weight: float = PRIOR_WEIGHT) -> DataFrame:
        """Return each product's current score and its rating count at store creation."""
        totals = self._totals.read().filter(F.col("n_ratings") > 0)
        return score_totals(totals, (), prior_weight).select(
            *SCORE_COLUMNS, "n_ratings_before"
        )

    def _catch_up(self) -> None:
        if self._totals.latest_version() == NO_VERSION:
            initial = compute_product_totals(self._ledger.read(as_of=0))
            self._totals.commit(
                initial.withColumn("n_ratings_before", F.col("n_ratings")), 0
            )
        totals_version = self._totals.latest_version()
        ledger_version = self._ledger.version()
        if totals_version < ledger_version:
            self._totals.commit(
                self._corrections(totals_version, ledger_version), ledger_version
            )

    def _corrections(self, totals_version: int, ledger_version: int) -> DataFrame:
        upserts = self._ledger.changes(totals_version, ledger_version)
        retractions = self._ledger.read(totals_version, only=upserts)
        deltas = upserts.withColumn("sign", F.lit(1)).unionByName(
            retractions.withColumn("sign", F.lit(-1))
        )
        sign = F.col("sign").cast("bigint")
        return (
            drop_incomplete(deltas)
            .groupBy(*PRODUCT_KEY)
            .agg(
                F.sum(sign).alias("n_ratings"),
                F.sum(sign * F.col("star_rating")).alias("rating_sum"),
                F.lit(0).alias("n_ratings_before"),
            )
        )
