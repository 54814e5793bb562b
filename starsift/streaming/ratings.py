"""Streaming jobs over ratings.

Commits are keyed by batch id, so replaying a micro-batch after a restart is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starsift.functions.ratings import PRIOR_WEIGHT
from starsift.operators.rankings import select_category_winners
from starsift.operators.scores import (
    drop_incomplete,
    compute_product_totals,
    score_totals,
)
from starsift.schemas import DELIVERY_SCHEMA, REVIEW_COLUMNS, SCORE_SCHEMA
from starsift.sources.scratch import cached
from starsift.sources.versioned import (
    AppendTable,
    KeyedTable,
    SnapshotTable,
    newest_per,
    summed_per,
)
from starsift.streaming.job import StreamJob, deduplicate_deliveries


class TopProducts(StreamJob):
    """Tracks the top-scoring product per category over a stream of reviews.

    Every review changes the prior and therefore all scores, so each batch re-ranks all products.
    """

    def __init__(
        self, spark: SparkSession, folder: str, prior_weight: float = PRIOR_WEIGHT
    ):
        super().__init__(spark, folder)
        self._prior_weight = prior_weight
        self._winners = SnapshotTable(spark, f"{folder}/winners", SCORE_SCHEMA)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            compute_product_totals(stream)
            .writeStream.outputMode("complete")
            .foreachBatch(self._publish)
        )

    def _publish(self, totals: DataFrame, batch_id: int) -> None:
        with cached(totals):
            winners = select_category_winners(
                score_totals(totals, (), self._prior_weight)
            )
            self._winners.commit(winners, batch_id)

    def current(self) -> DataFrame:
        return self._winners.read()


class LatestReviews(StreamJob):
    """Tracks the latest version and first rating of each review in a stream of deliveries."""

    _SCHEMA = """
        review_id string, delivery_id bigint, delivered_at timestamp_ntz, product_parent string,
        star_rating int, first_rating int, n_versions bigint
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._latest = KeyedTable(
            spark, f"{folder}/latest", self._SCHEMA, newest_per("review_id")
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        valid = drop_incomplete(stream, ["review_id"])
        version = F.struct(
            "delivered_at", "delivery_id", "product_parent", "star_rating"
        )
        latest = (
            deduplicate_deliveries(
                valid, "review_id", "delivered_at", "product_parent", "star_rating"
            )
            .groupBy("review_id")
            .agg(
                F.max(version).alias("last"),
                F.min(version)["star_rating"].alias("first_rating"),
                F.count("*").alias("n_versions"),
            )
            .select("review_id", "last.*", "first_rating", "n_versions")
        )
        return latest.writeStream.outputMode("update").foreachBatch(self._latest.commit)

    def current(self) -> DataFrame:
        return self._latest.read()


class DailyRatings(StreamJob):
    """Aggregates ratings by category and review date.

    Late deliveries are counted and stored separately. Lateness is derived from ``delivered_at``
    and ``review_date`` rather than a watermark, so it does not depend on arrival order.
    """

    _KEY = ("product_category", "review_date")
    _SCHEMA = """
        product_category string, review_date date, n_on_time bigint, n_late bigint,
        rating_sum bigint
    """

    def __init__(self, spark: SparkSession, folder: str, late_after_days: int = 7):
        super().__init__(spark, folder)
        self._is_late = (
            F.datediff(F.to_date("delivered_at"), "review_date") > late_after_days
        )
        self._days = KeyedTable(
            spark, f"{folder}/days", self._SCHEMA, summed_per(*self._KEY)
        )
        self._late = AppendTable(spark, f"{folder}/late", DELIVERY_SCHEMA)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        valid = drop_incomplete(stream, [*self._KEY, "star_rating"])
        deliveries = deduplicate_deliveries(valid, "delivered_at", *REVIEW_COLUMNS)
        return deliveries.writeStream.foreachBatch(self._publish)

    def _publish(self, deliveries: DataFrame, batch_id: int) -> None:
        is_late = self._is_late
        with cached(deliveries):
            self._late.commit(deliveries.filter(is_late), batch_id)
            counts = deliveries.groupBy(*self._KEY).agg(
                F.count_if(~is_late).alias("n_on_time"),
                F.count_if(is_late).alias("n_late"),
                F.sum(F.when(~is_late, F.col("star_rating"))).alias("rating_sum"),
            )
            self._days.commit(counts, batch_id)

    def current(self) -> DataFrame:
        avg_rating = F.try_divide("rating_sum", "n_on_time")
        return self._days.read().withColumn("avg_rating", avg_rating).drop("rating_sum")

    def late_deliveries(self) -> DataFrame:
        return self._late.read()
