"""Event-time streaming jobs over deliveries. Rows may arrive arbitrarily late and out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starsift.operators import sequences
from starsift.operators.skew import join_lookup
from starsift.sources.scratch import cached
from starsift.sources.versioned import KeyedTable, SnapshotTable, newest_per
from starsift.streaming.job import StreamJob, deduplicate_deliveries


class TrendingProducts(StreamJob):
    """Tracks the most reviewed products per category over a sliding window of days.

    State holds one row per product and day rather than one per overlapping window.
    """

    _SCHEMA = """
        product_category string, product_parent string, day date,
        n_deliveries bigint, n_ratings bigint, rating_sum bigint
    """

    def __init__(
        self, spark: SparkSession, job_dir: str, window_days: int = 7, k: int = 3
    ):
        super().__init__(spark, job_dir)
        self._window_days = window_days
        self._k = k
        merge = newest_per("product_category", "product_parent", "day")
        self._days = KeyedTable(spark, f"{job_dir}/days", self._SCHEMA, merge)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        columns = ("delivered_at", "product_category", "product_parent", "star_rating")
        daily_activity = sequences.aggregate_daily_product_activity(
            deduplicate_deliveries(stream, *columns)
        )
        return daily_activity.writeStream.outputMode("update").foreachBatch(
            self._days.commit
        )

    def current(self) -> DataFrame:
        return sequences.find_trending_products(
            self._days.read(), self._window_days, self._k
        )


class CustomerSessions(StreamJob):
    """Tracks each customer's sessions, including open ones.

    ``session_window`` would either need a watermark or re-emit every session in each micro-batch.
    Time buckets (slots) avoid both, and a late event can still merge two adjacent sessions.
    """

    _SCHEMA = """
        customer_id string, slot timestamp_ntz, first_at timestamp_ntz, last_at timestamp_ntz,
        n_deliveries bigint, n_five_star bigint
    """

    def __init__(
        self, spark: SparkSession, job_dir: str, gap: str = sequences.SESSION_GAP
    ):
        super().__init__(spark, job_dir)
        self._gap = gap
        merge = newest_per("customer_id", "slot")
        self._slots = KeyedTable(spark, f"{job_dir}/slots", self._SCHEMA, merge)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        deliveries = deduplicate_deliveries(
            stream, "delivered_at", "customer_id", "star_rating"
        )
        buckets = sequences.aggregate_session_buckets(deliveries, self._gap)
        return buckets.writeStream.outputMode("update").foreachBatch(self._slots.commit)

    def current(self) -> DataFrame:
        return sequences.sessionize(self._slots.read(), self._gap)


class LowRatingAlerts(StreamJob):
    """Maintains a table of runs of consecutive low ratings per product.

    A late event can extend or split a run, so ratings are kept in an event log partitioned by day.
    Each micro-batch reads only the partitions it touches and commits low-rating segments only for
    its own products and time buckets. Merging segments into alerts is the only step that needs the
    full history, so it is deferred until ``current`` is called.
    """

    _SLOT_KEY = ("product_parent", "slot")
    _EVENTS = """
        product_parent string, slot timestamp_ntz, delivered_at timestamp_ntz, delivery_id bigint,
        is_low boolean
    """
    _STRETCHES = """
        product_parent string, slot timestamp_ntz, stretch bigint,
        first_low struct<delivered_at: timestamp_ntz, delivery_id: bigint>, last_at timestamp_ntz,
        n_low bigint, is_inner boolean
    """
    _ALERTS = """
        product_parent string, first_delivery_id bigint, first_at timestamp_ntz,
        last_at timestamp_ntz, n_low bigint
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        merge = newest_per(*self._SLOT_KEY)
        self._events = f"{job_dir}/events"
        self._stretches = KeyedTable(
            spark, f"{job_dir}/stretches", self._STRETCHES, merge
        )
        self._alerts = SnapshotTable(spark, f"{job_dir}/alerts", self._ALERTS)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        deliveries = deduplicate_deliveries(
            stream, "delivered_at", "product_parent", "star_rating"
        )
        return sequences.extract_rating_events(deliveries).writeStream.foreachBatch(
            self._publish
        )

    def _publish(self, events: DataFrame, batch_id: int) -> None:
        with cached(events.withColumn("day", F.unix_date(F.to_date("slot")))) as events:
            days = events.select("day").distinct().collect()
            if not days:
                return
            events.hint("rebalance", "day").write.parquet(
                self._events, "append", partitionBy="day"
            )
            partition_dirs = [f"{self._events}/day={row.day}" for row in days]
            logged_events = self.spark.read.schema(self._EVENTS).parquet(
                *partition_dirs
            )
            batch_keys = events.select(*self._SLOT_KEY).distinct()
            # Deduplicate, since a micro-batch retried after a restart appends its events again.
            affected_events = join_lookup(
                logged_events, batch_keys, self._SLOT_KEY, "left_semi"
            ).distinct()
            self._stretches.commit(
                sequences.summarize_low_rating_segments(affected_events), batch_id
            )

    def current(self) -> DataFrame:
        """Refresh the stored alerts up to the latest committed micro-batch and return them."""
        version = self._stretches.latest_version()
        if self._alerts.latest_version() < version:
            self._alerts.commit(
                sequences.find_low_rating_runs(self._stretches.read(version)), version
            )
        return self._alerts.read()
