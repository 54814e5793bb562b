"""Sequential patterns in deliveries: sessions, sliding windows and runs of low ratings.

Each is computed in two stages. Deliveries are first pre-aggregated by key and time bucket, which
spreads a hot key over many tasks and lets a stream recompute only the buckets affected by late
data. Each key's partial aggregates, at most a few per bucket, are then merged in time order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.operators.ordering import top_k
from starsift.operators.scores import drop_incomplete, pooled_mean

SESSION_GAP = "30 minutes"
MAX_LOW_RATING = 2
MIN_RUN_LENGTH = 3

_RUN_BUCKET_DURATION = "5 minutes"


def _time_bucket(duration: str) -> Column:
    return F.window("delivered_at", duration)["start"].alias("slot")


def aggregate_session_buckets(
    deliveries: DataFrame, gap: str = SESSION_GAP
) -> DataFrame:
    """Aggregate activity by customer and time bucket.

    A bucket is no longer than ``gap``, so it never spans two sessions.
    """
    return (
        drop_incomplete(deliveries, ["customer_id"])
        .groupBy("customer_id", _time_bucket(gap))
        .agg(
            F.min("delivered_at").alias("first_at"),
            F.max("delivered_at").alias("last_at"),
            F.count("*").alias("n_deliveries"),
            F.count_if(F.col("star_rating") == 5).alias("n_five_star"),
        )
    )


def sessionize(buckets: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Merge the output of ``aggregate_session_buckets`` into sessions.

    Inactivity longer than ``gap`` starts a new session.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("slot")
    session_expiry = F.lag("last_at").over(customer_window) + F.expr(f"INTERVAL {gap}")
    return (
        buckets.withColumn("starts", F.col("first_at") > session_expiry)
        .withColumn("session", F.count_if("starts").over(customer_window))
        .groupBy("customer_id", "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_deliveries").alias("n_deliveries"),
            F.sum("n_five_star").alias("n_five_star"),
        )
        .drop("session")
    )


def aggregate_daily_product_activity(deliveries: DataFrame) -> DataFrame:
    product_key = ["product_category", "product_parent"]
    return (
        drop_incomplete(deliveries, product_key)
        .groupBy(*product_key, F.to_date("delivered_at").alias("day"))
        .agg(
            F.count("*").alias("n_deliveries"),
            F.count("star_rating").alias("n_ratings"),
            F.sum("star_rating").alias("rating_sum"),
        )
    )


def find_trending_products(
    daily_activity: DataFrame, window_days: int = 7, k: int = 3
) -> DataFrame:
    """Return the top ``k`` products by delivery count per category and sliding window.

    ``daily_activity`` is the output of ``aggregate_daily_product_activity``.
    """
    window_starts = F.sequence(F.date_sub("day", window_days - 1), F.col("day"))
    by = ["window_start", "product_category"]
    window_totals = (
        daily_activity.withColumn("window_start", F.explode(window_starts))
        .groupBy(*by, "product_parent")
        .agg(
            F.sum("n_deliveries").alias("n_deliveries"),
            pooled_mean().alias("avg_rating"),
        )
    )
    top_products = top_k(
        window_totals, [F.desc("n_deliveries"), "product_parent"], k, by
    )
    return top_products.select(
        *by, "position", "product_parent", "n_deliveries", "avg_rating"
    )


def extract_rating_events(deliveries: DataFrame) -> DataFrame:
    return drop_incomplete(deliveries, ["product_parent", "star_rating"]).select(
        "product_parent",
        _time_bucket(_RUN_BUCKET_DURATION),
        "delivered_at",
        "delivery_id",
        (F.col("star_rating") <= MAX_LOW_RATING).alias("is_low"),
    )


def summarize_low_rating_segments(events: DataFrame) -> DataFrame:
    """Aggregate the output of ``extract_rating_events`` into low-rating segments per time bucket.

    Segment 0 starts at the beginning of the bucket, and each non-low rating starts a new segment.
    The first and last segments may continue in other buckets. An inner segment (``is_inner``) is
    kept only if it has at least ``MIN_RUN_LENGTH`` low ratings.
    """
    bucket_window = Window.partitionBy("product_parent", "slot")
    is_low = F.col("is_low")
    segment = F.col("stretch")
    n_breaks = F.count_if(~is_low).over(
        bucket_window.orderBy("delivered_at", "delivery_id")
    )
    return (
        events.withColumn("stretch", n_breaks)
        .groupBy("product_parent", "slot", "stretch")
        .agg(
            F.min(F.when(is_low, F.struct("delivered_at", "delivery_id"))).alias(
                "first_low"
            ),
            F.max(F.when(is_low, F.col("delivered_at"))).alias("last_at"),
            F.count_if(is_low).alias("n_low"),
        )
        .withColumn(
            "is_inner", (segment > 0) & (segment < F.max(segment).over(bucket_window))
        )
        .filter(~F.col("is_inner") | (F.col("n_low") >= MIN_RUN_LENGTH))
    )


def find_low_rating_runs(segments: DataFrame) -> DataFrame:
    """Merge segments across time buckets and return the runs long enough to trigger an alert.

    ``segments`` is the output of ``summarize_low_rating_segments``.
    """
    # Inner segments are already complete, so partition them by bucket to keep them out of the
    # product-wide window partition.
    scoped = segments.withColumn("scope", F.when(F.col("is_inner"), F.col("slot")))
    run_window = Window.partitionBy("product_parent", "scope").orderBy(
        "slot", "stretch"
    )
    return (
        scoped.withColumn("run", F.count_if(F.col("stretch") > 0).over(run_window))
        .groupBy("product_parent", "scope", "run")
        .agg(
            F.min("first_low")["delivery_id"].alias("first_delivery_id"),
            F.min("first_low")["delivered_at"].alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_low").alias("n_low"),
        )
        .filter(F.col("n_low") >= MIN_RUN_LENGTH)
        .drop("scope", "run")
    )
