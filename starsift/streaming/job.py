"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starsift.functions.arrays import first_rows


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and output tables under one ``folder``.

    Restarting a job with the same folder resumes from the checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Transform ``stream`` and return a writer configured with the job's sink."""

    @abstractmethod
    def current(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a micro-batch every ``interval``; if unset, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream).awaitTermination()
        return self.current()


def deduplicate_deliveries(deliveries: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate on ``delivery_id``, returning that column and ``columns``.

    No watermark is set because deliveries may arrive arbitrarily late. The state holds only ids.
    Streaming deduplication has no partial aggregation before its shuffle, so duplicates are first
    reduced map-side; otherwise every copy of a hot key would be shuffled to the same task.
    """
    selected = deliveries.select("delivery_id", *columns)
    pre_deduped = selected.mapInArrow(
        partial(first_rows, key="delivery_id"), selected.schema
    )
    return pre_deduped.dropDuplicates(["delivery_id"])
