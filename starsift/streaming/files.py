"""Incrementally ingest review files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from starsift.schemas import LOADED_REVIEW_SCHEMA
from starsift.streaming.job import StreamJob


class ReviewFileLoader(StreamJob):
    """Appends the rows of ``stream_reviews`` to a Parquet table.

    The checkpoint tracks input files and the sink's metadata log tracks output files, so each
    file is loaded exactly once.
    """

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.format("parquet").option(
            "path", f"{self.folder}/reviews"
        )

    def current(self) -> DataFrame:
        return self.spark.read.schema(LOADED_REVIEW_SCHEMA).parquet(
            f"{self.folder}/reviews"
        )
