"""Replay a batch DataFrame through a streaming job, e.g. for a backfill."""

import math

from pyspark.sql import DataFrame

from starsift.operators.partitioning import shuffles_sized_for
from starsift.sources import filesystem
from starsift.sources.scratch import temporary_folder
from starsift.streaming.job import StreamJob

REPLAY_BATCHES = 3


def replay(job: StreamJob, df: DataFrame, n_batches: int = REPLAY_BATCHES) -> DataFrame:
    """Stream ``df`` through a new job in about ``n_batches`` micro-batches; return its result."""
    spark, n_rows = df.sparkSession, df.count()
    with temporary_folder(spark, "replay") as landing_dir, shuffles_sized_for(
        spark, n_rows
    ):
        df.write.option("maxRecordsPerFile", math.ceil(n_rows / n_batches)).parquet(
            landing_dir
        )
        n_files = len(filesystem.glob(spark, f"{landing_dir}/*.parquet"))
        reader = spark.readStream.option(
            "maxFilesPerTrigger", files_per_batch(n_files, n_batches)
        )
        return job.catch_up(reader.schema(df.schema).parquet(landing_dir))


def files_per_batch(n_files: int, n_batches: int = REPLAY_BATCHES) -> int:
    return max(math.ceil(n_files / n_batches), 1)
