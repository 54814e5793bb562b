"""Metadata operations on Hadoop-compatible file systems."""

from urllib.parse import unquote

from pyspark.sql import SparkSession

# Spark writes this file to an output directory once all tasks have committed.
SUCCESS_MARKER = "_SUCCESS"

# Write options that enable the success marker even if the cluster config disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def base_name(path: str) -> str:
    return path.rstrip("/").rpartition("/")[2]


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def is_finished(spark: SparkSession, output_dir: str) -> bool:
    """Return whether ``output_dir`` contains the success marker of a completed Spark write."""
    return exists(spark, f"{output_dir}/{SUCCESS_MARKER}")


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Fail fast with ``FileExistsError`` if any output path already exists."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"output already exists: {path}")


def glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = resolve(spark, source)
    if not fs.rename(hadoop_path, resolve(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def touch(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve(spark, path)
    fs.createNewFile(hadoop_path)


def list_partition_folders(
    spark: SparkSession, pattern: str, column: str
) -> dict[str, str]:
    """Map partition values to ``column=value`` directories under paths matching ``pattern``."""
    partition_dirs = glob(spark, f"{pattern}/{column}=*")
    return {
        unquote(base_name(path).removeprefix(f"{column}=")): path
        for path in partition_dirs
    }
