"""Versioned Parquet tables with atomic commits.

Each commit is written to a new directory and becomes visible only once Spark writes its success
marker. Readers therefore never see partial writes, and nothing is renamed or deleted. Concurrent
writers are not supported.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starsift.sources import filesystem

NO_VERSION = -1
_VERSION = "commit_version"


class _VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self._spark = spark
        self._path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def latest_version(self, as_of: int | None = None) -> int:
        return max(self.commits(as_of), default=NO_VERSION)

    def commit(self, df: DataFrame, version: int | None = None) -> None:
        """Commit ``df`` as ``version``, which defaults to the next version.

        Commits are idempotent: if a version is committed twice, such as when a micro-batch is
        retried after a restart, readers use the first successful attempt.
        """
        if version is None:
            version = self.latest_version() + 1
        prefix = f"{self._path}/{version:010d}-"
        attempt = len(filesystem.glob(self._spark, f"{prefix}*"))
        columns = [F.col(field.name).cast(field.dataType) for field in self.schema]
        versioned_df = df.select(
            *columns, F.lit(version).cast("bigint").alias(_VERSION)
        )
        versioned_df.write.options(**filesystem.SUCCESS_MARKER_OPTIONS).parquet(
            f"{prefix}{attempt:04d}"
        )

    def commits(self, as_of: int | None = None) -> dict[int, str]:
        """Map each committed version up to ``as_of`` (inclusive) to its directory, oldest first."""
        commit_dirs: dict[int, str] = {}
        for marker in filesystem.glob(
            self._spark, f"{self._path}/*/{filesystem.SUCCESS_MARKER}"
        ):
            commit_dir = marker.rpartition("/")[0]
            version = int(filesystem.base_name(commit_dir).partition("-")[0])
            if as_of is None or version <= as_of:
                commit_dirs.setdefault(version, commit_dir)
        return commit_dirs

    def _load(self, commit_dirs: Iterable[str]) -> DataFrame:
        schema = StructType([*self.schema, StructField(_VERSION, LongType())])
        commit_dirs = list(commit_dirs)
        if not commit_dirs:
            return self._spark.createDataFrame([], schema).limit(0)
        return self._spark.read.schema(schema).parquet(*commit_dirs)


class SnapshotTable(_VersionedTable):
    """A versioned table in which each commit is a full snapshot that replaces the previous one."""

    def read(self, as_of: int | None = None) -> DataFrame:
        return self._load(list(self.commits(as_of).values())[-1:]).drop(_VERSION)


class AppendTable(_VersionedTable):
    """A versioned table in which each commit appends rows."""

    def read(self, as_of: int | None = None) -> DataFrame:
        return self._load(self.commits(as_of).values()).drop(_VERSION)


class KeyedTable(_VersionedTable):
    """A merge-on-read table with one row per key.

    Commits contain only changed keys, so write cost scales with the size of the change. On read,
    ``merge`` combines the commits into one row per key. A compacted snapshot is also written every
    ``COMPACT_EVERY`` commits, which bounds both the directories scanned and the rows read per key.
    """

    COMPACT_EVERY = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, f"{path}/changes", schema)
        self._folded = SnapshotTable(spark, f"{path}/folded", self.schema)
        self._merge = merge

    def commit(self, df: DataFrame, version: int | None = None) -> None:
        """Commit changes and compact if due. ``df`` must already be merged by key."""
        super().commit(df, version)
        if (
            len(self._folders_after(self._folded.latest_version()))
            >= self.COMPACT_EVERY
        ):
            self._folded.commit(self.read(), self.latest_version())

    def read(self, as_of: int | None = None) -> DataFrame:
        snapshots = self._folded.commits(as_of)
        if not snapshots:
            return self.changes(NO_VERSION, as_of)
        base_version = max(snapshots)
        return self._fold(
            [snapshots[base_version], *self._folders_after(base_version, as_of)]
        )

    def changes(self, after_version: int, as_of: int | None = None) -> DataFrame:
        """Return the changes committed after ``after_version``, merged into one row per key."""
        return self._fold(self._folders_after(after_version, as_of))

    def _folders_after(self, after_version: int, as_of: int | None = None) -> list[str]:
        return [
            path
            for version, path in self.commits(as_of).items()
            if version > after_version
        ]

    def _fold(self, commit_dirs: list[str]) -> DataFrame:
        df = self._load(commit_dirs)
        return (self._merge(df) if len(commit_dirs) > 1 else df).select(
            *self.schema.names
        )


def newest_per(*key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a ``KeyedTable`` merge function that keeps all rows from each key's latest commit."""

    def merge(df: DataFrame) -> DataFrame:
        version_rank = F.rank().over(Window.partitionBy(*key).orderBy(F.desc(_VERSION)))
        return df.withColumn("_age", version_rank).filter(F.col("_age") == 1)

    return merge


def summed_per(*key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a ``KeyedTable`` merge function that sums counters per key across commits."""

    def merge(df: DataFrame) -> DataFrame:
        counter_columns = df.drop(*key, _VERSION).columns
        return df.groupBy(*key).agg(
            *(F.sum(name).alias(name) for name in counter_columns)
        )

    return merge
