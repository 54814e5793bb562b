"""A versioned review table that supports upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.operators.ordering import first_per_group
from starsift.operators.skew import SkewAwareLookup, join_lookup
from starsift.schemas import DELIVERY_SCHEMA, REVIEW_COLUMNS
from starsift.sources.scratch import stage
from starsift.sources.versioned import (
    NO_VERSION,
    AppendTable,
    KeyedTable,
    SnapshotTable,
)

_RECENCY_COLUMNS = ("delivered_at", "delivery_id")


def latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery for each review id."""
    return first_per_group(
        deliveries, [F.desc(name) for name in _RECENCY_COLUMNS], ["review_id"]
    )


class ReviewStore:
    """A merge-on-read table: a large base snapshot plus the latest delivery per changed review.

    A merge writes only the changed rows, in one commit; only ``compact`` rewrites the base. Reads
    apply the deliveries on top of the base. Version 0 is the initial table, and each merge that
    changes it increments the version.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: Sequence[str] = REVIEW_COLUMNS
    ):
        schema = StructType(
            [DELIVERY_SCHEMA[name] for name in (*columns, *_RECENCY_COLUMNS)]
        )
        self._path = path
        self._base = SnapshotTable(spark, f"{path}/base", schema)
        self._delivered = KeyedTable(
            spark, f"{path}/delivered", schema, latest_deliveries
        )
        self._set_aside = AppendTable(spark, f"{path}/set_aside", schema)

    def create(self, reviews: DataFrame) -> None:
        if self._base.latest_version() != NO_VERSION:
            raise FileExistsError(f"a review store already exists at {self._path}")
        self._base.commit(
            reviews.withColumns(dict.fromkeys(_RECENCY_COLUMNS, F.lit(None))), version=0
        )

    def version(self) -> int:
        return max(self._base.latest_version(), self._delivered.latest_version())

    def merge(self, deliveries: DataFrame) -> None:
        """Upsert deliveries that are newer than the stored row for their review id.

        Duplicate and stale deliveries are ignored, so merges are idempotent and batches may arrive
        out of order. Deliveries with a null review id are quarantined.
        """
        version = self.version()
        if version == NO_VERSION:
            raise FileNotFoundError(f"no review store has been created at {self._path}")
        deliveries = deliveries.select(*self._base.schema.names)
        has_id = F.col("review_id").isNotNull()

        quarantined = deliveries.filter(~has_id).distinct()
        quarantined = stage(
            quarantined.join(self._set_aside.read(), "delivery_id", "left_anti")
        )
        if not quarantined.isEmpty():
            self._set_aside.commit(quarantined)

        stored = self._delivered.read().select(
            "review_id", F.struct(*_RECENCY_COLUMNS).alias("stored")
        )
        upserts = stage(
            latest_deliveries(deliveries.filter(has_id))
            .join(stored, "review_id", "left")
            .filter(
                F.col("stored").isNull()
                | (F.struct(*_RECENCY_COLUMNS) > F.col("stored"))
            )
        )
        if not upserts.isEmpty():
            self._delivered.commit(upserts, version + 1)

    def read(
        self, as_of: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Return the reviews, optionally filtered to the ``review_id`` values in ``only``.

        ``delivery_id`` and ``delivered_at`` are null in initial rows that were never updated.
        """
        base_version = self._base.latest_version(as_of)
        base = self._base.read(as_of)
        changed = self.changes(base_version, as_of)
        if only is not None:
            id_lookup = SkewAwareLookup(only.select("review_id"), ["review_id"])
            base = id_lookup.join(base, "left_semi")
            changed = id_lookup.join(changed, "left_semi")
        if self._delivered.latest_version(as_of) <= base_version:
            return base
        unchanged = join_lookup(
            base, changed.select("review_id"), ["review_id"], "left_anti"
        )
        return changed.unionByName(unchanged)

    def changes(self, after_version: int, as_of: int | None = None) -> DataFrame:
        """Return the latest row for each review delivered after ``after_version``."""
        return self._delivered.changes(after_version, as_of)

    def set_aside(self) -> DataFrame:
        """Return the deduplicated deliveries that were quarantined for a null review id."""
        return self._set_aside.read()

    def compact(self) -> None:
        """Compact all deliveries into a new base snapshot so that reads need only a scan."""
        version = self.version()
        if version > self._base.latest_version():
            self._base.commit(self.read(), version)
