"""Helpers for building test data."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.schemas import DELIVERY_SCHEMA, REVIEW_COLUMNS, STORED_REVIEW_SCHEMA

HEADER = "\t".join(REVIEW_COLUMNS)

_COMPLETE_REVIEW = {
    "marketplace": "US",
    "customer_id": "c1",
    "review_id": "r1",
    "product_id": "i1",
    "product_parent": "p1",
    "product_title": "Lamp",
    "product_category": "Home",
    "star_rating": 5,
    "helpful_votes": 0,
    "total_votes": 0,
    "vine": "N",
    "verified_purchase": "Y",
    "review_headline": "Good",
    "review_body": "Bright lamp",
    "review_date": date(2024, 1, 1),
    "source_file": "shop.tsv",
}


def make_review(**overrides) -> dict:
    return _COMPLETE_REVIEW | overrides


def timestamp_at(minutes: float) -> datetime:
    return datetime(2024, 1, 1) + timedelta(minutes=minutes)


def make_delivery(delivery_id: int, minutes: float, **overrides) -> dict:
    return make_review(
        delivery_id=delivery_id, delivered_at=timestamp_at(minutes), **overrides
    )


def line(**overrides) -> str:
    values = (make_review(**overrides)[name] for name in REVIEW_COLUMNS)
    return "\t".join("" if value is None else str(value) for value in values)


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_reviews_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, STORED_REVIEW_SCHEMA), STORED_REVIEW_SCHEMA
    )


def make_deliveries_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, DELIVERY_SCHEMA), DELIVERY_SCHEMA
    )


def write_files(folder: Path, files: dict[str, list[str]]) -> str:
    """Write each list of lines to a TSV file with a header row and return the folder path."""
    folder.mkdir(exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_text("\n".join([HEADER, *lines]) + "\n", encoding="utf-8")
    return str(folder)


def read_csv_lines(folder: Path) -> list[str]:
    """Return the lines of all CSV part files under ``folder``, in file path order."""
    part_files = sorted(folder.rglob("part-*.csv"))
    return [
        text
        for path in part_files
        for text in path.read_text(encoding="utf-8").splitlines()
    ]


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }
