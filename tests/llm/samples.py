"""Synthetic text samples for tests."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_WORDS = """the of and to in that was with for on as by at from they which were river morning garden
window letter village market winter mountain teacher kitchen evening station bridge harbor forest
walked opened carried found watched built followed painted crossed remembered quiet narrow bright
old small heavy green early distant warm people children horses stories houses boats
roads""".split()


def make_prose(seed: int, n_words: int = 120) -> str:
    return " ".join(random.Random(seed).choices(_WORDS, k=n_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n\v\f",
    "One",
    "two WORDS",
    "  Ünïcode ÄND 日本語   😀 \x00 \x1c tab\there\r\n",
    "▁ marks▁ ▁▁ <s> </s> <|endoftext|> it's  'll \n\n x ",
    "same " * 300,
    "x" * 5000,
    make_prose(0, 70_000),
]


def extract_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows for the edge-case texts, plus a duplicate row, a duplicate id and null ids."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "One"),
        (5, make_prose(1)),
        (None, make_prose(2)),
        (None, None),
    ]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], *extra_columns: str
) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame with each of ``extra_columns`` set to ``"mine"``.

    The extra columns are used to test for column name collisions.
    """
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    return df.withColumns(dict.fromkeys(extra_columns, F.lit("mine")))
