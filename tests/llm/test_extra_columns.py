"""Test that operators preserve extra input columns, even when names collide with internal ones.

All texts and hosts here are synthetic.
"""

import pytest
from pyspark.sql import functions as F

from starsift.llm.decontamination import SearchConfig, drop_contaminated
from starsift.llm.line_dedup import remove_repeated_lines
from starsift.llm.mixing import MixtureConfig, mix_sources
from starsift.llm.quality import filter_by_quality
from starsift.llm.simhash import drop_near_duplicates
from starsift.llm.tables import SCHEMAS
from starsift.llm.token_counts import count_tokens
from starsift.llm.url_filter import evaluate_pages
from starsift.sources.scratch import stage
from tests.llm.samples import make_prose

INTERNAL_COLUMN_NAMES = """
    _salt Key _key ROW place group fingerprint firsts position hash record found leaf quota
    server judged count target
""".split()
EXTRA_COLUMN_NAMES = [*INTERNAL_COLUMN_NAMES, "text.length", "two words", "back`tick"]
N_DOCUMENTS = 6


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (n, make_prose(n), "en", "web", "http://a.net/", "") for n in range(N_DOCUMENTS)
    ]
    schema = "doc_id bigint, text string, lang string, source string, url string, html string"
    extra_columns = [F.lit(name).alias(name) for name in EXTRA_COLUMN_NAMES]
    headers = F.create_map(F.lit("etag"), F.col("doc_id")).alias("headers")
    return stage(
        spark.createDataFrame(rows, schema).select("*", *extra_columns, headers)
    )


@pytest.fixture
def operators(spark, pieces):
    benchmark = spark.createDataFrame(
        [(1, "zzz yyy"), (2, "xxx www")], SCHEMAS["benchmark"]
    )
    seeds = spark.createDataFrame(
        [("a.net", True)], "domain string, is_trusted boolean"
    )
    return {
        "mixing": lambda docs: mix_sources(docs, MixtureConfig()),
        "line_dedup": remove_repeated_lines,
        "url_filter": lambda docs: evaluate_pages(docs, seeds),
        "quality": lambda docs: filter_by_quality(docs, pieces),
        "simhash": drop_near_duplicates,
        "token_counts": lambda docs: count_tokens(docs, pieces),
        "decontamination": lambda docs: drop_contaminated(
            docs, benchmark, SearchConfig(block_bytes=50)
        ),
    }


@pytest.mark.parametrize(
    "operator",
    [
        "mixing",
        "line_dedup",
        "url_filter",
        "quality",
        "simhash",
        "token_counts",
        "decontamination",
    ],
)
def test_preserves_extra_columns_without_broadcast(
    docs, operators, operator, nothing_fits
):
    rows = operators[operator](docs).collect()
    assert sorted(row.doc_id for row in rows) == list(range(N_DOCUMENTS))
    for row in rows:
        assert [row[name] for name in EXTRA_COLUMN_NAMES] == EXTRA_COLUMN_NAMES
        assert row.headers == {"etag": row.doc_id}
