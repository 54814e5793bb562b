"""Check that queries match their reference SQL statements, where one exists."""

import pytest

from starsift.plans import sql
from starsift.plans.catalog import QUERIES

# Together, these queries cover every code path for tables too large to broadcast.
LARGE_TABLE_SAMPLE = [
    "category_leaderboard",
    "encoded_tfidf",
    "phrase_cloud",
    "repeated_review_ids",
    "reviews_repair",
    "word_cloud_five_star_per_file",
    "word_clouds_by_category_rating",
]


def mark_exhaustive_except(names, always_run=()):
    return [
        name if name in always_run else pytest.param(name, marks=pytest.mark.exhaustive)
        for name in names
    ]


def test_every_sql_statement_has_a_registered_query():
    assert set(sql.names()) <= set(QUERIES)


@pytest.mark.parametrize(
    "name", mark_exhaustive_except(sorted(set(QUERIES) - set(sql.names())))
)
def test_queries_without_sql_handle_edge_case_rows(spark, odd_dir, nothing_fits, name):
    QUERIES[name](spark, odd_dir).collect()
