"""Check that sketch estimates stay within their documented error bounds."""

from collections import Counter, defaultdict

import pytest

from starsift.operators.distributions import (
    estimate_reach,
    frequent_terms,
    reach_sketches,
)
from starsift.plans import audience, sql, text
from tests import brute_force
from tests.builders import make_review, make_reviews_df


def test_reach_is_within_five_percent(spark, tables):
    groups = defaultdict(list)
    for row in brute_force.read_rows(tables, "reviews"):
        if row["product_category"] is not None and row["review_date"] is not None:
            category = row["product_category"]
            year = row["review_date"].year
            groups["category_year", category, year].append(row)
            groups["category", category, -1].append(row)
            groups["year", "ALL", year].append(row)
            groups["total", "ALL", -1].append(row)

    result = audience.approx_category_reach(spark, tables).collect()

    assert len(result) == len(groups)
    for *key, n_reviews, est_customers, est_products in result:
        rows = groups[tuple(key)]
        assert n_reviews == len(rows)
        for estimate, column in (
            (est_customers, "customer_id"),
            (est_products, "product_parent"),
        ):
            assert estimate == pytest.approx(
                len({row[column] for row in rows} - {None}), rel=0.05
            )


def test_merges_sketches_from_separate_batches(spark):
    first, second = (
        reach_sketches(
            make_reviews_df(
                spark, [make_review(customer_id=customer) for customer in customers]
            )
        )
        for customers in (["a", "", None], ["a", "b"])
    )
    total = estimate_reach(first.unionByName(second)).filter("level = 'total'").first()
    assert (total.n_reviews, total.est_customers, total.est_products) == (5, 3, 1)


def assert_frequent(result, exact_counts: Counter) -> None:
    total = exact_counts.total()
    estimates = {row.word: row.est_occurrences for row in result}
    assert {row.total_terms for row in result} == {total}
    assert {word for word, n in exact_counts.items() if n >= 0.001 * total} <= set(
        estimates
    )
    for word, estimate in estimates.items():
        assert (
            exact_counts[word] >= 0.0005 * total >= abs(estimate - exact_counts[word])
        )


def test_frequent_terms_are_within_error_bounds(spark, tables):
    exact_counts = Counter(
        t for row in brute_force.read_reviews_with_terms(tables) for t in row["terms"]
    )
    assert_frequent(text.approx_frequent_terms(spark, tables).collect(), exact_counts)


def test_frequent_terms_when_cardinality_exceeds_sketch_capacity(spark):
    documents = [
        [f"rare{i}x{j}" for j in range(500)] + [f"common{j}" for j in range(i % 40)]
        for i in range(400)
    ]
    df = spark.createDataFrame([(terms,) for terms in documents], "terms array<string>")
    exact_counts = Counter(term for terms in documents for term in terms)
    assert_frequent(frequent_terms(df).collect(), exact_counts)
