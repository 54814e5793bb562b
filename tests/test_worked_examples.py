"""Test queries on small synthetic review datasets against hand-calculated results."""

import math
from datetime import date, timedelta

import pytest

from starsift.plans.catalog import QUERIES
from tests import odd_tables
from tests.builders import HEADER, line, make_review
from tests.comparison import assert_rows

JANUARY = date(2020, 1, 15)
DECEMBER = date(2020, 12, 31)
NEW_YEAR = date(2021, 1, 1)
TOYS = {"product_category": "Toys", "source_file": "other.tsv"}


def make_rated_reviews(parent, *ratings, **overrides):
    return [
        make_review(product_parent=parent, star_rating=rating, **overrides)
        for rating in ratings
    ]


def bayesian_average(rating_sum, n_ratings, prior_mean, prior_weight=200):
    return (rating_sum + prior_weight * prior_mean) / (n_ratings + prior_weight)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, reviews=(), **tables):
        tables = {"reviews": reviews, "stop_words": [], "noun_lemmas": [], **tables}
        return QUERIES[name](spark, odd_tables.write(tmp_path, tables))

    return run_query


def test_yearly_ranking_uses_per_year_prior_and_breaks_ties_lexicographically(run):
    rows = make_rated_reviews("a", 5, review_date=DECEMBER) + make_rated_reviews(
        "k", 1, review_date=JANUARY, **TOYS
    )
    rows += make_rated_reviews("9", 4, review_date=NEW_YEAR) + make_rated_reviews(
        "10", 4, review_date=NEW_YEAR
    )
    expected = [
        (2020, "Home", "a", "Lamp", bayesian_average(5, 1, 3), 5.0, 1),
        (2020, "Toys", "k", "Lamp", bayesian_average(1, 1, 3), 1.0, 1),
        (2021, "Home", "10", "Lamp", 4.0, 4.0, 1),
    ]
    assert_rows(run("top_products_by_year", rows), expected)


def test_trusted_ranking_deduplicates_customers_by_latest_date_then_lowest_rating(run):
    rows = make_rated_reviews("a", 1, review_date=JANUARY) + make_rated_reviews(
        "a", 4, 2, review_date=NEW_YEAR
    )
    rows += make_rated_reviews("a", 4, 4, customer_id="c2", verified_purchase="y")
    rows += make_rated_reviews("b", 5, customer_id="c3", verified_purchase="N")
    assert_rows(run("top_products_trusted", rows), [("Home", "a", "Lamp", 3.0, 3.0, 2)])


def test_negative_and_null_votes_add_no_weight(run):
    rows = make_rated_reviews("a", 5, helpful_votes=2) + make_rated_reviews(
        "a", 1, helpful_votes=-4
    )
    rows += make_rated_reviews("b", 2, helpful_votes=None)
    expected = [("Home", "a", "Lamp", bayesian_average(16, 4, 18 / 5), 4.0, 4, 2)]
    assert_rows(run("top_products_helpfulness_weighted", rows), expected)


def test_parent_scores_merge_titles_and_rank_ties_equally(run):
    rows = make_rated_reviews("a", 5, product_title="b") + make_rated_reviews(
        "a", 3, product_title="B"
    )
    rows += make_rated_reviews("b", 4, 4) + make_rated_reviews("c", 1)
    expected = [
        ("Home", "a", "B", 2, bayesian_average(8, 2, 3.4), 4.0, 2, 1),
        ("Home", "b", "Lamp", 1, bayesian_average(8, 2, 3.4), 4.0, 2, 1),
        ("Home", "c", "Lamp", 1, bayesian_average(1, 1, 3.4), 1.0, 1, 3),
    ]
    assert_rows(run("parent_scores_merged_titles", rows), expected)


def test_leaderboard_top_and_bottom_use_same_tiebreaker(run):
    rows = [row for parent in "abcdefghij" for row in make_rated_reviews(parent, 3)]
    rows += (
        make_rated_reviews("y", 1)
        + make_rated_reviews("z", 5)
        + make_rated_reviews("k", 1, **TOYS)
    )
    leaderboard_df = run("category_leaderboard", rows).filter(
        "product_category = 'Home'"
    )
    ranked_rows = leaderboard_df.orderBy("side", "position").collect()
    assert (
        "".join(row.product_parent for row in ranked_rows)
        == "zabcdefghi" + "yabcdefghi"
    )
    assert ranked_rows[0].bayes_rating == pytest.approx(bayesian_average(5, 1, 3))


def test_file_prior_requires_fewer_non_null_columns(run):
    rows = (
        make_rated_reviews("a", 5)
        + make_rated_reviews("a", 1, customer_id=None)
        + make_rated_reviews(None, 2, **TOYS)
    )
    expected = [
        ("all", "ALL", 1, 5.0),
        ("category", "Home", 1, 5.0),
        ("file", "shop.tsv", 2, 3.0),
    ]
    assert_rows(run("rating_priors", rows), expected)


def test_prior_weight_fit_requires_between_product_variance(run):
    rows = (
        make_rated_reviews("a", 1, 3)
        + make_rated_reviews("b", 3, 5)
        + make_rated_reviews("k", 4, **TOYS)
    )
    rows += make_rated_reviews(
        "x", 1, 3, product_category="Books"
    ) + make_rated_reviews("y", 1, 3, product_category="Books")
    expected = [
        ("Home", 2, 4, 3.0, 2.0, 2.0),
        ("Books", 2, 4, 2.0, 2.0, None),
        ("Toys", 1, 1, 4.0, None, None),
    ]
    assert_rows(run("prior_weight_fit", rows), expected)


# The prior mean is 57 / 20. Only "few" meets the minimum average, exactly at the threshold.
COMPETING_PRODUCT_REVIEWS = (
    make_rated_reviews("many", *[4] * 10)
    + make_rated_reviews("few", 5, 4)
    + make_rated_reviews("k", *[1] * 8, **TOYS)
)


def test_min_average_changes_top_product_in_two_variants(run):
    expected = [
        (
            "global_prior",
            "Home",
            "many",
            "Lamp",
            bayesian_average(40, 10, 2.85),
            4.0,
            10,
            1,
        ),
        ("global_prior", "Toys", "k", "Lamp", bayesian_average(8, 8, 2.85), 1.0, 8, 1),
        ("min_average", "Home", "few", "Lamp", bayesian_average(9, 2, 2.85), 4.5, 2, 2),
        (
            "per_file",
            "shop.tsv",
            "few",
            "Lamp",
            bayesian_average(9, 2, 49 / 12),
            4.5,
            2,
            2,
        ),
    ]
    assert_rows(run("ranking_variants_compare", COMPETING_PRODUCT_REVIEWS), expected)


def test_min_average_does_not_affect_prior_in_parameter_sweep(run):
    top_products = [
        (False, "Home", "many", 40, 10, 2),
        (False, "Toys", "k", 8, 8, 1),
        (True, "Home", "few", 9, 2, 1),
    ]
    expected = [
        (
            weight,
            *keys,
            "Lamp",
            bayesian_average(rating_sum, n, 2.85, weight),
            rating_sum / n,
            n,
            n_candidates,
        )
        for weight in (10, 50, 200, 1000)
        for *keys, rating_sum, n, n_candidates in top_products
    ]
    assert_rows(run("ranking_parameter_sweep", COMPETING_PRODUCT_REVIEWS), expected)


def test_rolling_average_excludes_ratings_after_twelve_months(run):
    rows = make_rated_reviews("a", 1, review_date=JANUARY) + make_rated_reviews(
        "a", 3, review_date=DECEMBER
    )
    rows += make_rated_reviews("a", 5, 3, review_date=NEW_YEAR)
    expected = [
        (date(2020, 1, 1), 1, 1, bayesian_average(1, 1, 3), 1.0),
        (date(2020, 12, 1), 1, 2, bayesian_average(4, 2, 3), 2.0),
        (NEW_YEAR, 2, 4, 3.0, 11 / 3),
    ]
    assert_rows(
        run("product_score_history", rows),
        [("Home", "a", "Lamp", *row) for row in expected],
    )


def test_completeness_counts_column_as_sole_cause_only_if_no_other_is_null(run):
    rows = (
        make_rated_reviews("a", None)
        + make_rated_reviews(None, None)
        + make_rated_reviews("", 5)
    )
    counts = run("review_completeness", rows).collect()
    expected = [("star_rating", 3, 2, 2, 1), ("product_parent", 3, 2, 1, 0)]
    assert len(counts) == 8
    assert_rows([row[1:] for row in counts if row.n_null], expected)


def test_duplicates_across_files_count_as_one_version(run):
    rows = (
        make_rated_reviews("a", 2, 2, 5)
        + make_rated_reviews("a", 2, source_file="b.tsv")
        + make_rated_reviews("a", 1, review_id="one")
    )
    rows += make_rated_reviews("a", None, None, review_id="r2") + make_rated_reviews(
        "a", 1, 1, review_id=None
    )
    expected = [("r1", 4, 2, 2, 2, 5), ("r2", 2, 1, 1, None, None)]
    assert_rows(run("repeated_review_ids", rows), expected)


def test_invalid_ratings_are_counted_separately_but_included_in_average(run):
    rows = make_rated_reviews("a", 1, 9, review_date=JANUARY) + make_rated_reviews(
        "a", None, review_date=NEW_YEAR
    )
    rows += make_rated_reviews("a", 5, review_date=None)
    stats_2020 = (2020, 2, 1, 0, 0, 0, 0, 1, 5.0)
    stats_2021 = (2021, 1, 0, 0, 0, 0, 0, 1, None)
    overall_stats = (-1, 3, 1, 0, 0, 0, 0, 2, 5.0)
    expected = [("category", "Home", *overall_stats), ("total", "ALL", *overall_stats)]
    for year_stats in (stats_2020, stats_2021):
        expected += [
            ("category_year", "Home", *year_stats),
            ("year", "ALL", *year_stats),
        ]
    assert_rows(run("rating_distribution", rows), expected)


def test_customer_profiles_handle_ties_and_nulls(run):
    null_fields = dict.fromkeys(
        ["product_category", "review_date", "verified_purchase"]
    )
    rows = make_rated_reviews("k", 2, review_date=JANUARY, **TOYS) + make_rated_reviews(
        "a", 5, review_date=NEW_YEAR
    )
    rows += make_rated_reviews(
        None, None, customer_id="c2", **null_fields
    ) + make_rated_reviews("a", 1, customer_id=None)
    expected = [
        ("c1", 2, 2, 2, 3.5, JANUARY, NEW_YEAR, "Home"),
        ("c2", 1, 0, 0, *[None] * 4),
    ]
    assert_rows(run("customer_profiles", rows), expected)


def test_helpfulness_ties_are_broken_by_vote_count(run):
    votes = [
        ("a", 4, 1, 1),
        ("b", 4, 3, 4),
        ("c", 5, 9, 8),
        ("d", 3, 0, 1),
        ("e", 1, 0, 0),
    ]
    columns = ["review_id", "star_rating", "helpful_votes", "total_votes"]
    rows = [make_review(**dict(zip(columns, values))) for values in votes]
    expected = [
        ("p1", "favourable", "b", 4, 3, 4, 2 / 3),
        ("p1", "critical", "d", 3, 0, 1, 1 / 3),
    ]
    assert_rows(run("most_helpful_reviews", rows), expected)


def test_invited_rating_gap_weights_matched_products_equally(run):
    rows = (
        make_rated_reviews("a", 5, 5, 5, vine="y")
        + make_rated_reviews("a", 2)
        + make_rated_reviews("a", 1, vine=None)
    )
    rows += (
        make_rated_reviews("b", 3, vine="Y")
        + make_rated_reviews("b", 4, 2)
        + make_rated_reviews("c", 1, vine="Y")
    )
    assert_rows(run("invited_rating_gap", rows), [("Home", 2, 4, 3, 4.0, 2.5)])


def test_burst_detection_boundary_conditions(run):
    rows, histories = [], {"just": (30, 30, 5), "busy": (31, 30, 5), "old": (31, 31, 5)}
    for parent, (n_before, days_ago, n_today) in (
        histories | {"few": (0, 1, 4)}
    ).items():
        rows += make_rated_reviews(
            parent, *[1] * n_before, review_date=NEW_YEAR - timedelta(days_ago)
        )
        rows += make_rated_reviews(
            parent, *[5] * n_today, review_date=NEW_YEAR, verified_purchase=None
        )
    bursts = [
        row
        for row in run("review_bursts", rows).collect()
        if row.review_date == NEW_YEAR
    ]
    assert_rows(
        bursts, [("just", NEW_YEAR, 5, 30, 5, 0), ("old", NEW_YEAR, 5, 0, 5, 0)]
    )


def make_archived_lines(file_name, lines):
    return [
        {"file_name": file_name, "line_no": line_no, "line": text}
        for line_no, text in enumerate(lines, 1)
    ]


def test_file_catalog_counts_usable_reviews_per_job_type(run):
    file_name = "shop_reviews_us_Garden_Tools_v1_00.tsv"
    lines = [HEADER, line(), line(customer_id=None), line(product_title=None)]
    tables = {
        "review_lines": make_archived_lines(file_name, lines)
        + make_archived_lines("Shop_x", [HEADER])
    }
    expected = [
        (file_name, True, "Garden_Tools", "Garden", 4, 3, 3, 2, 1),
        ("Shop_x", False, None, None, 1, 0, 0, 0, 0),
    ]
    assert_rows(run("review_file_catalog", **tables), expected)


def test_invalid_line_reports_first_failed_validation_rule(run):
    invalid_lines = {
        "repeated_header": HEADER,
        "field_count": line(review_body="a\tb", star_rating=None),
        "open_quote": line(product_title='"Lamp', star_rating=None),
        "missing_value": line(review_id=None, star_rating=9),
        "bad_rating": line(star_rating=" 5", review_date="soon"),
        "bad_date": line(review_date="2023-02-29", helpful_votes=1),
        "bad_votes": line(helpful_votes=1),
    }
    lines = make_archived_lines(
        "a.tsv", [HEADER, line(), line(), *invalid_lines.values()]
    )
    errors_df = run("review_lines_validate", review_lines=lines)
    assert_rows(errors_df.select("reason", "line"), invalid_lines.items())


def make_text_review(review_id, parent, rating, year, body, **overrides):
    overrides |= {
        "review_id": review_id,
        "review_date": date(year, 1, 1),
        "review_body": body,
    }
    return make_review(product_parent=parent, star_rating=rating, **overrides)


# 102 reviews. Term count / document frequency: red 501 / 51, lamp 1000 / 100, dim 1500 / 50.
CORPUS = [
    *(
        make_text_review(f"h{n:02d}", "a", 5, 2020, "red " * 10 + "lamp " * 10)
        for n in range(50)
    ),
    *(
        make_text_review(f"t{n:02d}", "k", 1, 2021, "lamp " * 10 + "dim " * 30, **TOYS)
        for n in range(50)
    ),
    make_text_review("z", "b", 3, 2023, "red unicorn"),
    make_text_review("n", "b", 3, 2023, None),
]


def make_expected_examples(word, category, doc_freq, *reviews):
    idf = math.log(102 / doc_freq)
    return [
        (word, category, rank, review_id, tf * idf)
        for rank, (review_id, tf) in enumerate(reviews, 1)
    ]


EXPECTED_TEXT_RESULTS = {
    "phrase_cloud": [
        (1, "lamp lamp", 100),
        (2, "dim dim", 50),
        (3, "lamp dim", 50),
        (4, "red lamp", 50),
        (5, "red red", 50),
    ],
    "term_ratings": [
        ("Home", "red", 51, 253 / 51, 256 / 52, bayesian_average(253, 51, 256 / 52)),
        ("Home", "lamp", 50, 5.0, 256 / 52, bayesian_average(250, 50, 256 / 52)),
        ("Toys", "lamp", 50, 1.0, 1.0, 1.0),
        ("Toys", "dim", 50, 1.0, 1.0, 1.0),
    ],
    "category_distinctive_terms": [
        ("Home", 1, "red", 51, 0, 51 * 51 / 52),
        ("Home", 2, "lamp", 50, 50, 50 / 52),
        ("Toys", 1, "dim", 50, 0, 53.0),
        ("Toys", 2, "lamp", 50, 50, 53 / 51),
    ],
    "vocabulary_threshold_sweep": [
        *(
            (min_count, min_docs, 3, 3001, 3001 / 3002, 1)
            for min_count in (20, 100, 500)
            for min_docs in (5, 50)
        ),
        *((min_count, 100, 1, 1000, 1000 / 3002, 2) for min_count in (20, 100, 500)),
        *((2500, min_docs, 0, 0, 0.0, 102) for min_docs in (5, 50, 100)),
    ],
    "vocabulary_coverage": [
        ("Home", 2020, 50, 1000, 500, 0, "red"),
        ("Toys", 2021, 50, 2000, 1500, 0, "dim"),
        ("Home", 2023, 2, 2, 2, 2, "red"),
    ],
    "winner_keywords": [
        ("Home", "a", "Lamp", 3.4, 1, "lamp", 50),
        ("Home", "a", "Lamp", 3.4, 2, "red", 50),
        ("Toys", "k", "Lamp", 2.6, 1, "dim", 50),
        ("Toys", "k", "Lamp", 2.6, 2, "lamp", 50),
    ],
    "product_pros_and_cons": [
        ("a", "pros", 1, "lamp", 50),
        ("a", "pros", 2, "red", 50),
        ("k", "cons", 1, "dim", 50),
        ("k", "cons", 2, "lamp", 50),
    ],
    "keyword_trends": [
        (2020, "red", 50, 1.0, None),
        (2020, "lamp", 50, 1.0, None),
        (2021, "lamp", 50, 1.0, 1.0),
        (2021, "dim", 50, 1.0, 0.0),
        (2023, "red", 1, 0.5, None),
    ],
    "keyword_pairs": [
        ("dim", "lamp", 50, 50, 100, 1.02),
        ("lamp", "red", 50, 100, 51, 1.0),
    ],
    "keyword_example_reviews": [
        *make_expected_examples(
            "red", "Home", 51, ("z", 1), ("h00", 0.5), ("h01", 0.5)
        ),
        *make_expected_examples(
            "lamp", "Home", 100, ("h00", 0.5), ("h01", 0.5), ("h02", 0.5)
        ),
        *make_expected_examples(
            "lamp", "Toys", 100, ("t00", 0.25), ("t01", 0.25), ("t02", 0.25)
        ),
        *make_expected_examples(
            "dim", "Toys", 50, ("t00", 0.75), ("t01", 0.75), ("t02", 0.75)
        ),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_TEXT_RESULTS)
def test_text_reports_on_three_word_corpus(run, name):
    saved_vocab = [{"word": "lamp", "token_id": 0}]
    assert_rows(
        run(name, CORPUS, saved_vocabulary=saved_vocab), EXPECTED_TEXT_RESULTS[name]
    )
