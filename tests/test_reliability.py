import math
from datetime import date

import numpy as np
import pytest

from starsift.jobs.repair import fill_product_gaps, repair_reviews
from starsift.operators.reliability import backtest, compute_win_probabilities
from starsift.operators.scores import drop_incomplete
from starsift.plans.inputs import read_stored_reviews
from starsift.plans.rankings import winner_confidence
from starsift.schemas import STORED_REVIEW_SCHEMA
from tests.builders import make_review, make_reviews_df
from tests.comparison import assert_rows


def make_rated_reviews(parent, *ratings, **overrides):
    return [
        make_review(product_parent=parent, star_rating=stars, **overrides)
        for stars in ratings
    ]


def test_backtest_predicts_from_earlier_years_only(spark):
    train_date = date(2019, 12, 31)
    test_date = date(2021, 1, 1)
    rows = make_rated_reviews(
        "lamp", 5, 5, review_date=train_date
    ) + make_rated_reviews("lamp", 3, 5, None, review_date=test_date)
    rows += make_rated_reviews(
        "kite", 1, 1, review_date=train_date, product_category="Toys"
    )
    rows += make_rated_reviews("new", 1, 1, 1, review_date=test_date)
    # The prior is 3 and the lamp's average is 5, so a prior weight of 2 gives a score of 4.
    expected = (2021, "Home", 2, 1, 3, 1.0, math.sqrt(2), math.sqrt(2))
    assert_rows(backtest(make_reviews_df(spark, rows), prior_weight=2), [expected])


def test_win_probabilities_for_low_and_high_variance_scores_match_closed_form(spark):
    rows = make_rated_reviews("sure", *[3, 5] * 10_000) + make_rated_reviews(
        "unsure", 5
    )
    rows += make_rated_reviews("alone", 3, product_category="Toys")
    probabilities = compute_win_probabilities(
        make_reviews_df(spark, rows), prior_weight=1
    )
    # The prior is 4 and the variance is 1, so the scores are 4 and 4.5.
    z_score = 0.5 / math.sqrt(1 / 2 + 1 / 20_001)
    expected_p = math.erfc(z_score / math.sqrt(2)) / 2
    actual = dict(probabilities.select("product_parent", "p_best").collect())
    assert actual.pop("alone") == 1
    assert actual == pytest.approx(
        {"sure": expected_p, "unsure": 1 - expected_p}, abs=1e-3
    )


def test_equal_ratings_give_equal_win_probabilities(spark):
    rows = (
        make_rated_reviews("a", 4)
        + make_rated_reviews("b", *[4] * 500)
        + make_rated_reviews("c", 4)
        + make_rated_reviews("d", 4, 4)
    )
    assert_rows(
        compute_win_probabilities(make_reviews_df(spark, rows)).select("p_best"),
        [(0.25,)] * 4,
    )


def test_win_probabilities_match_monte_carlo_simulation(spark, data_dir):
    variance = (
        drop_incomplete(read_stored_reviews(spark, data_dir))
        .toPandas()
        .star_rating.var(ddof=0)
    )
    rng, n_draws = np.random.default_rng(0), 200_000
    for _, candidates in (
        winner_confidence(spark, data_dir).toPandas().groupby("product_category")
    ):
        candidates = candidates.sort_values(["product_parent", "product_title"])
        posterior_std = np.sqrt(variance / (candidates.n_ratings + 200))
        winners = rng.normal(
            candidates.bayes_rating, posterior_std, (n_draws, len(candidates))
        ).argmax(axis=1)
        win_rates = np.bincount(winners, minlength=len(candidates)) / n_draws
        assert candidates.p_best.tolist() == pytest.approx(win_rates, abs=0.005)
        assert candidates.p_best.sum() == pytest.approx(1)


def test_nulls_are_imputed_with_per_product_mode(spark, tmp_path):
    inputs = [
        ("i1", "b", "Lamp"),
        ("i1", "a", " "),
        ("i1", None, " "),
        ("i1", None, None),
    ]
    inputs += [("i2", None, "Kite"), (None, None, None), (None, "z", "Other")]
    rows = [
        make_review(product_id=i, product_parent=p, product_title=t)
        for i, p, t in inputs
    ]
    repaired = repair_reviews(make_reviews_df(spark, rows), f"{tmp_path}/repaired")

    expected = [("i1", "a", " ", 1), ("i1", "a", " ", 2)]
    expected += [(*row, 0) for row in inputs[:2] + inputs[4:]]
    columns = ["product_id", "product_parent", "product_title", "n_filled"]
    assert_rows(repaired.select(columns), expected)
    assert repaired.columns[:-1] == STORED_REVIEW_SCHEMA.names
    assert fill_product_gaps(repaired).where("n_filled > 0").isEmpty()
