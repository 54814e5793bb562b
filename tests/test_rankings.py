from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starsift.functions.ratings import bayesian_average
from starsift.jobs.top_products import rank_categories, rank_files
from starsift.operators import history, rankings, scores
from starsift.operators.bias import bias_adjusted_ratings
from starsift.schemas import PRODUCT_KEY, REQUIRED_COLUMNS, SCORE_COLUMNS, SCORE_SCHEMA
from starsift.sources.csv_files import read_parts
from starsift.sources.tables import read_table
from tests.builders import (
    read_csv_lines,
    get_file_mtimes,
    line,
    make_review,
    make_reviews_df,
    write_files,
)
from tests.comparison import assert_rows

# Category, parent, title and ratings. The mean of all ratings is 89 / 28.
PRODUCTS = [
    ("A", "p1", "solo", [5]),
    ("A", "p2", "popular", [5] * 4 + [4] * 6),
    ("B", "p3", "twin-a", [5, 5]),
    ("B", "p4", "twin-b", [5, 5]),
    ("B", "p3", "renamed", [1]),
    ("C", "p5", "poor", [1] * 10),
    ("D", "p6", "edge", [5, 4]),
]


@pytest.fixture
def reviews(spark):
    rows = [
        make_review(**dict(zip(PRODUCT_KEY, key)), star_rating=rating)
        for *key, ratings in PRODUCTS
        for rating in ratings
    ]
    file_name = F.format_string("shop_reviews_us_%s_v1_00.tsv", "product_category")
    return make_reviews_df(spark, rows).withColumn("file_name", file_name)


def titles_and_scores(top_df) -> dict[str, float]:
    return {row.product_title: round(row.bayes_rating, 6) for row in top_df.collect()}


def test_many_good_ratings_outrank_one_perfect_rating(reviews):
    top_df = rankings.top_products(reviews, prior_weight=2)
    expected = {
        "popular": 4.196429,
        "twin-a": 4.089286,
        "poor": 1.363095,
        "edge": 3.839286,
    }
    assert titles_and_scores(top_df) == expected


def test_min_average_is_inclusive_and_does_not_affect_prior(reviews):
    top_df = rankings.top_products(reviews, prior_weight=2, min_average=4.5)
    assert titles_and_scores(top_df) == {
        "solo": 3.785714,
        "twin-a": 4.089286,
        "edge": 3.839286,
    }


def test_per_file_ranking_keeps_ties_and_allows_null_dates(reviews):
    undated_df = reviews.withColumn("review_date", F.lit(None).cast("date"))
    top_df = rankings.top_products_per_file(undated_df, prior_weight=2)
    expected = {"solo": 4.636364, "twin-a": 4.6, "twin-b": 4.6, "edge": 4.5}
    assert titles_and_scores(top_df) == expected
    assert rankings.top_products(undated_df).collect() == []


def test_lower_prior_favours_product_with_more_ratings(spark):
    products = [("few", 263, 1259), ("many", 690, 3126)]
    totals = spark.createDataFrame(
        [
            (*product, prior)
            for product in products
            for prior in (4.176980834483, 3.763162657776)
        ],
        "name string, n_ratings bigint, rating_sum bigint, prior double",
    )
    results = [row.bayes_rating for row in scores.with_scores(totals).collect()]
    assert results == pytest.approx([4.523534, 4.344779, 4.451007, 4.358014], abs=1e-6)


def test_score_equals_average_when_prior_weight_is_zero(reviews):
    for row in scores.score_products(reviews, prior_weight=0).collect():
        assert row.bayes_rating == pytest.approx(row.avg_rating)


def test_rejects_negative_prior_weight(spark):
    with pytest.raises(ValueError, match="negative"):
        bayesian_average(F.lit(4.0), F.lit(1), F.lit(3.0), prior_weight=-1)


def test_prior_shift_alone_can_change_category_leader(spark):
    january = date(2024, 1, 5)
    february = date(2024, 2, 5)
    rows = [
        make_review(product_parent="few", review_date=january),
        *[make_review(product_parent="many", star_rating=4, review_date=january)] * 10,
        make_review(product_parent="other", star_rating=1, review_date=february),
        *[make_review(product_category="Toys", star_rating=1, review_date=february)]
        * 30,
    ]
    leaders = history.compute_leader_history(
        make_reviews_df(spark, rows), prior_weight=2
    )
    home_leaders = leaders.where("product_category = 'Home'").orderBy("month_start")
    assert [(row.product_parent, row.changed) for row in home_leaders.collect()] == [
        ("few", True),
        ("many", True),
    ]


def test_bias_adjustment_matches_pandas_reference(spark, odd_dir):
    pdf = pd.read_parquet(f"{odd_dir}/reviews.parquet").dropna(
        subset=list(REQUIRED_COLUMNS)
    )
    prior = pdf.star_rating.mean()
    product_keys = [pdf[name] for name in PRODUCT_KEY]

    def estimate_offsets(other_offsets, key, prior_weight):
        groups = (pdf.star_rating - prior - other_offsets).groupby(key)
        return groups.transform("sum") / (groups.transform("size") + prior_weight)

    customer_offsets = np.zeros(len(pdf))
    for _ in range(10):
        product_offsets = estimate_offsets(customer_offsets, product_keys, 200)
        customer_offsets = estimate_offsets(product_offsets, pdf.customer_id, 10)
    expected = (prior + product_offsets).groupby(product_keys).first()

    result = bias_adjusted_ratings(read_table(spark, odd_dir, "reviews"))
    assert_rows(
        result.select(*PRODUCT_KEY, "adjusted_rating"),
        [(*key, rating) for key, rating in expected.items()],
    )


def test_job_writes_single_csv_that_round_trips(spark, tmp_path):
    titles = {"Home": ' Disk 5", Black\\White – Grün ', "Toys": "Kite"}
    lines = [
        line(product_category=name, product_title=title)
        for name, title in titles.items()
    ]
    output_dir = tmp_path / "winners"

    top_df = rank_categories(
        spark, write_files(tmp_path / "in", {"a.tsv": lines}), str(output_dir)
    )

    assert len(list(output_dir.glob("*.csv"))) == 1
    assert read_csv_lines(output_dir)[0] == ",".join(SCORE_COLUMNS)
    assert_rows(top_df.select("product_category", "product_title"), titles.items())
    assert_rows(
        read_parts(spark, str(output_dir), SCORE_SCHEMA, header=True), top_df.collect()
    )


@pytest.mark.parametrize("job", [rank_categories, rank_files])
def test_existing_output_is_not_overwritten(spark, tmp_path, job):
    input_dir = write_files(tmp_path / "in", {"shop.tsv": [line()]})
    output_dir = write_files(tmp_path / "out", {"earlier.csv": []})
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(FileExistsError):
        job(spark, input_dir, output_dir)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_skips_files_with_non_matching_names(spark, tmp_path):
    names = [
        "shop_reviews_us_Pet_Food_v1_00.tsv",
        "shop_reviews_us_Pet_Food_v1_01.tsv",
        "shop.tsv",
    ]
    input_dir = write_files(tmp_path / "in", dict.fromkeys(names, [line()]))
    # Deliberately corrupt gzip file: reading it would fail the job.
    (tmp_path / "in" / "partner.tsv.gz").write_bytes(b"not gzip")

    top_df = rank_files(spark, input_dir, str(tmp_path / "out"))

    categories = ["Pet_Food", "Pet_Food", None]
    assert_rows(top_df.select("file_name", "product_category"), zip(names, categories))
    assert read_csv_lines(tmp_path / "out")[:2] == [
        ",".join(SCORE_COLUMNS),
        ",p1,Lamp,5.0,5.0,1",
    ]
