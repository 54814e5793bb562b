import pytest

from starsift.jobs.review_store import ReviewStore
from starsift.jobs.score_store import ScoreStore
from tests.builders import (
    make_deliveries_df,
    make_delivery,
    get_file_mtimes,
    make_review,
    make_reviews_df,
)
from tests.comparison import assert_rows

STORED_REVIEWS = [
    make_review(review_id="twice", star_rating=1, product_parent="old"),
    make_review(review_id="twice", star_rating=2),
    make_review(review_id="kept", star_rating=3),
    make_review(review_id=None, star_rating=4),
]
NEWER_DELIVERIES = [
    make_delivery(5, 20, review_id="twice", star_rating=5, product_parent="moved"),
    make_delivery(6, 20, review_id="new", star_rating=4),
    make_delivery(7, 20, review_id="new", star_rating=None),
    *[make_delivery(8, 20, review_id=None)] * 2,
]
OLDER_DELIVERIES = [
    make_delivery(9, 10, review_id="twice", star_rating=3),
    make_delivery(1, 10, review_id="early"),
]
EXPECTED_MERGED_ROWS = [
    ("twice", 5, 5),
    ("new", None, 7),
    ("early", 5, 1),
    ("kept", 3, None),
    (None, 4, None),
]


def read_store_contents(store: ReviewStore):
    return store.read().select("review_id", "star_rating", "delivery_id")


def remove_last_success_marker(table_dir):
    max(table_dir.rglob("_SUCCESS")).unlink()


def test_late_and_replayed_batches_do_not_overwrite_newer_versions(spark, tmp_path):
    store = ReviewStore(spark, str(tmp_path))
    store.create(make_reviews_df(spark, STORED_REVIEWS))
    store.merge(make_deliveries_df(spark, NEWER_DELIVERIES))
    store.compact()
    store.merge(make_deliveries_df(spark, OLDER_DELIVERIES))
    assert_rows(read_store_contents(store), EXPECTED_MERGED_ROWS)

    mtimes_before = get_file_mtimes(tmp_path)
    store.merge(make_deliveries_df(spark, NEWER_DELIVERIES + OLDER_DELIVERIES))
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert_rows(store.set_aside().select("delivery_id"), [(8,)])


def test_interrupted_merge_leaves_last_committed_version_readable(spark, tmp_path):
    store = ReviewStore(spark, str(tmp_path))
    store.create(make_reviews_df(spark, STORED_REVIEWS))
    store.merge(make_deliveries_df(spark, NEWER_DELIVERIES + OLDER_DELIVERIES))
    remove_last_success_marker(tmp_path / "delivered")
    assert_rows(
        read_store_contents(store),
        [(row["review_id"], row["star_rating"], None) for row in STORED_REVIEWS],
    )

    store.merge(make_deliveries_df(spark, NEWER_DELIVERIES + OLDER_DELIVERIES))
    assert_rows(read_store_contents(store), EXPECTED_MERGED_ROWS)


def test_store_must_be_created_exactly_once(spark, tmp_path):
    store = ReviewStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.merge(make_deliveries_df(spark, NEWER_DELIVERIES))
    store.create(make_reviews_df(spark, STORED_REVIEWS))
    with pytest.raises(FileExistsError):
        store.create(make_reviews_df(spark, STORED_REVIEWS))


def test_recovers_from_failure_between_review_and_totals_commits(spark, tmp_path):
    store = ScoreStore(spark, str(tmp_path))
    store.create(make_reviews_df(spark, STORED_REVIEWS))
    store.merge(make_deliveries_df(spark, OLDER_DELIVERIES))
    store.merge(make_deliveries_df(spark, NEWER_DELIVERIES))
    remove_last_success_marker(tmp_path / "totals")

    restarted = ScoreStore(spark, str(tmp_path))
    for _ in range(2):
        restarted.merge(make_deliveries_df(spark, NEWER_DELIVERIES))
        columns = ("product_parent", "avg_rating", "n_ratings", "n_ratings_before")
        assert_rows(
            restarted.scores().select(*columns),
            [("p1", 4.0, 2, 2), ("moved", 5.0, 1, 0)],
        )
