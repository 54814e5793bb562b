"""Streaming job tests that restart after every micro-batch and replay the last batch."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from starsift.operators.keywords import KeywordScorer
from starsift.operators.vocabulary import Thresholds
from starsift.plans import sql
from starsift.schemas import DELIVERY_SCHEMA
from starsift.sources.review_files import stream_reviews
from starsift.streaming.activity import (
    CustomerSessions,
    LowRatingAlerts,
    TrendingProducts,
)
from starsift.streaming.files import ReviewFileLoader
from starsift.streaming.ratings import DailyRatings, LatestReviews, TopProducts
from starsift.streaming.replay import replay
from starsift.streaming.text import GrowingVocabulary, KeywordVotes
from tests.builders import (
    make_arrow_table,
    timestamp_at,
    make_deliveries_df,
    make_delivery,
    line,
    write_files,
)
from tests.comparison import assert_rows


class StreamHarness:
    """Run a streaming job against files written to a temporary landing directory."""

    def __init__(self, spark, root):
        self._spark, self._root = spark, root
        self._landing = root / "landing"
        self._landing.mkdir()
        self.folder = str(root / "job")

    def send(self, job, *rows):
        if rows:
            file_name = f"{len(list(self._landing.iterdir()))}.parquet"
            pq.write_table(
                make_arrow_table(rows, DELIVERY_SCHEMA), self._landing / file_name
            )
        stream_df = self._spark.readStream.schema(DELIVERY_SCHEMA).parquet(
            str(self._landing)
        )
        return job.catch_up(stream_df)

    def send_and_repeat(self, job, *rows):
        """Process and replay a batch, simulating a crash between output and checkpoint commit."""
        self.send(job, *rows)
        commits_dir = self._root / "job" / "checkpoint" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in commits_dir.glob(f"*{last_batch_id}*"):
            path.unlink()
        return self.send(job)


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def test_replay_runs_multiple_batches(spark, tmp_path):
    deliveries_df = make_deliveries_df(
        spark, [make_delivery(i, i) for i in range(9)]
    ).coalesce(1)
    assert (
        replay(TopProducts(spark, str(tmp_path)), deliveries_df).first().n_ratings == 9
    )
    assert len(list(tmp_path.glob("winners/*/_SUCCESS"))) == 3


def test_each_file_is_loaded_once(spark, tmp_path):
    job = ReviewFileLoader(spark, str(tmp_path / "job"))
    for file_name, n_lines in (("a.tsv", 2), ("b.tsv", 1)):
        input_dir = write_files(tmp_path / "in", {file_name: [line()] * n_lines})
        loaded_df = job.catch_up(stream_reviews(spark, input_dir))
    assert_rows(loaded_df.groupBy("file_name").count(), [("a.tsv", 2), ("b.tsv", 1)])


def test_top_products_are_rescored_when_global_prior_changes(spark, feed):
    job = TopProducts(spark, feed.folder, prior_weight=1)
    assert feed.send(job, make_delivery(1, 0)).first().bayes_rating == 5.0
    top_products_df = feed.send_and_repeat(
        job, make_delivery(2, 0, product_category="Toys", star_rating=1)
    )
    assert_rows(
        top_products_df.select("product_category", "bayes_rating"),
        [("Home", 4.0), ("Toys", 2.0)],
    )


def test_out_of_order_version_does_not_overwrite_latest_review(spark, feed):
    job = LatestReviews(spark, feed.folder)
    latest_delivery = make_delivery(2, 10, star_rating=None)
    feed.send(job, latest_delivery)
    latest_df = feed.send_and_repeat(
        job, latest_delivery, make_delivery(3, 5, star_rating=2), make_delivery(1, 10)
    )
    assert_rows(latest_df, [("r1", 2, timestamp_at(10), "p1", None, 2, 3)])


def test_late_deliveries_are_counted_and_stored_once(spark, feed):
    job = DailyRatings(spark, feed.folder)
    minutes_per_day = 24 * 60
    late_delivery = make_delivery(1, 8 * minutes_per_day, star_rating=1)
    feed.send(job, late_delivery)
    daily_df = feed.send_and_repeat(
        job,
        late_delivery,
        make_delivery(2, 8 * minutes_per_day - 1),
        make_delivery(3, 9 * minutes_per_day),
    )
    assert_rows(daily_df, [("Home", date(2024, 1, 1), 1, 2, 5.0)])
    assert_rows(job.late_deliveries().select("delivery_id"), [(1,), (3,)])


def test_delivery_is_counted_in_every_overlapping_window(spark, feed):
    job = TrendingProducts(spark, feed.folder, window_days=2)
    feed.send(job, make_delivery(1, 24 * 60))
    windows_df = feed.send_and_repeat(
        job, make_delivery(1, 24 * 60), make_delivery(2, 24 * 60 - 1)
    )
    expected = [(date(2023, 12, 31), 1), (date(2024, 1, 1), 2), (date(2024, 1, 2), 1)]
    assert_rows(windows_df.select("window_start", "n_deliveries"), expected)


def test_late_delivery_merges_two_sessions(spark, feed):
    job = CustomerSessions(spark, feed.folder)
    assert (
        feed.send(
            job, make_delivery(1, 0), make_delivery(2, 60), make_delivery(3, 90.001)
        ).count()
        == 3
    )
    sessions_df = feed.send_and_repeat(
        job, make_delivery(4, 30, star_rating=1), make_delivery(2, 60)
    )
    assert_rows(
        sessions_df,
        [
            ("c1", timestamp_at(0), timestamp_at(60), 3, 2),
            ("c1", timestamp_at(90.001), timestamp_at(90.001), 1, 1),
        ],
    )


def test_late_delivery_splits_or_extends_low_rating_streak(spark, feed):
    def make_low_ratings(product_parent, first_id, *minutes):
        return [
            make_delivery(
                first_id + i, minute, product_parent=product_parent, star_rating=1
            )
            for i, minute in enumerate(minutes)
        ]

    job = LowRatingAlerts(spark, feed.folder)
    first_batch = (
        make_low_ratings("split", 10, 0, 70, 500)
        + make_low_ratings("grown", 20, 50, 300)
        + make_low_ratings("quiet", 30, 1, 2, 3)
    )
    assert_rows(
        feed.send(job, *first_batch).select("product_parent"), [("split",), ("quiet",)]
    )

    late_batch = [
        make_delivery(1, 71, product_parent="split"),
        *make_low_ratings("grown", 2, 49),
    ]
    alerts_df = feed.send_and_repeat(job, *late_batch)
    assert_rows(
        alerts_df,
        [
            ("grown", 2, timestamp_at(49), timestamp_at(300), 3),
            ("quiet", 30, timestamp_at(1), timestamp_at(3), 3),
        ],
    )


def test_published_token_ids_never_change(spark, feed, lexicon):
    job = GrowingVocabulary(spark, feed.folder, lexicon, Thresholds(2, 1))
    initial_df = feed.send(job, make_delivery(1, 0, review_body="zebra zebra apple"))
    assert_rows(initial_df, [("zebra", 0, 2, 1)])
    updated_df = feed.send_and_repeat(
        job, make_delivery(2, 0, review_body="apple zebra")
    )
    assert_rows(updated_df, [("zebra", 0, 3, 2), ("apple", 1, 2, 2)])


def test_keyword_votes_deduplicate_deliveries(spark, feed, lexicon):
    scorer = KeywordScorer(
        spark.createDataFrame([("lamp", 1.0)], "word string, idf double")
    )
    job = KeywordVotes(spark, feed.folder, lexicon, scorer)
    feed.send(job, make_delivery(1, 0))
    assert_rows(
        feed.send_and_repeat(job, make_delivery(1, 0), make_delivery(2, 0)),
        [("Home", "lamp", 2)],
    )


def test_alert_batch_processes_only_affected_day_partitions(spark, feed, tmp_path):
    job = LowRatingAlerts(spark, feed.folder)
    minutes_per_day = 24 * 60
    feed.send(
        job,
        *(
            make_delivery(day, day * minutes_per_day, star_rating=1)
            for day in range(25)
        ),
    )
    # Corrupt every event log partition except the fourth day's, so reading any of them fails.
    partition_dirs = sorted(tmp_path.glob("job/events/day=*"))
    for partition_dir in partition_dirs[:3] + partition_dirs[4:]:
        next(partition_dir.glob("*.parquet")).write_text("unreadable")

    alerts_df = feed.send(job, make_delivery(99, 3 * minutes_per_day + 1))
    assert_rows(alerts_df.select("first_delivery_id", "n_low"), [(0, 4), (4, 21)])
    assert pq.read_table(max(tmp_path.glob("job/stretches/changes/*"))).num_rows == 2


@pytest.mark.exhaustive
def test_alert_batch_cost_does_not_grow_with_history(spark, feed, tmp_path):
    job = LowRatingAlerts(spark, feed.folder)
    minutes_per_day = 24 * 60
    for day in range(20):
        feed.send(job, make_delivery(day, day * minutes_per_day, star_rating=1))
        # Corrupt each event log partition except the fourth day's, so rereading it fails.
        if day != 3:
            next(max(tmp_path.glob("job/events/day=*")).glob("*.parquet")).write_text(
                "unreadable"
            )

    alerts_df = feed.send(job, make_delivery(99, 3 * minutes_per_day + 1))
    assert_rows(alerts_df.select("first_delivery_id", "n_low"), [(0, 4), (4, 16)])
    commits = sorted(tmp_path.glob("job/stretches/changes/*"))
    assert [pq.read_table(commit).num_rows for commit in commits] == [1] * 20 + [2]
