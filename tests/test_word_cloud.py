import math
import shutil

import numpy as np
import pytest

from starsift.jobs import word_cloud
from starsift.jobs.word_cloud import (
    ENCODED,
    IDF,
    STAGES,
    VOCABULARY,
    VOTES,
    WordCloudRun,
)
from starsift.operators import keyword_reports
from starsift.operators.centrality import word_centrality
from starsift.operators.documents import ALL_RATINGS
from starsift.operators.keywords import KeywordScorer
from starsift.operators.vocabulary import Thresholds, build_vocabulary
from tests.builders import (
    read_csv_lines,
    get_file_mtimes,
    line,
    make_review,
    make_reviews_df,
    write_files,
)
from tests.comparison import assert_rows

BODIES = {
    "r1": "Great books, great story!",
    "r2": "The book does work; batteries last.",
    "r3": "Battery died. Bad battery, bad book",
    "r4": "It is ok",
    "r5": "Well-made mp3 Straße STRASSE story does",
}
LINES = [
    line(review_id=review_id, review_body=body) for review_id, body in BODIES.items()
]
MIN_TWO_THRESHOLDS = Thresholds(min_occurrences=2, min_documents=2)
EXPECTED_WEIGHTS = [(1, "book", 3), (2, "battery", 2), (3, "doe", 2), (4, "story", 2)]


@pytest.fixture
def documents(spark, lexicon):
    return lexicon.terms(
        make_reviews_df(
            spark, [make_review(review_body=body) for body in BODIES.values()]
        )
    )


@pytest.fixture(scope="module")
def finished_run(spark, lexicon, tmp_path_factory):
    root = tmp_path_factory.mktemp("run")
    input_dir = write_files(root / "in", {"a.tsv": LINES[:2], "b.tsv": LINES[2:]})
    weights_df = word_cloud.make_word_cloud(
        spark, input_dir, f"{root}/out", lexicon, ALL_RATINGS, MIN_TWO_THRESHOLDS
    )
    assert_rows(weights_df, EXPECTED_WEIGHTS)
    return root


@pytest.fixture
def root(finished_run, tmp_path):
    return shutil.copytree(finished_run, tmp_path / "run")


def test_keyword_ties_are_broken_by_first_occurrence(documents):
    scorer = KeywordScorer(
        build_vocabulary(documents, MIN_TWO_THRESHOLDS), keywords_per_document=1
    )
    assert_rows(scorer.votes(documents), [("story", 2), ("doe", 1), ("battery", 1)])


def test_direct_query_matches_staged_job(documents):
    assert_rows(
        keyword_reports.build_word_cloud(documents, MIN_TWO_THRESHOLDS),
        EXPECTED_WEIGHTS,
    )


def test_every_stage_writes_headerless_csv(root):
    run_dir = root / "out" / "ALL" / "-1"
    assert sorted(read_csv_lines(run_dir / VOCABULARY)) == [
        "battery,0",
        "book,1",
        "doe,2",
        "story,3",
    ]
    assert sorted(read_csv_lines(run_dir / ENCODED)) == [
        "r1,1 3",
        "r2,1 2 0",
        "r3,0 0 1",
        'r4,""',
        "r5,3 2",
    ]
    assert read_csv_lines(run_dir / VOTES) == ["1,3", "0,2", "2,2", "3,2"]
    idf = [
        float(csv_line.split(",")[1])
        for csv_line in sorted(read_csv_lines(run_dir / IDF))
    ]
    assert idf == pytest.approx([math.log(5 / n) for n in (2, 3, 2, 2)])


def test_rerun_fails_without_modifying_files(spark, lexicon, root):
    mtimes_before = get_file_mtimes(root)
    with pytest.raises(FileExistsError):
        word_cloud.make_word_cloud(
            spark, f"{root}/in", f"{root}/out", lexicon, ALL_RATINGS
        )
    assert get_file_mtimes(root) == mtimes_before


@pytest.mark.parametrize("stopped_in", STAGES)
def test_run_resumes_from_any_stage(spark, lexicon, root, stopped_in):
    run_dir = root / "out" / "ALL" / "-1"
    stage_index = STAGES.index(stopped_in)
    (run_dir / stopped_in / "_SUCCESS").unlink()
    (run_dir / stopped_in / "part-99999.csv").write_text("1,99\n")
    for stage in STAGES[stage_index + 1 :]:
        shutil.rmtree(run_dir / stage)
    completed_mtimes = [
        get_file_mtimes(run_dir / stage) for stage in STAGES[:stage_index]
    ]

    args = (
        spark,
        f"{root}/in",
        f"{root}/out",
        lexicon,
        ALL_RATINGS,
        MIN_TWO_THRESHOLDS,
    )
    assert_rows(word_cloud.resume_word_cloud(*args).drop("token_id"), EXPECTED_WEIGHTS)
    assert [
        get_file_mtimes(run_dir / stage) for stage in STAGES[:stage_index]
    ] == completed_mtimes
    assert len(list(run_dir.glob(f"{stopped_in}.partial-*/part-99999.csv"))) == 1


def test_resuming_completed_run_needs_no_input_and_rewrites_nothing(
    spark, lexicon, root
):
    mtimes_before = get_file_mtimes(root)
    weights_df = word_cloud.resume_word_cloud(
        spark, f"{root}/gone", f"{root}/out", lexicon, -1
    )
    assert_rows(weights_df.drop("token_id"), EXPECTED_WEIGHTS)
    assert get_file_mtimes(root) == mtimes_before


def test_resuming_before_encoding_requires_input(spark, tmp_path):
    with pytest.raises(ValueError, match="input is needed"):
        WordCloudRun(spark, str(tmp_path)).resume()


def test_files_with_same_label_write_to_separate_partitions(spark, lexicon, tmp_path):
    films_file = "shop_reviews_us_Web_Films_v1_00.tsv"
    music_file = "shop_reviews_us_Web_Music_v1_00.tsv"
    music_lines = [line(review_body="song")] * 2 + [
        line(review_body="noise", star_rating=1)
    ] * 2
    input_dir = write_files(
        tmp_path / "in", {films_file: LINES, music_file: music_lines}
    )

    def run_job(file_name):
        args = (spark, f"{input_dir}/{file_name}", f"{tmp_path}/out", lexicon)
        return word_cloud.make_word_clouds_per_file(
            *args, thresholds=MIN_TWO_THRESHOLDS
        )

    run_job(films_file)
    assert_rows(run_job(music_file), [(music_file, "Web", 1, "song", 2)])
    votes_dir = tmp_path / "out" / VOTES / "corpus_label=Web" / "rating=5"
    assert read_csv_lines(votes_dir / f"file_name={films_file}") == [
        "1,3",
        "0,2",
        "2,2",
        "3,2",
    ]
    assert read_csv_lines(votes_dir / f"file_name={music_file}") == ["0,2"]
    with pytest.raises(FileExistsError, match=films_file):
        run_job(films_file)


def test_interrupted_per_file_run_resumes_without_duplicates(spark, lexicon, tmp_path):
    input_dir = write_files(tmp_path / "in", {"a.tsv": LINES, "b.tsv": LINES})
    output_dir = tmp_path / "out"
    args = (spark, input_dir, f"{tmp_path}/out", lexicon, 5, MIN_TWO_THRESHOLDS)
    expected = word_cloud.make_word_clouds_per_file(*args).collect()
    # Simulate a crash while writing the last stage.
    next(output_dir.glob(f"_runs/*/{VOTES}")).unlink()
    encoded_mtimes = get_file_mtimes(output_dir / ENCODED)

    assert_rows(word_cloud.make_word_clouds_per_file(*args, resume=True), expected)
    assert get_file_mtimes(output_dir / ENCODED) == encoded_mtimes
    assert spark.read.csv(str(output_dir / VOTES)).count() == 2 * len(EXPECTED_WEIGHTS)


def test_output_is_partitioned_by_category_and_rating(spark, lexicon, tmp_path):
    rows = [make_review(review_body="lamp " * 4)] * 5 + [
        make_review(review_body="lamp", star_rating=9)
    ]
    word_cloud.make_category_clouds(
        make_reviews_df(spark, rows), f"{tmp_path}/out", lexicon
    )
    category_dir = tmp_path / "out" / "product_category=Home"
    assert {
        rating_dir.name: read_csv_lines(rating_dir)
        for rating_dir in category_dir.iterdir()
    } == {
        "rating=5": ["position,word,votes", "1,lamp,5"],
        "rating=-1": ["position,word,votes", "1,lamp,6"],
    }


def test_extend_vocabulary_is_idempotent_and_preserves_ids(spark, documents, tmp_path):
    saved_vocab_df = spark.createDataFrame(
        [("story", 7), ("unused", 2)], "word string, token_id bigint"
    )
    first_run = WordCloudRun(spark, f"{tmp_path}/1")
    second_run = WordCloudRun(spark, f"{tmp_path}/2")

    first_run.extend_vocabulary(saved_vocab_df, documents, MIN_TWO_THRESHOLDS)
    second_run.extend_vocabulary(
        first_run.read(VOCABULARY), documents, MIN_TWO_THRESHOLDS
    )

    expected = [("unused", 2), ("story", 7), ("battery", 8), ("book", 9), ("doe", 10)]
    assert_rows(first_run.read(VOCABULARY), expected)
    assert_rows(second_run.read(VOCABULARY), expected)


def test_centrality_matches_dense_power_iteration(spark):
    texts = ["hub a hub b rare hub c", "a b b c hub", "alone", "alone alone", ""]
    words = ["hub", "a", "b", "c", "alone"]
    adjacency = np.zeros((5, 5))
    for text in texts:
        ids = [words.index(word) for word in text.split() if word in words]
        for left, right in zip(ids, ids[1:]):
            adjacency[[left, right], [right, left]] += left != right
    weighted_degree = adjacency.sum(axis=1)
    scores = np.full(5, 1 / 5)
    for _ in range(20):
        contributions = adjacency @ (scores / np.maximum(weighted_degree, 1))
        scores = 0.15 / 5 + 0.85 * (
            scores[weighted_degree == 0].sum() / 5 + contributions
        )

    documents_df = spark.createDataFrame(
        [(text.split(),) for text in texts], "terms array<string>"
    )
    expected = zip(words, map(int, weighted_degree), scores)
    assert_rows(word_centrality(documents_df, Thresholds(2, 1)), expected)
