import pytest

from starsift.cli import main
from tests.builders import read_csv_lines, line, write_files


@pytest.fixture
def files(spark, tmp_path) -> str:
    positive_review = line(review_body="The mice and lamps")
    lines = [positive_review, positive_review, line(product_parent="p2", star_rating=2)]
    return write_files(tmp_path / "in", {"shop_reviews_us_Home_Decor_v1_00.tsv": lines})


def test_top_products_writes_ranking_and_fails_if_output_exists(files, tmp_path):
    command = ["top-products", files, f"{tmp_path}/out", "--prior-weight", "2"]
    main(command)
    assert read_csv_lines(tmp_path / "out")[1:] == ["Home,p1,Lamp,4.5,5.0,2"]
    with pytest.raises(SystemExit, match="already exists"):
        main(command)


def test_single_file_word_cloud_is_written_to_label_directory(files, tmp_path):
    (tmp_path / "lemmas.csv").write_text("lamps,lamp\n")
    input_path = f"{files}/shop_reviews_us_Home_Decor_v1_00.tsv"
    options = (
        f"--min-occurrences 2 --min-documents 2 --lemmas {tmp_path}/lemmas.csv".split()
    )
    main(
        [
            "word-cloud",
            input_path,
            f"{tmp_path}/out",
            "--weights",
            f"{tmp_path}/weights",
            *options,
        ]
    )
    assert read_csv_lines(tmp_path / "weights") == [
        "position,word,votes",
        "1,lamp,2",
        "2,mice,2",
    ]
    assert (tmp_path / "out" / "Home" / "5" / "tf_idf" / "_SUCCESS").exists()


def test_lemmas_are_learned_by_default_and_can_be_reused(spark, tmp_path):
    def run_word_cloud(run_name, bodies, lemma_option):
        input_dir = write_files(
            tmp_path / run_name, {"a.tsv": [line(review_body=body) for body in bodies]}
        )
        options = f"--min-occurrences 2 --min-documents 2 {lemma_option} {tmp_path}/lemmas".split()
        weights_path = tmp_path / f"{run_name}-weights"
        main(
            [
                "word-cloud",
                input_dir,
                f"{input_dir}-out",
                "--weights",
                str(weights_path),
                *options,
            ]
        )
        return read_csv_lines(weights_path)[1:]

    expected = ["1,lamp,2", "2,mouse,2"]
    assert (
        run_word_cloud("first", ["lamps mice", "lamp mouse"], "--save-lemmas")
        == expected
    )
    assert (
        run_word_cloud("second", ["lamps mice", "lamps mice"], "--lemmas") == expected
    )


def test_label_is_extracted_regardless_of_file_extension(spark, tmp_path):
    file_name = "shop_reviews_us_Toys_v1_00.txt"
    input_dir = write_files(tmp_path / "in", {file_name: [line()]})
    main(["word-cloud", f"{input_dir}/{file_name}", f"{tmp_path}/out"])
    assert (tmp_path / "out" / "Toys" / "5").exists()


def test_scoring_uses_the_saved_model(spark, tmp_path):
    examples = [
        line(review_body="lovely"),
        line(review_body="awful", star_rating=1),
    ] * 10
    training_dir = write_files(tmp_path / "old", {"a.tsv": examples})
    negative_review = line(review_body="awful", star_rating=None)
    unrated_dir = write_files(tmp_path / "new", {"a.tsv": [negative_review]})
    main(["train", "sentiment", training_dir, f"{tmp_path}/model"])
    main(
        [
            "score",
            "sentiment",
            unrated_dir,
            f"{tmp_path}/scores",
            "--model",
            f"{tmp_path}/model",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/scores").first().p_positive < 0.2


def test_reach_is_incremental_and_counts_each_file_once(spark, tmp_path, capsys):
    def run_reach(run_name, lines_by_file):
        main(
            [
                "reach",
                write_files(tmp_path / run_name, lines_by_file),
                f"{tmp_path}/sketches",
                "--show",
                "1",
            ]
        )
        return capsys.readouterr().out.replace(" ", "")

    first_batch, second_batch = (
        [line(customer_id=customer_id) for customer_id in ids] for ids in ("ab", "bc")
    )
    assert "|total|ALL|-1|2|2|1|" in run_reach("monday", {"a.tsv": first_batch})
    assert "|total|ALL|-1|4|3|1|" in run_reach("tuesday", {"b.tsv": second_batch})
    assert "|total|ALL|-1|4|3|1|" in run_reach(
        "again", {"a.tsv": first_batch, "b.tsv": second_batch}
    )


def test_missing_input_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="Path does not exist"):
        main(["load", f"{tmp_path}/missing", f"{tmp_path}/out"])


def test_query_result_is_written_as_parquet(spark, odd_dir, tmp_path):
    main(["query", "rating_priors", odd_dir, f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").filter("scope = 'all'").count() == 1
