import gzip
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starsift.jobs.ingest import load_review_files, quarantine_lines
from starsift.jobs.line_archive import restore_files
from starsift.schemas import ENCODED_SCHEMA
from starsift.sources import scratch
from starsift.sources.csv_files import read_parts, write_parts
from starsift.sources.review_files import read_lines, read_reviews
from starsift.sources.tables import read_table
from starsift.sources.versioned import (
    AppendTable,
    KeyedTable,
    SnapshotTable,
    newest_per,
    summed_per,
)
from tests.builders import HEADER, line, write_files
from tests.comparison import assert_rows


def test_malformed_lines_are_not_dropped(spark, tmp_path):
    review_date = date(2024, 1, 1)
    # Synthetic malformed lines, mapped to their expected parsed values.
    cases = {
        line(star_rating="4.0"): ("Lamp", None, review_date),
        line(star_rating=" 5", review_date="2021-02-30"): ("Lamp", None, None),
        line(star_rating=9, product_title=""): (None, 9, review_date),
        line(product_title='"a" b') + "\textra": ('"a" b', 5, review_date),
        line(product_title='"Black\\"'): ("Black\\", 5, review_date),
        'US\tc\tr\ti\tp\t"open\tHome\t5': ("open\tHome\t5", None, None),
        "US\tc": (None, None, None),
        line(star_rating=1) + "\t" * 50_000: ("Lamp", 1, review_date),
    }
    reviews = read_reviews(
        spark, write_files(tmp_path, {"a.tsv": [*cases, "", " \t "]})
    )
    assert_rows(
        reviews.select("product_title", "star_rating", "review_date"), cases.values()
    )


def test_preserves_special_characters_in_file_names(spark, tmp_path):
    name = "50% a+b é.tsv.gz"
    (tmp_path / name).write_bytes(gzip.compress(f"{HEADER}\n{line()}\n".encode()))
    assert_rows(read_reviews(spark, str(tmp_path)).select("file_name"), [(name,)])
    assert_rows(read_lines(spark, str(tmp_path)), [(name, HEADER), (name, line())])


def test_split_and_whole_files_yield_same_rows(spark, odd_dir, tmp_path):
    # Hash the file names: some edge-case names would make Spark skip or decompress the whole files.
    lines = read_table(spark, odd_dir, "review_lines").withColumn(
        "file_name", F.md5("file_name")
    )
    whole_dir = tmp_path / "whole"
    split_dir = tmp_path / "split"
    whole_dir.mkdir()
    for name, file_rows in lines.toPandas().sort_values("line_no").groupby("file_name"):
        (whole_dir / name).write_text(
            "\n".join(file_rows.line) + "\n", encoding="utf-8"
        )

    restore_files(lines.repartition(3), str(split_dir))

    for reader in (read_reviews, read_lines):
        assert_rows(
            reader(spark, str(split_dir)), reader(spark, str(whole_dir)).collect()
        )


def test_csv_part_files_round_trip(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " padded ",
        'a,"b"',
        "two\nlines",
        "\r",
        "back\\",
        "#1",
        "null",
    ]
    rows = [(label, text) for label in texts for text in texts]
    write_parts(spark.createDataFrame(rows, ENCODED_SCHEMA), f"{tmp_path}/out")
    assert_rows(read_parts(spark, f"{tmp_path}/out", ENCODED_SCHEMA), rows)


def test_incremental_load_appends_only_new_files(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"a.tsv": [line()] * 2})
    table_path = str(tmp_path / "table")
    load_review_files(spark, input_dir, table_path)
    assert load_review_files(spark, input_dir, table_path).count() == 2

    write_files(tmp_path / "in", {"b.tsv": [line()]})
    loaded = load_review_files(spark, input_dir, table_path)
    assert_rows(loaded.groupBy("file_name").count(), [("a.tsv", 2), ("b.tsv", 1)])


def test_incremental_load_with_too_many_loaded_file_names_to_collect(
    spark, tmp_path, nothing_fits
):
    input_dir = write_files(tmp_path / "in", {"a.tsv": [line()] * 2})
    table_path = str(tmp_path / "table")
    load_review_files(spark, input_dir, table_path)

    write_files(tmp_path / "in", {"b.tsv": [line()] * 3})
    loaded = load_review_files(spark, input_dir, table_path)
    assert_rows(loaded.groupBy("file_name").count(), [("a.tsv", 2), ("b.tsv", 3)])


def test_each_validated_line_is_either_clean_or_quarantined(spark, odd_dir, tmp_path):
    lines = read_table(spark, odd_dir, "review_lines")
    output_dir = tmp_path / "checked"
    quarantined_df = quarantine_lines(lines, str(output_dir))
    clean_df = spark.read.parquet(str(output_dir / "status=clean"))
    assert (
        clean_df.where(F.col("reason").isNotNull()).isEmpty()
        and not quarantined_df.isEmpty()
    )
    assert_rows(
        quarantined_df.unionByName(clean_df).drop("reason"),
        lines.where("line_no <> 1").collect(),
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_temporary_folder_is_under_checkpoint_dir_and_removed_on_exit(spark):
    with scratch.temporary_folder(spark, "test") as temp_dir:
        spark.range(1).write.parquet(temp_dir)
        local_path = Path(temp_dir.removeprefix("file:"))
        assert (
            temp_dir.startswith(spark.sparkContext.getCheckpointDir())
            and local_path.exists()
        )
    assert not local_path.exists()


def make_single_row_df(spark, key, n):
    return spark.range(1, numPartitions=1).select(
        F.lit(key).alias("key"), F.lit(n).alias("n")
    )


def test_failed_commit_is_not_visible_and_can_be_retried(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "key string, n bigint")
    assert table.read().collect() == []
    table.commit(make_single_row_df(spark, "a", 1))

    with pytest.raises((PySparkException, Py4JJavaError), match="lost"):
        table.commit(make_single_row_df(spark, "b", F.raise_error("lost")))
    assert_rows(table.read(), [("a", 1)])

    table.commit(make_single_row_df(spark, "b", 2))
    assert_rows(table.read(), [("b", 2)])
    assert_rows(table.read(as_of=0), [("a", 1)])


def test_success_markers_are_written_even_when_disabled_in_session(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    df = make_single_row_df(session, "a", 1)
    df.write.parquet(f"{tmp_path}/plain")
    write_parts(df, f"{tmp_path}/parts")
    AppendTable(session, f"{tmp_path}/table", df.schema).commit(df)
    dirs_with_marker = {
        marker.relative_to(tmp_path).parts[0] for marker in tmp_path.rglob("_SUCCESS")
    }
    assert dirs_with_marker == {"parts", "table"}


def test_commit_is_idempotent_per_version(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "key string, n bigint")
    for version in (0, 1, 1):
        table.commit(make_single_row_df(spark, "a", version), version)
    assert_rows(table.read(), [("a", 0), ("a", 1)])


@pytest.mark.parametrize(
    ("rule", "expected"),
    [(summed_per, [("a", 9), ("b", 6)]), (newest_per, [("a", 5), ("b", 4)])],
)
def test_compaction_preserves_keyed_table_contents(
    spark, tmp_path, monkeypatch, rule, expected
):
    monkeypatch.setattr(KeyedTable, "COMPACT_EVERY", 2)
    table = KeyedTable(spark, str(tmp_path), "key string, n bigint", rule("key"))
    for n, key in enumerate("ababa", start=1):
        table.commit(make_single_row_df(spark, key, n))
    assert_rows(table.read(), expected)
    assert len(table.read().inputFiles()) == 2
    assert_rows(table.read(as_of=1), [("a", 1), ("b", 2)])
