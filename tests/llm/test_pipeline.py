import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starsift.llm.tables import SCHEMAS
from starsift.llm.token_store import TokenStore
from starsift.sources.scratch import stage
from tests.comparison import assert_rows
from tests.llm.samples import make_prose

QUESTION = make_prose(100, 15)
CLEAN_ROWS = [(n, make_prose(n), "en", "src0", None) for n in range(20)]
CLEAN_ROWS += [
    (20, make_prose(20, 20_000), "en", "src0", None),
    (None, make_prose(21), None, None, None),
]
LOW_QUALITY_ROWS = [
    (30, None, None, None, None),
    (31, "", "en", "src0", 0),
    (32, "buy " * 99, "en", "src0", 1),
]
DUPLICATE_ROWS = [
    CLEAN_ROWS[0],
    (40, make_prose(1), "en", "src1", 1),
    (41, f"{CLEAN_ROWS[20][1]} end", "en", "src0", 1),
]
CONTAMINATED_ROWS = [(50, f"{make_prose(50)} {QUESTION.title()}", "en", "src0", 1)]


@pytest.fixture
def folder(spark, tmp_path, tokenizer_dir):
    benchmark_df = spark.createDataFrame([(1, QUESTION)], SCHEMAS["benchmark"])
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_removes_expected_rows(spark, folder, byte_pair_ids):
    docs_df = spark.createDataFrame(
        CLEAN_ROWS + LOW_QUALITY_ROWS + DUPLICATE_ROWS + CONTAMINATED_ROWS,
        SCHEMAS["documents"],
    )
    conflicting_columns = ["kept", "key", "found", "epoch", "leaf", "n_tokens"]
    stage_dfs = [docs_df.withColumns(dict.fromkeys(conflicting_columns, F.lit("mine")))]
    for _, transform in corpus_pipeline.STAGES:
        stage_dfs.append(stage(transform(spark, stage_dfs[-1], folder)))
    input_df, *filtered_dfs, mixed_df, stored_df = stage_dfs

    for result_df, expected in zip(
        filtered_dfs,
        [
            CLEAN_ROWS + DUPLICATE_ROWS + CONTAMINATED_ROWS,
            CLEAN_ROWS + CONTAMINATED_ROWS,
            CLEAN_ROWS,
        ],
    ):
        assert_rows(
            result_df,
            [(*row, *["mine"] * len(conflicting_columns)) for row in expected],
        )
    assert mixed_df.columns == input_df.columns
    assert set() < set(mixed_df.collect()) <= set(filtered_dfs[-1].collect())
    assert_rows(
        TokenStore(spark, stored_df.first().store).read().select("doc_id", "token_ids"),
        [(row.doc_id, [*byte_pair_ids(row.text), 0]) for row in mixed_df.collect()],
    )


def test_empty_corpus_returns_no_rows(spark, folder):
    spark.createDataFrame([], SCHEMAS["documents"]).write.parquet(
        f"{folder}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, folder).collect() == []
