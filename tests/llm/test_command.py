import pytest

from starsift.llm.__main__ import main
from tests.comparison import assert_rows
from tests.llm.samples import make_documents_df


def test_writes_query_result_and_fails_if_output_exists(spark, tmp_path):
    rows = [(1, "a\nb\nc"), (2, "a\nb\nc\nd")]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    argv = ["deduplicated_lines", str(tmp_path), f"{tmp_path}/out"]
    main(argv)
    assert_rows(
        spark.read.parquet(argv[-1]).select("doc_id", "text"), [rows[0], (2, "d")]
    )
    with pytest.raises(SystemExit, match="already exists"):
        main(argv)
