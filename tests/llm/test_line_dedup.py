import random

from starsift.llm import queries
from starsift.llm.line_dedup import remove_repeated_lines
from tests.comparison import assert_rows
from tests.llm.samples import make_documents_df, make_edge_case_rows


def reference_dedup_lines(rows):
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        non_blank = [index for index, line in enumerate(lines) if line.strip()]
        for indices in zip(non_blank, non_blank[1:], non_blank[2:]):
            window = tuple(lines[index].strip() for index in indices)
            if window in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        retained_lines = [
            line for index, line in enumerate(lines) if index not in removed
        ]
        yield doc_id, "\n".join(retained_lines), len(removed)


def test_merges_overlapping_duplicate_spans_and_keeps_first_occurrence(spark):
    rows = [
        (2, "x\na\nb\n\n c\r\nd\ny\na\nb"),
        (1, "a\nb\nc\nd"),
        (3, "p\nq\nr\np\nq\nr"),
        (None, "b\nc\nd"),
    ]
    result = remove_repeated_lines(make_documents_df(spark, rows)).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.removed_spans) for r in result} == {
        1: ("a\nb\nc\nd", 4, []),
        2: ("x\ny\na\nb", 9, [(1, 6)]),
        3: ("p\nq\nr", 6, [(3, 6)]),
        None: ("", 3, [(0, 3)]),
    }


def test_matches_reference_on_random_lines(spark):
    rng = random.Random(0)
    lines = [*"abcdefgh", "", " a"]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randrange(20)))) for n in range(150)]
    rows.append((150, "again\n" * 50_000))
    result = remove_repeated_lines(make_documents_df(spark, rows))
    assert_rows(
        result.select("doc_id", "text", "n_removed_lines"), reference_dedup_lines(rows)
    )


def test_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (30, "a\nb\nc"), (30, "a\nb\nc")]
    result = remove_repeated_lines(
        make_documents_df(spark, rows, "key", "firsts", "hash", "n_lines")
    )
    expected = [(*row, "mine", "mine") for row in rows]
    assert_rows(result.select("doc_id", "text", "key", "firsts"), expected)
    assert remove_repeated_lines(make_documents_df(spark, [])).collect() == []


def test_matches_reference_on_sample_data(spark, data_dir, sample_documents):
    result = queries.deduplicated_lines(spark, data_dir).select(
        "doc_id", "text", "n_removed_lines"
    )
    assert_rows(
        result,
        reference_dedup_lines((row.doc_id, row.text) for row in sample_documents),
    )
