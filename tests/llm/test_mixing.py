import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from starsift.llm import presets, queries
from starsift.llm.mixing import MixtureConfig, Weights, mix_sources, plan_mixture
from tests.comparison import assert_rows
from tests.llm.samples import make_documents_df, make_edge_case_rows, extract_words

SIZED_DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, size bigint"
)
NESTED_RECIPE = MixtureConfig({"novels": "books"}, max_epochs=1)


@pytest.mark.parametrize(
    ("total", "expected"),
    [
        (80, {"blogs": 10, "news": 10, "wiki": 20, "novels": 40}),
        # Blogs are exhausted, so the shortfall goes only to their sibling source.
        (400, {"blogs": 10, "news": 90, "wiki": 100, "novels": 200}),
        # English web text is exhausted, so the shortfall goes to the domain's other language.
        (800, {"blogs": 10, "news": 100, "wiki": 290, "novels": 400}),
        # The whole domain is exhausted.
        (1200, {"blogs": 10, "news": 100, "wiki": 300, "novels": 790}),
        (9999, {"blogs": 10, "news": 100, "wiki": 300, "novels": 1000}),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(spark, total, expected):
    leaves = [
        ("en", "blogs", 10),
        ("en", "news", 100),
        ("de", "wiki", 300),
        ("en", "novels", 1000),
    ]
    docs_df = spark.createDataFrame(
        [(n, "", *leaf) for n, leaf in enumerate(leaves)], SIZED_DOCUMENT_SCHEMA
    )
    plan_df = plan_mixture(docs_df, replace(NESTED_RECIPE, total_tokens=total), "size")
    assert dict(plan_df.select("source", "budget").collect()) == expected


def test_each_leaf_fills_its_budget_in_seeded_epoch_order(spark, nothing_fits):
    rng = random.Random(0)
    sources = ["hot"] * 20 + ["novels", "banned", None]
    rows = [
        (n, "", rng.choice(["en", None]), rng.choice(sources), rng.randint(1, 50))
        for n in range(600)
    ]
    docs_df = spark.createDataFrame(rows, SIZED_DOCUMENT_SCHEMA)
    weights = Weights({"banned": 0, "hot": 7})
    config = replace(
        NESTED_RECIPE, sources=weights, total_tokens=9001, max_epochs=3, seed=5
    )
    plan_rows = plan_mixture(docs_df, config, "size").collect()
    budgets = {(row.lang, row.source): row.budget for row in plan_rows}
    assert sum(budgets.values()) == 9001 and budgets["en", "banned"] == 0

    sort_key = F.shiftrightunsigned(
        F.xxhash64(F.lit(5), "epoch", F.xxhash64("doc_id", "text")), 1
    )
    epochs_df = docs_df.withColumn("epoch", F.explode(F.expr("array(0L, 1L, 2L)")))
    expected = []
    for row in epochs_df.orderBy("epoch", sort_key).collect():
        if budgets[row.lang, row.source] > 0:
            budgets[row.lang, row.source] -= row.size
            expected.append(row)
    assert {row.epoch for row in expected} == {0, 1, 2}
    assert_rows(mix_sources(docs_df.repartition(5), config, "size"), expected)


def test_handles_edge_case_rows(spark):
    docs_df = make_documents_df(
        spark, make_edge_case_rows(), "lang", "source", "leaf", "quota", "epoch"
    )
    mixed_df = mix_sources(docs_df, MixtureConfig(corpus_share=2)).select(
        "doc_id", "text", "leaf", "epoch"
    )
    rows_with_words = [row for row in make_edge_case_rows() if extract_words(row[1])]
    assert_rows(
        mixed_df, [(*row, "mine", epoch) for row in rows_with_words for epoch in (0, 1)]
    )
    assert mix_sources(docs_df.limit(0), MixtureConfig(total_tokens=10)).collect() == []


def test_sample_mixture_reaches_token_target_without_python_udfs(
    spark, data_dir, sample_documents
):
    mixture_df = queries.source_mixture(spark, data_dir)
    tokens_by_domain = Counter()
    for row in mixture_df.collect():
        tokens_by_domain[row.domain] += row.n_tokens
    physical_plan = mixture_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in physical_plan and "Arrow" not in physical_plan

    target_tokens = 0.8 * sum(len(extract_words(row.text)) for row in sample_documents)
    assert target_tokens <= tokens_by_domain.total() < 1.15 * target_tokens
    shares = {
        domain: n / tokens_by_domain.total() for domain, n in tokens_by_domain.items()
    }
    assert shares == pytest.approx(presets.MIXTURE_CONFIG.domains.listed, abs=0.03)
