"""Tests for URL filtering. All hosts and pages are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starsift.llm import presets, queries
from starsift.llm.link_graph import PropagationConfig, score_hosts
from starsift.llm.url_filter import extract_host_links, evaluate_pages
from tests.comparison import assert_rows

PAGES = "url string, html string"
SEEDS = "domain string, is_trusted boolean"


def make_pages_df(spark, links):
    rows = [
        (f"http://{source}/", f'<a href="https://{target}/x">')
        for source, target in links
    ]
    return spark.createDataFrame(rows, PAGES)


def reference_pagerank(hosts, links, seeds, damping):
    transition_matrix = np.array(
        [[(source, target) in links for source in hosts] for target in hosts], float
    )
    transition_matrix /= np.maximum(transition_matrix.sum(axis=0), 1)
    ranks = np.linalg.solve(
        np.eye(len(hosts)) - damping * transition_matrix, np.isin(hosts, seeds)
    )
    return dict(zip(hosts, ranks / ranks.mean()))


def test_applies_rules_and_handles_edge_case_urls(spark):
    expected = [
        (
            "https://A.Example.ORG/es/1?x#y",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "https://example.org/en/19",
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://bad.com/fr/a", "bad.com", "/fr/a", "com/fr/", "allow"),
        ("http://www.bad.com/en/", "www.bad.com", "/en/", None, "block"),
        ("http://www.bad.com/en/", "www.bad.com", "/en/", None, "block"),
        ("http://ok.bad.com/en/", "ok.bad.com", "/en/", None, "allow"),
        ("http://Ä.org?u=http://b.com/de/", "Ä.org", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = spark.createDataFrame([(row[0], None) for row in expected], PAGES)
    pages_df = pages_df.withColumns(
        dict.fromkeys(["host", "verdict", "judged"], F.lit("mine"))
    )
    seeds = [
        ("bad.com", False),
        ("bad.com", True),
        ("ok.bad.com", True),
        (None, False),
        ("", None),
    ]
    seeds = spark.createDataFrame(seeds, SEEDS)
    result_df = evaluate_pages(pages_df, seeds, presets.URL_RULES)
    columns = ["url", "host", "path", "rule", "verdict", "judged"]
    assert_rows(result_df.select(columns), [(*row, "mine") for row in expected])
    assert evaluate_pages(pages_df.limit(0), seeds.limit(0)).collect() == []


def test_extracts_only_anchor_links_to_other_hosts(spark):
    html = """<A class=x HREF='HTTP://B.net/p'> <a href=//c.net> <a href="/local">
        <a href="http://a.net/self"> <img src="http://d.net/i"> <a data-href="http://e.net">"""
    html += "<p>text</p>" * 100_000 + '<a href="http://last.net?q">'
    pages_df = spark.createDataFrame(
        [("http://a.net/", html)] * 2 + [(None, html)], PAGES
    )
    assert_rows(
        extract_host_links(pages_df),
        [("a.net", host) for host in ("b.net", "c.net", "last.net")],
    )


def test_distrust_propagates_only_through_backlinks(spark):
    links = [
        ("good", "friend"),
        ("farm", "spam"),
        ("feeder", "farm"),
        ("spam", "victim"),
    ]
    links += [("friend", "friend"), ("victim", "victim"), ("lone", "lone")]
    seeds_df = spark.createDataFrame([("good", True), ("spam", False)], SEEDS)
    config = PropagationConfig(damping=0.5, tolerance=0.05)
    results = evaluate_pages(
        make_pages_df(spark, links), seeds_df, settings=config
    ).collect()
    assert {row.host for row in results if row.verdict == "block"} == {
        "spam",
        "farm",
        "feeder",
    }
    assert {row.host for row in results if row.trust > 0} == {"good", "friend"}


def test_host_matching_ignores_port_userinfo_and_trailing_dot(spark):
    host_variants = [
        "spam.net:8080",
        "good.net@spam.net",
        "spam.net.",
        "me:pw@www.spam.net.:80",
    ]
    links = [(host, host) for host in [*host_variants, "spam.net@good.net"]]
    pages_df = make_pages_df(
        spark, [*links, ("farm:81", "spam.net:443"), ("farm", ":80")]
    )
    assert_rows(extract_host_links(pages_df), [("farm", "spam.net")])

    seeds_df = spark.createDataFrame([("spam.net", False)], SEEDS)
    results = evaluate_pages(
        pages_df, seeds_df, settings=PropagationConfig(tolerance=0.1)
    ).collect()
    assert {row.host for row in results if row.verdict == "block"} == {
        *host_variants,
        "farm:81",
        "farm",
    }


def test_scores_match_reference_pagerank_on_skewed_graph(spark, nothing_fits):
    rng = random.Random(0)
    hosts = [f"h{n}" for n in range(30)]
    links = {tuple(rng.sample(hosts, 2)) for _ in range(90)} | {
        (h, "h0") for h in hosts[5:]
    }
    seeds_df = spark.createDataFrame([("h1", True), ("h2", True), ("h3", False)], SEEDS)
    config = PropagationConfig(tolerance=1e-3)
    results = evaluate_pages(
        make_pages_df(spark, links), seeds_df, settings=config
    ).collect()

    trust = reference_pagerank(hosts, links, ["h1", "h2"], config.damping)
    distrust = reference_pagerank(
        hosts, {link[::-1] for link in links}, ["h3"], config.damping
    )
    for row in results:
        expected = trust[row.host], distrust[row.host]
        assert (row.trust, row.distrust) == pytest.approx(expected, abs=0.02)


def test_distrust_propagates_when_most_seeds_have_no_links(spark):
    n_hosts = 100_000
    n_seeds = 1000
    link_farm_id = 1000
    backlink_ids = range(1001, 1051)
    hosts_df = spark.range(n_hosts).select(
        F.col("id").cast("string").alias("host"),
        F.when(F.col("id") < n_seeds, False).alias("is_trusted"),
    )
    links = [
        (str(link_farm_id), "0"),
        *((str(host_id), str(link_farm_id)) for host_id in backlink_ids),
    ]
    links = spark.createDataFrame(links, "source string, target string")
    config = PropagationConfig()
    blocked_df = score_hosts(hosts_df, links, config).filter("blocked")

    damping = config.damping
    seed_score = n_hosts / (n_seeds + damping + damping**2)
    expected = dict.fromkeys(range(n_seeds), seed_score) | {
        link_farm_id: damping * seed_score
    }
    expected |= dict.fromkeys(backlink_ids, damping**2 * seed_score / len(backlink_ids))
    distrust = {int(row.host): row.distrust for row in blocked_df.collect()}
    assert distrust == pytest.approx(expected, abs=config.tolerance)


def test_sample_verdicts_follow_rules_and_blocklist(spark, data_dir):
    results = queries.url_verdicts(spark, data_dir).collect()
    assert len(results) == spark.read.parquet(f"{data_dir}/pages.parquet").count()
    for row in results:
        matching_rules = [
            rule
            for rule in presets.URL_RULES
            if f".{row.host}".endswith(f".{rule.host}")
            and row.path.startswith(rule.path)
        ]
        if rule := max(matching_rules, key=lambda rule: len(str(rule)), default=None):
            assert (row.rule, row.verdict) == (str(rule), rule.verdict)
        elif row.host.endswith(presets.BLOCKED_DOMAINS):
            assert (row.rule, row.verdict) == (None, "block")
