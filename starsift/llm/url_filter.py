"""Allow or block web pages by URL rules, falling back to the link graph when no rule matches."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.names import make_unique_column_name
from starsift.llm.link_graph import PropagationConfig, score_hosts
from starsift.operators.skew import join_lookup
from starsift.sources.scratch import staged

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


@dataclass(frozen=True)
class Rule:
    """A URL rule that matches ``host`` and its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return F.concat(F.lit("."), host).endswith(f".{self.host}") & path.startswith(
            self.path
        )


def evaluate_pages(
    pages: DataFrame,
    seeds: DataFrame,
    rules: Sequence[Rule] = (),
    settings: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` to each page.

    ``pages`` has the columns ``url`` and ``html``. The longest matching rule applies, with ties
    going to the first listed. If none matches, ``rule`` is null and the verdict comes from running
    ``score_hosts`` on the host link graph. ``seeds`` has the columns ``domain`` and ``is_trusted``.
    A seed covers its subdomains; the longest match takes precedence, and a domain listed as both
    trusted and untrusted is blocked. Rules match the host as written, whereas seeds and links
    ignore the user name, port and trailing dot.

    A null URL, or one without ``://``, has an empty host and path and zero scores, and is allowed.
    Null HTML has no links. Duplicate pages add no link weight and get the same verdict, and empty
    input gives empty output.
    """
    pages = pages.withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    )
    host_key_col = make_unique_column_name(pages, "server")
    scores_col = make_unique_column_name(pages, "judged")
    pages = pages.withColumn(host_key_col, _normalize_host(F.col("host")))
    with staged(extract_host_links(pages)) as links:
        hostnames = (
            pages.select(host_key_col)
            .union(links.select("target"))
            .toDF("host")
            .distinct()
        )
        with staged(
            _with_seed_labels(hostnames.filter(F.col("host") != ""), seeds)
        ) as hosts:
            scores = score_hosts(hosts, links, settings)
            scores = scores.select("host", F.struct("trust", "distrust", "blocked"))
            pages = join_lookup(
                pages, scores.toDF(host_key_col, scores_col), [host_key_col], "left"
            )

    rule = _match_longest_rule(rules, F.col("host"), F.col("path"))
    host_scores = F.col(scores_col)
    result_cols = {
        "rule": rule["name"],
        "verdict": F.coalesce(
            rule["verdict"], F.when(host_scores["blocked"], BLOCK), F.lit(ALLOW)
        ),
        "trust": F.zeroifnull(host_scores["trust"]),
        "distrust": F.zeroifnull(host_scores["distrust"]),
    }
    return pages.withColumns(result_cols).drop(host_key_col, scores_col)


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lower-casing ASCII."""
    return _lower_ascii(F.regexp_extract(F.ifnull(url, F.lit("")), _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.ifnull(url, F.lit("")), _HOST_AND_PATH, 2)


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct ``(source, target)`` host pairs from anchor tags, excluding self-links."""
    targets = F.array_distinct(F.regexp_extract_all("html", F.lit(_LINKED_HOST), 1))
    source, target = F.col("source"), F.col("target")
    return (
        pages.select(
            _normalize_host(url_host(F.col("url"))).alias("source"),
            targets.alias("targets"),
        )
        .select(source, F.explode_outer("targets").alias("target"))
        .withColumn("target", _normalize_host(_lower_ascii(target)))
        .filter((source != "") & (target != "") & (source != target))
        .distinct()
    )


def _normalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot so that variants of a host compare equal."""
    return F.regexp_replace(host, r"^.*@|\.?:\d*$|\.$", "")


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _with_seed_labels(hosts: DataFrame, seeds: DataFrame) -> DataFrame:
    seeds = (
        seeds.groupBy("domain")
        .agg(F.bool_and("is_trusted").alias("is_trusted"))
        .dropna()
    )
    max_domain_depth = (
        seeds.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    )
    suffixes = [
        F.substring_index("host", ".", -n) for n in range(1, max_domain_depth + 1)
    ]
    domains = hosts.withColumn("domain", F.explode(F.array_distinct(F.array(suffixes))))
    seed_length = F.when(F.col("is_trusted").isNotNull(), F.length("domain"))
    return (
        join_lookup(domains, seeds, ["domain"], "left")
        .groupBy("host")
        .agg(F.max_by("is_trusted", seed_length).alias("is_trusted"))
    )


def _match_longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    longest_match = F.lit(None).cast("struct<name string, verdict string>")
    for rule in sorted(reversed(rules), key=lambda rule: len(str(rule))):
        rule_struct = F.struct(
            F.lit(str(rule)).alias("name"), F.lit(rule.verdict).alias("verdict")
        )
        longest_match = F.when(rule.fits(host, path), rule_struct).otherwise(
            longest_match
        )
    return longest_match
