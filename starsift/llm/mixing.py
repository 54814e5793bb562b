"""Weighted training data mixing, with token budgets over a domain, language and source tree.

The token budget is allocated top-down in proportion to the weights. A node with too few tokens for
its share is capped at its capacity, and the shortfall is redistributed first to its siblings, then
to its ancestors' siblings. Each leaf then samples its documents in seeded random order, epoch by
epoch, until it reaches its budget. Only built-in Spark functions are used.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.names import make_unique_column_name
from starsift.operators.skew import SkewAwareLookup, join_lookup
from starsift.sources.scratch import checkpoint, staged


@dataclass(frozen=True)
class Weights:
    """Relative sibling weights. Unlisted and null names get ``default``; 0 excludes a node."""

    listed: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if min([self.default, *self.listed.values()]) < 0:
            raise ValueError("weights must not be negative")

    def of(self, name: Column) -> Column:
        return _look_up(self.listed, name, self.default).cast("double")


@dataclass(frozen=True)
class MixtureConfig:
    """Target composition and size of the training mixture.

    The target size is ``total_tokens`` if set, otherwise ``corpus_share`` times the input token
    count. No document is used more than ``max_epochs`` times, even if the target is then missed.
    """

    domain_of_source: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "web"
    domains: Weights = Weights()
    languages: Weights = Weights()
    sources: Weights = Weights()
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def domain(self) -> Column:
        return _look_up(self.domain_of_source, F.col("source"), self.default_domain)

    def leaf(self) -> Column:
        return F.array(self.domain(), F.col("lang"), F.col("source"))


def word_count(text: Column | str) -> Column:
    """Approximate the token count by counting words separated by ASCII whitespace."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"\S+"))).cast("bigint")


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig,
    tokens: str | None = None,
    epoch: str = "epoch",
) -> DataFrame:
    """Sample the mixture, emitting each row once per zero-based ``epoch`` that selects it.

    ``docs`` must have ``doc_id``, ``text``, ``lang`` and ``source``. ``tokens`` names a token count
    column; if omitted, word counts are used. A document is selected if it starts within its leaf's
    budget, so a leaf exceeds its budget by less than one document and nothing is truncated. The
    result depends on the seed but not on partitioning, and raising a leaf's budget only adds rows.

    A null language or source forms its own group. Documents without tokens are never selected.
    Rows with the same id and text are all counted and selected together. Empty input returns no
    rows.
    """
    leaf_col = make_unique_column_name(docs, "leaf")
    quota_col = make_unique_column_name(docs, "quota")
    with staged(_compute_document_sizes(docs, config, tokens)) as sizes:
        quotas = _compute_quotas(sizes, config).toDF(leaf_col, quota_col)
        docs = join_lookup(docs.withColumn(leaf_col, config.leaf()), quotas, [leaf_col])

    full_epochs = F.col(quota_col)["full_epochs"]
    cutoff_key = F.col(quota_col)["last_place"]
    in_last_epoch = (
        _shuffle_key(_document_hash(), full_epochs, config.seed) <= cutoff_key
    )
    n_epochs = full_epochs + in_last_epoch.cast("int")
    epochs = F.when(
        (n_epochs > 0) & (_token_count(tokens) > 0), F.sequence(F.lit(0), n_epochs - 1)
    )
    return docs.withColumn(epoch, F.explode(epochs)).drop(leaf_col, quota_col)


def plan_mixture(
    docs: DataFrame, config: MixtureConfig, tokens: str | None = None
) -> DataFrame:
    """Return each leaf's ``n_tokens`` and the token ``budget`` that ``mix_sources`` would use."""
    levels = ("domain", "lang", "source")
    level_cols = [
        F.col("leaf")[depth].alias(level) for depth, level in enumerate(levels)
    ]
    return _compute_budgets(
        _compute_document_sizes(docs, config, tokens), config
    ).select(*level_cols, "n_tokens", "budget")


def _look_up(mapping: Mapping[str, object], key: Column, default: object) -> Column:
    if not mapping:
        return F.lit(default)
    lookup_map = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.ifnull(F.try_element_at(lookup_map, key), F.lit(default))


def _token_count(tokens: str | None) -> Column:
    return F.greatest(tokens, F.lit(0)).cast("bigint") if tokens else word_count("text")


def _document_hash() -> Column:
    return F.xxhash64("doc_id", "text")


def _shuffle_key(doc_hash: Column, epoch: Column, seed: int) -> Column:
    """Return a pseudorandom 63-bit sort key that orders documents within an epoch."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, doc_hash), 1)


def _compute_document_sizes(
    docs: DataFrame, config: MixtureConfig, tokens: str | None
) -> DataFrame:
    sizes = docs.select(config.leaf(), _document_hash(), _token_count(tokens))
    return sizes.toDF("leaf", "identity", "n_tokens")


def _compute_budgets(sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Allocate the token budget top-down, one tree level at a time."""
    levels = (config.domains, config.languages, config.sources)
    weights = [level.of(F.col("leaf")[depth]) for depth, level in enumerate(levels)]
    supply = F.when(
        F.least(*weights) > 0, F.col("n_tokens") * config.max_epochs
    ).otherwise(0)
    totals = F.sum("n_tokens").alias("n_tokens"), F.count("*").alias("n_documents")
    leaves = checkpoint(sizes.groupBy("leaf").agg(*totals).withColumn("supply", supply))

    target_tokens = F.ifnull(
        F.lit(config.total_tokens), F.floor(F.sum("n_tokens") * config.corpus_share)
    )
    total_budget = leaves.agg(F.least(target_tokens, F.sum("supply"))).first()[0] or 0
    for depth, weight in enumerate(weights):
        nodes = (
            leaves.filter(F.col("supply") > 0)
            .groupBy(F.slice("leaf", 1, depth + 1).alias("node"))
            .agg(F.sum("supply").alias("supply"), F.max(weight).alias("weight"))
            .withColumn("parent", F.slice("node", 1, depth))
        )
        if depth == 0:
            budgets = _allocate_child_budgets(
                nodes.withColumn("available", F.lit(total_budget))
            )
        else:
            budgets = _allocate_child_budgets(
                nodes.join(budgets.toDF("parent", "available"), "parent")
            )
    return leaves.join(budgets.toDF("leaf", "budget"), "leaf", "left").fillna(
        0, ["budget"]
    )


def _allocate_child_budgets(nodes: DataFrame) -> DataFrame:
    """Split each parent's ``available`` budget among its children, returning ``(node, budget)``.

    Uses water-filling: each child gets ``min(supply, level * weight)``, at the level that allocates
    the whole budget. Children saturate in order of ``supply / weight``. Each child yields a candidate
    level by assuming that exactly its predecessors are saturated; the true level is the maximum.
    """
    supply = F.col("supply")
    weight = F.col("weight")
    available = F.col("available")
    sibling_window = Window.partitionBy("parent")
    asc_window = sibling_window.orderBy(supply / weight, "node")
    desc_window = sibling_window.orderBy((supply / weight).desc(), F.desc("node"))
    remaining_budget = available - (F.sum(supply).over(asc_window) - supply)
    nodes = nodes.withColumn(
        "level", remaining_budget / F.sum(weight).over(desc_window)
    )
    nodes = nodes.withColumn(
        "exact", F.least(supply, F.max("level").over(sibling_window) * weight)
    )

    # Redistribute tokens lost to rounding down using the largest remainder method.
    base_budget = F.floor("exact")
    remainder_window = sibling_window.orderBy(
        F.round(base_budget - F.col("exact"), 6), "node"
    )
    rounds_up = F.row_number().over(remainder_window) <= available - F.sum(
        base_budget
    ).over(sibling_window)
    return nodes.select(
        "node", F.least(supply, base_budget + rounds_up.cast("int")).alias("budget")
    )


def _compute_quotas(sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each leaf's ``full_epochs`` and its partial epoch's shuffle key cutoff, ``last_place``.

    To avoid sorting a whole leaf, its n documents are bucketed into √n shuffle key ranges. Token sums
    per range identify the range containing the cutoff, and only that range's documents are sorted.
    """
    budgets = checkpoint(
        _compute_budgets(sizes, config)
        .filter(F.col("budget") > 0)
        .select(
            "leaf",
            F.expr("budget div n_tokens").alias("full_epochs"),
            (F.col("budget") % F.col("n_tokens")).alias("wanted"),
            (63 - F.ceil(F.log2("n_documents") / 2)).cast("int").alias("range_bits"),
        )
    )
    bucketed = (
        SkewAwareLookup(budgets.filter(F.col("wanted") > 0), ["leaf"])
        .join(sizes)
        .withColumn(
            "place", _shuffle_key(F.col("identity"), F.col("full_epochs"), config.seed)
        )
        .withColumn("range", F.expr("shiftright(place, range_bits)"))
    )
    cutoff_range_docs = join_lookup(
        bucketed.drop("wanted"), _find_cutoff(bucketed, "range"), ["leaf", "range"]
    )
    cutoff_key = F.ifnull(F.col("place"), F.lit(-1)).alias("last_place")
    quotas = budgets.join(_find_cutoff(cutoff_range_docs, "place"), "leaf", "left")
    return quotas.select("leaf", F.struct("full_epochs", cutoff_key))


def _find_cutoff(docs: DataFrame, order_col: str) -> DataFrame:
    """Find the ``order_col`` value at which each leaf's cumulative token count reaches ``wanted``.

    In the output, ``wanted`` is the number of tokens still needed from the rows with that value.
    """
    token_totals = docs.groupBy("leaf", "wanted", order_col).agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    preceding_tokens = F.sum("n_tokens").over(
        Window.partitionBy("leaf").orderBy(order_col)
    ) - F.col("n_tokens")
    return (
        token_totals.withColumn("wanted", F.col("wanted") - preceding_tokens)
        .filter(F.col("wanted").between(1, F.col("n_tokens")))
        .select("leaf", order_col, "wanted")
    )
