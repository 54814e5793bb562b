"""TrustRank and Anti-TrustRank scoring over the host link graph.

Trust propagates along links from known good hosts (Gyöngyi et al., 2004). Distrust propagates along
reversed links from known bad hosts (Krishnan and Raj, 2006), so a host is penalised for its outbound
links but not for its inbound links.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.graph import PartitionedEdges
from starsift.operators.partitioning import shuffles_sized_for
from starsift.operators.skew import join_lookup
from starsift.sources.scratch import IterationCheckpointer, staged


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for the trust and distrust random walks, and the blocking threshold.

    ``tolerance`` and ``min_distrust`` use the same scale as the scores, where the mean is 1.
    The walks converge once the absolute change summed over all hosts falls below ``tolerance``.
    The sum is used because many small changes can still accumulate at one host, and it keeps
    accuracy from degrading on larger graphs.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    min_distrust: float = 0.5

    def __post_init__(self) -> None:
        if not (0 <= self.damping < 1 and self.tolerance > 0):
            raise ValueError(
                "damping must be from 0 to under 1, and the tolerance positive"
            )


def score_hosts(
    hosts: DataFrame, links: DataFrame, config: PropagationConfig
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` scores and a ``blocked`` flag for each host.

    ``hosts`` has one row per ``host``, with ``is_trusted`` true for trusted seeds, false for blocked
    seeds and null otherwise. ``links`` holds distinct ``(source, target)`` pairs of those hosts.
    Both are read several times, so they should be materialised.

    Scores are personalised PageRanks scaled to a mean of 1; a score with no seeds is 0 everywhere.
    Seeds keep their labels. Any other host is blocked if its distrust is at least ``min_distrust``
    and strictly greater than its trust.
    """
    n_hosts = hosts.count()
    ranks = _run_personalised_pagerank(hosts, n_hosts, links, config)
    scaled_rank = F.col("rank") * n_hosts
    is_trust = F.col("is_trust")
    scores = ranks.groupBy("host").agg(
        F.sum(F.when(is_trust, scaled_rank)).alias("trust"),
        F.sum(F.when(~is_trust, scaled_rank)).alias("distrust"),
    )
    trust = F.col("trust")
    distrust = F.col("distrust")
    should_block = (distrust >= config.min_distrust) & (distrust > trust)
    return (
        hosts.join(scores, "host", "left")
        .fillna(0.0, ["trust", "distrust"])
        .select(
            "host",
            trust,
            distrust,
            F.coalesce(~F.col("is_trusted"), should_block).alias("blocked"),
        )
    )


def _run_personalised_pagerank(
    hosts: DataFrame, n_hosts: int, links: DataFrame, config: PropagationConfig
) -> DataFrame:
    """Run both random walks together on a graph with one trust and one distrust node per host."""
    seeds = hosts.filter(F.col("is_trusted").isNotNull())
    seed_counts = dict(seeds.groupBy("is_trusted").count().collect())
    state = seeds.select(
        _make_node(F.col("is_trusted"), "host").alias("node")
    ).withColumns({"restart": 1 / _select_by_walk(seed_counts), "inflow": F.lit(0.0)})

    checkpointer = IterationCheckpointer()
    rank = F.col("restart")
    residual = float("inf")
    with (
        shuffles_sized_for(
            links.sparkSession, 2 * links.count() + sum(seed_counts.values())
        ),
        staged(_build_transitions(links, config.damping)) as transitions,
        PartitionedEdges(transitions, "node") as graph,
    ):
        while residual * max(n_hosts, 1) >= config.tolerance:
            state = checkpointer.stage(_propagate_ranks(state, rank, graph))
            walk_totals = (
                state.groupBy("node.is_trust")
                .agg(F.sum("inflow"), F.sum("moved"))
                .collect()
            )
            # Rank not propagated along a link, including that of dangling nodes, restarts at the seeds.
            restart_mass = _select_by_walk(
                {is_trust: 1 - inflow for is_trust, inflow, _ in walk_totals}
            )
            rank = F.col("inflow") + restart_mass * F.col("restart")
            residual = max((delta for _, _, delta in walk_totals), default=0)
    return state.select("node.*", rank.alias("rank"))


def _build_transitions(links: DataFrame, damping: float) -> DataFrame:
    """Build ``(node, next)`` edges with their damped transition probability in ``chance``."""
    forward = links.select(
        _make_node(F.lit(True), "source"), _make_node(F.lit(True), "target")
    )
    backward = links.select(
        _make_node(F.lit(False), "target"), _make_node(F.lit(False), "source")
    )
    edges = forward.union(backward).toDF("node", "next")
    transition_probs = edges.groupBy("node").agg(
        (damping / F.count("*")).alias("chance")
    )
    return join_lookup(edges, transition_probs, ["node"])


def _propagate_ranks(
    state: DataFrame, rank: Column, graph: PartitionedEdges
) -> DataFrame:
    contributions = graph.join(state.select("node", rank.alias("rank"))).select(
        F.col("next").alias("node"), (F.col("rank") * F.col("chance")).alias("flow")
    )
    restart, old_inflow, new_inflow = (
        F.zeroifnull(F.sum(name)) for name in ("restart", "inflow", "flow")
    )
    return (
        state.unionByName(contributions, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            restart.alias("restart"),
            new_inflow.alias("inflow"),
            F.abs(new_inflow - old_inflow).alias("moved"),
        )
    )


def _make_node(is_trust: Column, host_col: str) -> Column:
    return F.struct(is_trust.alias("is_trust"), F.col(host_col).alias("host"))


def _select_by_walk(values: dict[bool, float]) -> Column:
    return F.when(F.col("node.is_trust"), values.get(True, 1)).otherwise(
        values.get(False, 1)
    )
