"""TextRank centrality over the word co-occurrence graph (Mihalcea and Tarau, 2004)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.graph import PartitionedEdges
from starsift.operators.nesting import unnest
from starsift.operators.partitioning import shuffles_sized_for
from starsift.operators.vocabulary import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    look_up_token_ids,
    count_terms,
)
from starsift.sources.scratch import checkpoint

_CHECKPOINT_EVERY = 4


def word_centrality(
    documents: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute weighted PageRank (``score``) and degree (``strength``) for each vocabulary word."""
    frequent_terms = count_terms(documents).filter(thresholds.are_met())
    vocabulary = checkpoint(
        frequent_terms.withColumn("token_id", F.monotonically_increasing_id())
    )
    edges = checkpoint(
        _build_cooccurrence_edges(look_up_token_ids(documents, vocabulary))
    )

    strengths = edges.groupBy("token_id").agg(F.sum("weight").alias("strength"))
    n_words = max(vocabulary.count(), 1)
    n_isolated = n_words - strengths.count()

    # Isolated words share one baseline score, which every connected word also receives. It
    # follows its own recurrence, so it needs no aggregation.
    baseline = 1 / n_words
    scores = strengths.withColumn("score", F.lit(baseline))
    incoming_score = F.sum(F.col("score") * F.col("weight") / F.col("strength"))
    with (
        shuffles_sized_for(edges.sparkSession, edges.count()),
        PartitionedEdges(edges, "token_id") as by_source,
    ):
        for iteration in range(1, iterations + 1):
            baseline = (1 - damping + damping * n_isolated * baseline) / n_words
            scores = (
                by_source.join(scores)
                .groupBy(F.col("neighbour").alias("token_id"))
                .agg(
                    F.sum("weight").alias("strength"),
                    (baseline + damping * incoming_score).alias("score"),
                )
            )
            if iteration % _CHECKPOINT_EVERY == 0 or iteration == iterations:
                scores = checkpoint(scores)

    scored = vocabulary.join(scores, "token_id", "left").select(
        "word", "strength", "score"
    )
    return scored.fillna({"strength": 0, "score": baseline})


def _build_cooccurrence_edges(encoded: DataFrame) -> DataFrame:
    """Count adjacent token pairs and emit edges in both directions, excluding self-loops."""
    n_pairs = F.greatest(F.size("token_ids") - 1, F.lit(0))
    bigrams = F.arrays_zip(
        F.slice("token_ids", 1, n_pairs).alias("left"),
        F.slice("token_ids", 2, n_pairs).alias("right"),
    )
    left, right = F.col("left"), F.col("right")
    counts = (
        unnest(encoded, [], bigrams)
        .filter(left != right)
        .groupBy(
            F.least(left, right).alias("left"), F.greatest(left, right).alias("right")
        )
        .agg(F.count("*").alias("weight"))
    )
    symmetric_edges = F.stack(F.lit(2), left, right, right, left).alias(
        "token_id", "neighbour"
    )
    return counts.select(symmetric_edges, "weight")
