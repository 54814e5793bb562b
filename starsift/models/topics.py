"""Topic modelling of encoded reviews, with per-topic word weights for word clouds.

The model is latent Dirichlet allocation (Blei et al., 2003), fitted by variational EM. Every pass
reads every review and every vocabulary word. Topic weights are stored as a table with one row per
word and accessed through a ``LookupTable``, so the vocabulary may be of any size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.topics import EXPECTED_COUNTS_TYPE, expected_counts
from starsift.operators.dictionary import LookupTable
from starsift.operators.nesting import unnest
from starsift.operators.ordering import top_k
from starsift.operators.vocabulary import parse_documents
from starsift.sources.scratch import IterationCheckpointer, staged

# Pseudocount added to every word in every topic, so that no probability gets stuck at zero.
_SMOOTHING = 0.01


def learn_topics(
    encoded: DataFrame,
    vocabulary: DataFrame,
    n_topics: int = 12,
    words_per_topic: int = 50,
) -> DataFrame:
    """Return each topic's most relevant words, with their in-topic probability as ``weight``.

    Relevance (Sievert and Shirley, 2014) is that probability divided by the square root of the
    word's document frequency. This keeps globally common words from dominating every topic.
    """
    counts = fit_topics(encoded, vocabulary, n_topics)
    topic_words = counts.join(vocabulary, "token_id").select(
        "word",
        "n_documents",
        F.posexplode(_topic_word_probabilities(counts, n_topics)).alias(
            "topic_id", "weight"
        ),
    )
    relevance = F.col("weight") / F.sqrt("n_documents")
    top_words = top_k(
        topic_words, [relevance.desc(), "word"], words_per_topic, ["topic_id"]
    )
    return top_words.select("topic_id", "position", "word", "weight")


def fit_topics(
    encoded: DataFrame,
    vocabulary: DataFrame,
    n_topics: int,
    passes: int = 12,
    seed: int = 1,
) -> DataFrame:
    """Fit LDA and return ``n_documents`` and per-topic ``counts`` for each observed ``token_id``.

    Terms are deduplicated within each review, so a repeated word counts once.
    """
    topics = range(n_topics)
    jitters = [
        F.pmod(F.xxhash64("token_id", F.lit(topic), F.lit(seed)), 1000)
        for topic in topics
    ]
    # Start from near-uniform weights, so that the data separates the topics rather than the noise.
    table = vocabulary
    weights = F.array([1 + jitter / 3000 for jitter in jitters])
    counts = F.array([F.sum(F.col("counts")[topic]) for topic in topics]).alias(
        "counts"
    )
    n_documents = F.sum("n_documents").alias("n_documents")

    rarity = None
    checkpointer = IterationCheckpointer()
    with staged(
        parse_documents(encoded).select(F.array_distinct("terms").alias("terms"))
    ) as documents:
        for _ in range(passes):
            table = table.withColumn("weights", weights)
            weight_lookup = LookupTable(table, "token_id", "weights", rarity=rarity)
            expectations = weight_lookup.apply(
                documents, expected_counts, "found", EXPECTED_COUNTS_TYPE
            )
            by_token = unnest(expectations, [], F.col("found")).groupBy("token_id")
            table = checkpointer.stage(by_token.agg(counts, n_documents))
            weights, rarity = _topic_word_probabilities(table, n_topics), -F.col(
                "n_documents"
            )
    return table


def _topic_word_probabilities(counts: DataFrame, n_topics: int) -> Column:
    """Return an array column of a word's smoothed probability within each topic."""
    smoothed = [F.col("counts")[topic] + _SMOOTHING for topic in range(n_topics)]
    totals = counts.agg(*map(F.sum, smoothed)).first()
    return F.array([count / F.lit(total) for count, total in zip(smoothed, totals)])
