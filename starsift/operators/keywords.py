"""TF-IDF keyword extraction and vote counts used as word-cloud weights.

Each document contributes one vote to each of its top-scoring terms. Counting votes instead of
summing scores keeps one long or repetitive review from dominating a cloud.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.tfidf import best_terms, keywords_type, score_terms, scores_type
from starsift.operators.dictionary import LookupTable
from starsift.operators.nesting import unnest
from starsift.operators.ordering import top_k

KEYWORDS_PER_DOCUMENT = 10
MAX_CLOUD_WORDS = 500


class KeywordScorer:
    """Scores documents against a fixed ``idf`` lookup table without shuffling them.

    ``term`` is the lookup key column, either ``word`` or ``token_id``. If ``by`` is given, each
    group has its own vocabulary.
    """

    def __init__(
        self,
        vocabulary: DataFrame,
        term: str = "word",
        by: Sequence[str] = (),
        keywords_per_document: int = KEYWORDS_PER_DOCUMENT,
    ):
        self._term = term
        self._term_type = vocabulary.schema[term].dataType.simpleString()
        self._best_terms = partial(best_terms, k=keywords_per_document)
        self._idf = LookupTable(vocabulary, term, "idf", by, rarity=F.col("idf"))

    def matrix(self, documents: DataFrame) -> DataFrame:
        """Return the sparse TF-IDF matrix: one row per document and distinct vocabulary term."""
        scored = self._idf.apply(
            documents, score_terms, "scores", scores_type(self._term_type)
        )
        term_scores = unnest(scored, scored.columns[:-1], F.col("scores"))
        return term_scores.withColumnRenamed("term", self._term)

    def keywords(self, documents: DataFrame) -> DataFrame:
        """Replace ``terms`` with a ``keywords`` struct of top ``terms`` and ``scores``, ranked."""
        return_type = keywords_type(self._term_type)
        return self._idf.apply(documents, self._best_terms, "keywords", return_type)

    def votes(self, documents: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Count the documents in each group that have each term as a keyword."""
        exploded = unnest(
            self.keywords(documents), by, F.col("keywords.terms"), self._term
        )
        return exploded.groupBy(*by, self._term).agg(F.count("*").alias("votes"))


def top_words_by_votes(
    votes: DataFrame, n: int = MAX_CLOUD_WORDS, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` words by votes in each group, breaking ties lexicographically."""
    top_words = top_k(votes, [F.desc("votes"), "word"], n, by)
    return top_words.select(*by, "position", "word", "votes")


def decode_votes(
    votes: DataFrame, vocabulary: DataFrame, n: int = MAX_CLOUD_WORDS
) -> DataFrame:
    """Return the top ``n`` token ids by votes with their words (null if out of vocabulary)."""
    order_by = [F.desc("votes"), F.asc_nulls_last("word"), "token_id"]
    top_tokens = top_k(votes.join(vocabulary, "token_id", "left"), order_by, n)
    return top_tokens.select("position", "token_id", "word", "votes")
