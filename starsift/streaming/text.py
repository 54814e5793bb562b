"""Streaming jobs over review text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from starsift.operators.keywords import KeywordScorer
from starsift.operators.scores import drop_incomplete
from starsift.operators.terms import Lexicon
from starsift.operators.vocabulary import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    extend_vocabulary,
    count_terms,
)
from starsift.sources.scratch import cached
from starsift.sources.versioned import KeyedTable, SnapshotTable, summed_per
from starsift.streaming.job import StreamJob, deduplicate_deliveries


class GrowingVocabulary(StreamJob):
    """Builds a vocabulary from a review stream, adding words as they meet the frequency thresholds.

    Every word is counted from its first occurrence. Most never become frequent, so the counts are
    stored in a table rather than in executor state. Each batch extends the previous vocabulary, so
    token ids are stable.
    """

    _COUNTS = "word string, n_occurrences bigint, n_documents bigint"
    _VOCABULARY = (
        "word string, token_id bigint, n_occurrences bigint, n_documents bigint"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lexicon: Lexicon,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ):
        super().__init__(spark, folder)
        self._lexicon = lexicon
        self._thresholds = thresholds
        self._counts = KeyedTable(
            spark, f"{folder}/counts", self._COUNTS, summed_per("word")
        )
        self._vocabulary = SnapshotTable(
            spark, f"{folder}/vocabulary", self._VOCABULARY
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.select("review_body").writeStream.foreachBatch(self._publish)

    def _publish(self, reviews: DataFrame, batch_id: int) -> None:
        self._counts.commit(count_terms(self._lexicon.terms(reviews)), batch_id)
        with cached(
            self._counts.read(batch_id).filter(self._thresholds.are_met())
        ) as frequent:
            token_ids = extend_vocabulary(self._vocabulary.read(batch_id - 1), frequent)
            self._vocabulary.commit(token_ids.join(frequent, "word"), batch_id)

    def current(self) -> DataFrame:
        return self._vocabulary.read()


class KeywordVotes(StreamJob):
    """Aggregates word-cloud weights by category from a delivery stream using a fixed vocabulary."""

    _SCHEMA = "product_category string, word string, votes bigint"

    def __init__(
        self, spark: SparkSession, folder: str, lexicon: Lexicon, scorer: KeywordScorer
    ):
        super().__init__(spark, folder)
        self._lexicon = lexicon
        self._scorer = scorer
        merge = summed_per("product_category", "word")
        self._votes = KeyedTable(spark, f"{folder}/votes", self._SCHEMA, merge)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        valid = drop_incomplete(stream, ["product_category"])
        deliveries = deduplicate_deliveries(valid, "product_category", "review_body")
        return deliveries.writeStream.foreachBatch(self._publish)

    def _publish(self, deliveries: DataFrame, batch_id: int) -> None:
        group_cols = ["product_category"]
        self._votes.commit(
            self._scorer.votes(self._lexicon.terms(deliveries, group_cols), group_cols),
            batch_id,
        )

    def current(self) -> DataFrame:
        return self._votes.read()
