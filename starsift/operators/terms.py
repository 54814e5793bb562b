"""Review text preprocessing: tokenization, case folding, lemmatization and stop word removal."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.lookups import missing_keys, replaced_keys
from starsift.functions.text import split_words
from starsift.operators.dictionary import LookupTable
from starsift.operators.partitioning import ensure_parallelism

MIN_TERM_LENGTH = 3

# Tokenizes a string column into a column of word arrays.
Splitter = Callable[[Column], Column]


def tokenize(
    reviews: DataFrame, keep_cols: Sequence[str] = (), split: Splitter = split_words
) -> DataFrame:
    """Tokenize each review body into a ``terms`` array, retaining ``keep_cols``."""
    texts = ensure_parallelism(reviews.select(*keep_cols, "review_body"))
    return texts.withColumn("terms", split(F.col("review_body"))).drop("review_body")


class Lexicon:
    """Stop word and lemma lookup tables used to normalise words into terms.

    ``stop_words`` has a ``word`` column; ``lemmas`` has ``form`` (a unique key) and ``lemma``.
    """

    def __init__(
        self,
        stop_words: DataFrame,
        lemmas: DataFrame,
        min_length: int = MIN_TERM_LENGTH,
        split: Splitter = split_words,
    ):
        self._split = split
        self._stop_words = LookupTable(
            stop_words.withColumn("stop", F.lit(True)), "word", "stop"
        )
        self._lemmas = LookupTable(lemmas, "form", "lemma")
        self._min_length = min_length

    def lemmatize(self, documents: DataFrame) -> DataFrame:
        """Replace each known word form with its lemma. Replacement is not recursive."""
        return self._lemmas.apply(documents, replaced_keys, "terms", "array<string>")

    def remove_stop_words(self, documents: DataFrame) -> DataFrame:
        """Drop stop words and terms shorter than ``min_length``."""
        filter_terms = partial(missing_keys, min_length=self._min_length)
        return self._stop_words.apply(documents, filter_terms, "terms", "array<string>")

    def terms(self, reviews: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
        """Return each review's ``keep_cols`` and ``terms``, preserving term order and duplicates.

        Stop words are removed after lemmatization, so one is kept if its lemma is not a stop word.
        """
        return self.remove_stop_words(
            self.lemmatize(tokenize(reviews, keep_cols, self._split))
        )
