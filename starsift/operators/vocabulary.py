"""Term statistics, vocabulary building and document encoding.

A ``documents`` DataFrame has an array column ``terms``. Functions that take ``by`` treat each
group as a separate corpus. The grouping columns must not be null.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.lookups import found_values
from starsift.functions.tfidf import bag_of_words, inverse_document_frequency
from starsift.functions.token_ids import format_token_ids, parse_token_ids
from starsift.operators.dictionary import LookupTable
from starsift.operators.nesting import unnest
from starsift.operators.ordering import with_index
from starsift.operators.partitioning import ensure_parallelism
from starsift.operators.skew import join_group_summary
from starsift.sources.scratch import checkpoint, stage


@dataclass(frozen=True)
class Thresholds:
    """Minimum frequencies for including a term in the vocabulary. Both bounds are inclusive."""

    min_occurrences: int = 500
    min_documents: int = 50

    def are_met(self) -> Column:
        is_frequent = F.col("n_occurrences") >= self.min_occurrences
        return is_frequent & (F.col("n_documents") >= self.min_documents)


DEFAULT_THRESHOLDS = Thresholds()

# For subsets of the reviews and for phrases, both of which have far lower counts.
LOW_THRESHOLDS = Thresholds(min_occurrences=20, min_documents=5)


def count_terms_per_document(
    documents: DataFrame, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per document and distinct ``word``, with its ``term_count``."""
    return unnest(documents, keep_cols, bag_of_words(F.col("terms")))


def count_terms(documents: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_occurrences`` and ``n_documents`` for each ``word``.

    Repeated terms are counted within each row, so the shuffle contains only partial aggregates
    and no document ids.
    """
    return (
        count_terms_per_document(documents, by)
        .groupBy(*by, "word")
        .agg(
            F.sum("term_count").alias("n_occurrences"),
            F.count("*").alias("n_documents"),
        )
    )


def roll_up_term_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate the output of ``count_terms`` to a coarser grain."""
    return counts.groupBy(*by, "word").agg(
        F.sum("n_occurrences").alias("n_occurrences"),
        F.sum("n_documents").alias("n_documents"),
    )


def count_documents(documents: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the documents in each corpus, including those with no terms."""
    return documents.groupBy(*by).agg(F.count("*").alias("corpus_size"))


def with_idf(
    counts: DataFrame, documents: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add an ``idf`` column to ``counts``, which must contain ``n_documents``."""
    idf = inverse_document_frequency(F.col("n_documents"), F.col("corpus_size"))
    with_corpus_size = join_group_summary(counts, count_documents(documents, by), by)
    return with_corpus_size.select(*counts.columns, idf.alias("idf"))


def build_vocabulary(
    documents: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the words that meet ``thresholds``, with occurrence and document counts and ``idf``.

    The term counts are computed eagerly.
    """
    frequent_terms = checkpoint(count_terms(documents, by).filter(thresholds.are_met()))
    return with_idf(frequent_terms, documents, by)


def assign_token_ids(words: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Assign zero-based token ids to the words of each corpus, in alphabetical order."""
    return with_index(words, ["word"], "token_id", by)


def extend_vocabulary(vocabulary: DataFrame, words: DataFrame) -> DataFrame:
    """Append unseen ``words`` to ``vocabulary``, assigning ids after its current maximum.

    Existing ids never change, so previously encoded documents stay valid.
    """
    next_id = F.coalesce(vocabulary.agg(F.max("token_id")).scalar() + 1, F.lit(0))
    new_words = words.select("word").join(vocabulary, "word", "left_anti")
    new_entries = with_index(new_words, ["word"], "token_id", start=next_id)
    return vocabulary.select("word", "token_id").unionByName(new_entries)


def look_up_token_ids(
    documents: DataFrame, vocabulary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Replace ``terms`` with a ``token_ids`` array, dropping out-of-vocabulary terms."""
    rarity = -F.col("n_documents") if "n_documents" in vocabulary.columns else None
    token_id_lookup = LookupTable(vocabulary, "word", "token_id", by, rarity)
    return token_id_lookup.apply(documents, found_values, "token_ids", "array<bigint>")


def encode_documents(
    documents: DataFrame, vocabulary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Apply ``look_up_token_ids`` and format the ids as a space-delimited string for storage."""
    encoded = look_up_token_ids(documents, vocabulary, by)
    return encoded.withColumn("token_ids", format_token_ids(F.col("token_ids")))


def parse_documents(encoded: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Parse encoded reviews into documents whose ``terms`` are token ids."""
    terms = parse_token_ids(F.col("token_ids"))
    return ensure_parallelism(encoded.select(*keep_cols, "token_ids")).select(
        *keep_cols, terms.alias("terms")
    )


def decode_documents(
    encoded: DataFrame, vocabulary: DataFrame, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Decode token ids to words and materialise the result, dropping reviews with no known id."""
    word_lookup = LookupTable(vocabulary, "token_id", "word")
    decoded = word_lookup.apply(
        parse_documents(encoded, keep_cols), found_values, "terms", "array<string>"
    )
    return stage(decoded).filter(F.size("terms") > 0)


def token_idf(documents: DataFrame) -> DataFrame:
    """Compute ``n_documents`` and ``idf`` per ``token_id`` in the output of ``parse_documents``."""
    # Append a null sentinel token to every document, so that its count equals the corpus size.
    tokens = F.explode(
        F.array_append(F.array_distinct("terms"), F.lit(None).cast("bigint"))
    )
    counts = documents.select(tokens.alias("token_id")).groupBy("token_id")
    counts = checkpoint(counts.agg(F.count("*").alias("n_documents")))
    corpus_size = counts.agg(F.max("n_documents")).scalar()
    idf = inverse_document_frequency(F.col("n_documents"), corpus_size)
    return counts.filter(F.col("token_id").isNotNull()).withColumn("idf", idf)
