"""Exact token counts, for budgets and length limits."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.batches import BATCH_BYTES
from starsift.llm.vocabularies import (
    SEGMENT_BYTES,
    Encoder,
    Vocabulary,
    broadcast_encoder,
)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each row's full ``text``; both are 0 for null.

    Rows are counted independently, without a shuffle, so duplicate rows are preserved and empty
    input gives empty output.
    """
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("bigint")
    return docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": token_count("text", vocabulary)}
    )


def token_count(
    text: Column | str,
    vocabulary: Vocabulary,
    batch_bytes: int = BATCH_BYTES,
    segment_bytes: int = SEGMENT_BYTES,
) -> Column:
    """Count the tokens produced by the vocabulary's tokeniser, excluding BOS and EOS tokens.

    Texts over ``segment_bytes`` are split at safe boundaries, and the segments are encoded in
    batches of about ``batch_bytes``. Neither setting affects the result. Only the counts are sent
    back from the Python workers.
    """
    get_encoder = broadcast_encoder(Encoder(vocabulary, batch_bytes, segment_bytes))

    @F.arrow_udf("bigint")
    def token_lengths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(get_encoder().lengths(texts))

    return token_lengths(F.make_valid_utf8(text))
