"""Tokenise free text into case-folded words.

These are Arrow UDFs because Spark has no Unicode case folding, and because batching lets
the rules run once per distinct chunk of text instead of once per occurrence.
"""

import re
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from starsift.functions.arrays import (
    factorize,
    get_parent_indices,
    to_lists,
    vectorized,
)

# Separators are replaced with spaces in this order: clitics, whitespace and punctuation, then
# sentence-final full stops.
_TOKEN_SEPARATORS = (
    re.compile(r"(?:n't|'s|'m|'d|'ll|'re|'ve)(?!\w)"),
    re.compile(r'[^\S\x1c-\x1f]|[,:;@#$%&?!*"()\[\]{}<>]|--|\.{2,}'),
    re.compile(r"\.(?= |\Z)"),
)


def split_words(text: Column) -> Column:
    """Tokenise text into case-folded words, keeping order and duplicates. Null text gives ``[]``.

    ``Straße`` and ``STRASSE`` become the same word. Only alphabetic tokens are kept, so
    ``well-made`` and ``mp3`` are dropped, not cleaned.
    """

    def words(texts: pa.Array) -> pa.ListArray:
        return tokenize_batch(texts, _tokenize_chunk)

    return vectorized(words, "array<string>")(text)


def _tokenize_chunk(piece: str) -> list[str]:
    piece = piece.casefold()
    if piece.isalpha():
        return [piece]
    for pattern in _TOKEN_SEPARATORS:
        piece = pattern.sub(" ", piece)
    return [word for word in piece.split(" ") if word.isalpha()]


def tokenize_batch(
    texts: pa.Array, tokenizer: Callable[[str], list[str]]
) -> pa.ListArray:
    """Split texts on whitespace and tokenise the chunks, once per distinct chunk in the batch."""
    chunks = pc.ascii_split_whitespace(texts.fill_null(""))
    uniques, codes = factorize(chunks.flatten())
    words = pa.array(list(map(tokenizer, uniques)), pa.list_(pa.string())).take(codes)
    return pa.ListArray.from_arrays(words.offsets.take(chunks.offsets), words.values)


def make_bigrams(terms: Column) -> Column:
    """Return the overlapping bigrams of ``terms`` in order, each joined by a space."""

    def phrases(lists: pa.ListArray) -> pa.ListArray:
        words = lists.flatten().cast(pa.string())
        row_indices = get_parent_indices(lists)
        same_row = row_indices[:-1] == row_indices[1:]
        bigrams = pc.binary_join_element_wise(words[:-1], words[1:], " ")
        return to_lists(bigrams.filter(same_row), row_indices[1:][same_row], len(lists))

    return vectorized(phrases, "array<string>")(terms)
