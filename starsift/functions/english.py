"""Sentence-aware English tokenisation and pluralisation rules."""

import html
import re
import unicodedata
from collections.abc import Set
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.arrays import vectorized
from starsift.functions.text import tokenize_batch

# Treated as abbreviations when followed by a full stop mid-sentence.
ABBREVIATIONS = frozenset(
    "approx ave corp dept dr est etc fig ft hr hrs inc jr lb lbs ltd min misc mr mrs ms oz pcs "
    "prof qty sr st tbsp tsp vol vs yr yrs".split()
)

# Abbreviations that precede a name, so a capital after them does not start a sentence.
_NAME_PREFIXES = frozenset("dr mr mrs ms prof st vs".split())

# Contractions and their two-word expansions.
CONTRACTIONS = {
    "ain't": "is not",
    "can't": "can not",
    "cannot": "can not",
    "gimme": "give me",
    "gonna": "going to",
    "gotta": "got to",
    "lemme": "let me",
    "shan't": "shall not",
    "wanna": "want to",
    "won't": "will not",
}

# Pairs of (plural suffix, candidate singular suffix).
PLURAL_ENDINGS = (
    ("s", ""),
    ("ches", "ch"),
    ("ies", "y"),
    ("men", "man"),
    ("oes", "o"),
    ("ses", "s"),
    ("shes", "sh"),
    ("ves", "f"),
    ("ves", "fe"),
    ("xes", "x"),
    ("zes", "z"),
)

IRREGULAR_PLURALS = {
    "children": "child",
    "feet": "foot",
    "geese": "goose",
    "men": "man",
    "mice": "mouse",
    "teeth": "tooth",
    "women": "woman",
}

# Words that have a plural-like suffix but are not plurals.
_NON_PLURAL_PATTERN = (
    r"(ss|us|is|\A(always|clothes|lens|news|perhaps|series|species))\z"
)

_MARKUP_TAG = r"</?[A-Za-z][^<>]*>"
_APOSTROPHES = str.maketrans("‘’ʼ", "'''")
# Whitespace, punctuation, dashes, quotes and emoji. Word-internal punctuation is kept.
_WORD_SEPARATOR = re.compile(r"[^\w'./@\-]|--+|\.{2,}")
# A sentence boundary without a space: matches in "old.Great" but not in "shop.com".
_UNSPACED_SENTENCE_BOUNDARY = re.compile(r"(?<=[^\W\d_]{2}\.)(?=[A-Z])")
# Follows a sentence-final full stop: optional quotes or spaces, then a capital or end of text.
_SENTENCE_BOUNDARY = r"[^\pL\pN,;:]*(?:\p{Lu}|$)"
_CLITICS = re.compile(r"(?:n't|'s|'m|'d|'ll|'re|'ve)+\Z")


def split_english(text: Column, abbreviations: Set[str] = ABBREVIATIONS) -> Column:
    """Tokenise text into case-folded words, handling markup, abbreviations and Unicode punctuation.

    Abbreviations are detected from the text after the full stop and dropped:
    ``see fig. 3`` has an abbreviation, while ``I ate a fig. It was ripe`` has a sentence boundary.
    """
    abbrev_pattern = "|".join(map(re.escape, sorted(abbreviations - _NAME_PREFIXES)))
    sentence_end_pattern = rf"\b((?i:{abbrev_pattern}))\.({_SENTENCE_BOUNDARY})"
    tokenizer = partial(_tokenize_chunk, abbreviations=abbreviations)

    def english_words(texts: pa.Array) -> pa.ListArray:
        texts = pc.replace_substring_regex(texts, _MARKUP_TAG, " ")
        if abbrev_pattern:
            texts = pc.replace_substring_regex(texts, sentence_end_pattern, r"\1 \2")
        return tokenize_batch(texts, tokenizer)

    return vectorized(english_words, "array<string>")(text)


def _tokenize_chunk(piece: str, abbreviations: Set[str]) -> list[str]:
    piece = unicodedata.normalize("NFKC", html.unescape(piece)).translate(_APOSTROPHES)
    words = []
    for token in (
        _WORD_SEPARATOR.sub(" ", _UNSPACED_SENTENCE_BOUNDARY.sub(" ", piece))
        .casefold()
        .split()
    ):
        stripped = token.strip("'.")
        if token.endswith(".") and stripped in abbreviations:
            continue
        words += CONTRACTIONS.get(stripped, _CLITICS.sub("", stripped)).split()
    return [word for word in words if word.isalpha()]


def singular_candidates(word: Column) -> Column:
    """Return suffix-based singular candidates for ``word``; null where a rule doesn't match."""
    candidates = [
        _replace_suffix(word, plural, singular) for plural, singular in PLURAL_ENDINGS
    ]
    return F.when(~word.rlike(_NON_PLURAL_PATTERN), F.array(*candidates))


def plural_candidates(noun: Column) -> Column:
    """Return suffix-based plural candidates for ``noun``; null where a rule doesn't match."""
    return F.array(
        [_replace_suffix(noun, singular, plural) for plural, singular in PLURAL_ENDINGS]
    )


def _replace_suffix(word: Column, old: str, new: str) -> Column:
    return F.when(
        word.endswith(old),
        F.concat(F.left(word, F.length(word) - len(old)), F.lit(new)),
    )
