"""Brute-force reference implementations used to verify the library's text processing."""

import math
from collections import Counter
from collections.abc import Collection, Mapping, Sequence

import pyarrow.parquet as pq
import regex


def words(text: str | None) -> list[str]:
    text = (text or "").casefold()
    text = regex.sub(r"(n't|'(s|m|d|ll|re|ve))(?![\p{L}\p{N}_])", " ", text)
    text = regex.sub(r'[\p{White_Space},:;@#$%&?!*"()\[\]{}<>]|--|\.\.+', " ", text)
    text = regex.sub(r"\.( |\Z)", " ", text)
    return [token for token in text.split(" ") if token.isalpha()]


def terms(
    text: str | None, stop_words: Collection[str], lemmas: Mapping[str, str]
) -> list[str]:
    lemmatized = (lemmas.get(word, word) for word in words(text))
    return [word for word in lemmatized if word not in stop_words and len(word) >= 3]


def compute_idf(
    documents: Sequence[list[str]], min_occurrences: int, min_documents: int
) -> dict:
    occurrences = Counter(word for document in documents for word in document)
    doc_frequencies = Counter(word for document in documents for word in set(document))
    return {
        word: math.log(len(documents) / n)
        for word, n in doc_frequencies.items()
        if n >= min_documents and occurrences[word] >= min_occurrences
    }


def keywords(document: list, weights: Mapping, k: int) -> list:
    counts = Counter(word for word in document if word in weights)
    scores = Counter(
        {word: n / counts.total() * weights[word] for word, n in counts.items()}
    )
    return [word for word, _ in scores.most_common(k)]


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_reviews_with_terms(data_dir: str) -> list[dict]:
    stop_words = {row["word"] for row in read_rows(data_dir, "stop_words")}
    lemmas = {row["form"]: row["lemma"] for row in read_rows(data_dir, "noun_lemmas")}
    return [
        row | {"terms": terms(row["review_body"], stop_words, lemmas)}
        for row in read_rows(data_dir, "reviews")
    ]
