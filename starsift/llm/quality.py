"""Quality rules based on tokeniser fertility.

A public vocabulary is trained on ordinary prose, so it encodes prose compactly. Symbol-heavy text,
menus and encoded data need more tokens per character, corrupted text triggers byte fallback, and
repetitive filler has low token entropy. The expected ranges depend on the language, so each
language or script has its own thresholds.
"""

import string
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from starsift.functions.names import make_unique_column_name
from starsift.llm.batches import WHITE_SPACE, as_bytes, rebatch_texts
from starsift.llm.columns import with_fields
from starsift.llm.vocabularies import Encoder, Vocabulary, broadcast_encoder

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"

# Entropy is compared with its maximum, log2(n_tokens), with n_tokens capped at this value.
_ENTROPY_TOKENS = 256
# Number of outlier tokens (names, numbers, etc.) tolerated when checking the thresholds.
_OUTLIER_TOKEN_ALLOWANCE = 20

# The UTF-8 lead bytes of each script's letters.
_SCRIPTS = {
    "other": [*range(0xD5, 0xD7), *range(0xDC, 0xE0), 0xE1],
    "latin": [*string.ascii_letters.encode(), *range(0xC3, 0xCA)],
    "greek": [0xCE, 0xCF],
    "cyrillic": [*range(0xD0, 0xD5)],
    "hebrew": [0xD7],
    "arabic": [*range(0xD8, 0xDC)],
    "brahmic": [0xE0],
    "cjk": [*range(0xE3, 0xEE)],
}
_SCRIPT_OF_BYTE = np.array(
    [np.isin(np.arange(256), lead_bytes) for lead_bytes in _SCRIPTS.values()], int
)

_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_tokens",
)
_RATES = ("chars_per_token", "fallback_share", "token_entropy")
_METRICS_TYPE = pa.struct(
    dict.fromkeys(_COUNTS, pa.int64())
    | dict.fromkeys(_RATES, pa.float64())
    | {"script": pa.utf8()}
)


@dataclass(frozen=True)
class QualityThresholds:
    """Accepted ranges for text metrics. ``min_entropy`` is a fraction of the maximum entropy."""

    min_chars_per_token: float
    max_chars_per_token: float = 6.5
    max_fallback_share: float = 0.05
    min_entropy: float = 0.5


# Keyed by language code or script. Tuned for a 32,000-piece vocabulary trained mostly on English.
DEFAULT_QUALITY_THRESHOLDS = {
    "en": QualityThresholds(2.45),
    "de": QualityThresholds(2.45),
    "fr": QualityThresholds(2.2),
    "es": QualityThresholds(2.15),
    "vi": QualityThresholds(1.15, 4.0, 0.15),
    "latin": QualityThresholds(1.6, max_fallback_share=0.1),
    "cyrillic": QualityThresholds(1.4, 5.0, 0.1),
    "greek": QualityThresholds(0.7, 3.0, 0.25, 0.4),
    "hebrew": QualityThresholds(0.7, 3.0, 0.25, 0.4),
    "arabic": QualityThresholds(0.7, 3.0, 0.25, 0.4),
    "cjk": QualityThresholds(0.5, 3.0, 0.6),
    "brahmic": QualityThresholds(0.3, 3.0, 1.0, 0.35),
    "other": QualityThresholds(0.3, 3.0, 0.9, 0.4),
}


def evaluate_quality(
    docs: DataFrame,
    vocabulary: Vocabulary,
    thresholds: Mapping[str, QualityThresholds] = DEFAULT_QUALITY_THRESHOLDS,
) -> DataFrame:
    """Add quality metrics and check results, computed over each row's full ``text``.

    The metrics come from ``compute_text_metrics``. ``base_failed`` flags a text of under ten words
    or with over 20% of its words in repeated passages. ``outside_band`` names the first metric
    that violates its thresholds, or is null. ``kept`` is true if the text passes both checks.

    Thresholds are looked up by the row's ``lang``. If that is null or not in ``thresholds``, the
    lookup falls back to the text's script and then to ``thresholds["other"]``. Null text is treated
    as empty and is never kept. Rows are evaluated independently: duplicate rows get the same
    result, and empty input gives empty output.
    """
    metrics_df = with_fields(docs, compute_text_metrics("text", vocabulary))
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    checks = {
        "base_failed": (n_words < MIN_WORDS) | is_repetitive,
        "outside_band": _find_threshold_violation(thresholds),
    }
    passes_checks = ~F.col("base_failed") & F.col("outside_band").isNull()
    return metrics_df.withColumns(checks).withColumn("kept", passes_checks)


def filter_by_quality(
    docs: DataFrame,
    vocabulary: Vocabulary,
    thresholds: Mapping[str, QualityThresholds] = DEFAULT_QUALITY_THRESHOLDS,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged."""
    row_col = make_unique_column_name(docs, "row")
    evaluated_df = evaluate_quality(
        docs.select("text", "lang", F.struct("*").alias(row_col)),
        vocabulary,
        thresholds,
    )
    return evaluated_df.where("kept").select(f"{row_col}.*")


def _find_threshold_violation(thresholds: Mapping[str, QualityThresholds]) -> Column:
    def get_threshold(name: str) -> Column:
        values = [float(getattr(entry, name)) for entry in thresholds.values()]
        threshold_map = F.map_from_arrays(F.lit(list(thresholds)), F.lit(values))
        lookups = [
            F.try_element_at(threshold_map, F.col(key)) for key in ("lang", "script")
        ]
        return F.coalesce(*lookups, F.lit(getattr(thresholds["other"], name)))

    # Rates vary more for short texts, so the tolerance scales with the standard error, capped at
    # what a few outlier tokens can explain.
    tolerance = F.least(
        2 / F.sqrt("n_tokens"), _OUTLIER_TOKEN_ALLOWANCE / F.col("n_tokens")
    )
    chars_per_token = F.col("chars_per_token")
    entropy = F.col("token_entropy")
    max_entropy = F.log2(F.least("n_tokens", F.lit(_ENTROPY_TOKENS)))
    return (
        F.when(F.col("n_tokens") == 0, None)
        .when(
            F.col("fallback_share") > get_threshold("max_fallback_share") + tolerance,
            "fallback_share",
        )
        .when(
            chars_per_token < get_threshold("min_chars_per_token") * (1 - tolerance),
            "chars_per_token",
        )
        .when(
            chars_per_token > get_threshold("max_chars_per_token") * (1 + tolerance),
            "chars_per_token",
        )
        .when(entropy < get_threshold("min_entropy") * max_entropy, "token_entropy")
    )


def compute_text_metrics(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return a struct of text metrics. Words are case-sensitive and split on ASCII whitespace.

    * ``n_words`` and ``word_chars``: the number of words and of code points in them.
    * ``n_symbols``: the number of characters from ``SYMBOLS``.
    * ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: the number of words covered by 5-grams that occur more than once.
    * ``n_tokens``, ``chars_per_token``, ``fallback_share`` (the fraction of byte-fallback tokens)
      and ``token_entropy`` (in bits). The three rates are null if there are no tokens.
    * ``script``: the script with the most letters.
    """
    get_encoder = broadcast_encoder(Encoder(vocabulary))
    fallback_ids = vocabulary.fallback_ids()

    @F.arrow_udf(from_arrow_type(_METRICS_TYPE))
    def text_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in rebatch_texts(batches):
            ids, offsets = get_encoder().ids(texts)
            is_fallback = np.isin(np.arange(ids.max(initial=0) + 1), fallback_ids)
            rows = [
                _compute_metrics(text.as_py(), ids[start:end], is_fallback)
                for text, (start, end) in zip(as_bytes(texts), pairwise(offsets))
            ]
            yield pa.array(rows, _METRICS_TYPE)

    return text_metrics(F.make_valid_utf8(text))


def _compute_metrics(
    text: bytes, ids: np.ndarray, is_fallback: np.ndarray
) -> dict[str, object]:
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    n_chars = len(text) - byte_counts[0x80:0xC0].sum()
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    metrics = {
        "n_words": len(words),
        "word_chars": n_chars - byte_counts[list(WHITE_SPACE)].sum(),
        "n_symbols": byte_counts[list(SYMBOLS)].sum(),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_tokens": len(ids),
        "script": list(_SCRIPTS)[(_SCRIPT_OF_BYTE @ byte_counts).argmax()],
    }
    if len(ids):
        unique_ids, counts = np.unique(ids, return_counts=True)
        probabilities = counts / len(ids)
        metrics["chars_per_token"] = n_chars / len(ids)
        metrics["fallback_share"] = probabilities[is_fallback[unique_ids]].sum()
        metrics["token_entropy"] = (probabilities * np.log2(1 / probabilities)).sum()
    return metrics


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[shift:] for shift in range(REPEAT_WINDOW))))
    if len(set(ngrams)) == len(ngrams):
        return 0
    counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return REPEAT_WINDOW + np.minimum(np.diff(starts), REPEAT_WINDOW).sum()
