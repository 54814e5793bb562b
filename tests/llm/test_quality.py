import base64
import math
import random
import re
from collections import Counter
from itertools import cycle

from pyspark.sql import functions as F

from starsift.llm import queries
from starsift.llm.quality import (
    DEFAULT_QUALITY_THRESHOLDS,
    QualityThresholds,
    evaluate_quality,
    filter_by_quality,
)
from tests.comparison import assert_rows
from tests.llm.languages import STORIES
from tests.llm.samples import make_documents_df, make_edge_case_rows, make_prose

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
FERTILITY_COLUMNS = ["n_tokens", "chars_per_token", "fallback_share", "token_entropy"]


def reference_quality_metrics(text, tokenizer):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    base_metrics = (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )
    tokens = tokenizer.encode(text, out_type=str)
    if not tokens:
        return *base_metrics, 0, None, None, None
    n_tokens = len(tokens)
    n_fallback_tokens = sum(
        bool(re.fullmatch(r"<0x(?!0[9A-D])..>", token)) for token in tokens
    )
    entropy = sum(
        count / n_tokens * math.log2(n_tokens / count)
        for count in Counter(tokens).values()
    )
    return (
        *base_metrics,
        n_tokens,
        len(text) / n_tokens,
        n_fallback_tokens / n_tokens,
        entropy,
    )


def test_handles_edge_case_rows(spark, pieces, piece_library):
    rows = [*make_edge_case_rows(), (20, "a # b\n\n\na # b\nA # b\n \n \na # b")]
    quality_df = evaluate_quality(
        make_documents_df(spark, rows, "lang", "n_words", "record", "kept"), pieces
    )
    assert_rows(
        quality_df.select("doc_id", *BASE_COLUMNS, *FERTILITY_COLUMNS, "record"),
        [
            (doc_id, *reference_quality_metrics(text or "", piece_library), "mine")
            for doc_id, text in rows
        ],
    )


def test_each_metric_rejects_corresponding_low_quality_text(spark, pieces):
    # Synthetic samples: base64 noise, corrupted characters and filler.
    rng = random.Random(1)
    encoded = " ".join(base64.b64encode(rng.randbytes(12)).decode() for _ in range(100))
    corrupted = " ".join(f"word{chr(0xE000 + i)}" for i in range(200))
    filler = " ".join("".join(rng.choices(["ing", "tion"], k=9)) for _ in range(200))
    russian = "Утром мы долго шли вдоль реки к старому мосту и говорили о том, что будет зимой."
    rows = [
        (make_prose(3), "en", None),
        (make_prose(3), None, None),
        (russian, "ru", None),
        (encoded, "en", "chars_per_token"),
        (corrupted, "en", "fallback_share"),
        (filler, "en", "token_entropy"),
        (make_prose(3), "terse", "chars_per_token"),
    ]
    docs_df = spark.createDataFrame(rows, "text string, lang string, expected string")
    results = evaluate_quality(
        docs_df, pieces, DEFAULT_QUALITY_THRESHOLDS | {"terse": QualityThresholds(1, 2)}
    ).collect()
    assert [row.outside_band for row in results] == [row.expected for row in results]
    assert [row.kept for row in results] == [row.expected is None for row in results]
    assert [row.script for row in results[1:3]] == ["latin", "cyrillic"]


def test_rejects_menus_and_symbol_noise_below_min_chars_per_token(
    spark, pieces, piece_library
):
    # Build synthetic menu and symbol text by adding noise until prose falls below min_chars_per_token.
    def make_noisy_text(suffixes, n_words, threshold_ratio):
        words = make_prose(7, n_words).split()
        threshold = DEFAULT_QUALITY_THRESHOLDS["en"].min_chars_per_token
        for i, suffix in zip(range(n_words), cycle(suffixes)):
            words[i] += suffix
            text = " ".join(words)
            if (
                len(text) / len(piece_library.encode(text))
                < threshold_ratio * threshold
            ):
                return text

    menu_suffixes, symbol_suffixes = [f" ({n}) |" for n in range(97)], [
        "%&$#",
        "&%#$",
        "#&%*",
        "$%<&",
    ]
    short_symbol_text = " ".join(f"{n}%&" for n in range(10))
    texts = [
        make_noisy_text(menu_suffixes, 300, 0.96),
        make_noisy_text(symbol_suffixes, 600, 0.97),
        short_symbol_text,
    ]
    docs_df = spark.createDataFrame(
        [(text, "en") for text in texts], "text string, lang string"
    )
    quality_df = evaluate_quality(docs_df, pieces).select(
        "base_failed", "outside_band", "kept"
    )
    assert_rows(quality_df, [(False, "chars_per_token", False)] * 3)
    assert filter_by_quality(docs_df, pieces).collect() == []


def test_ordinary_prose_is_within_language_thresholds(spark, pieces):
    # Repeating a story preserves its ratios but removes the extra tolerance for short texts.
    rows = [(text * n, lang) for lang, (_, text) in STORIES.items() for n in (1, 200)]
    quality_df = evaluate_quality(
        spark.createDataFrame(rows, "text string, lang string"), pieces
    )
    expected = [(lang, STORIES[lang][0], None) for _, lang in rows]
    assert_rows(quality_df.select("lang", "script", "outside_band"), expected)


def test_detects_corruption_in_scripts_tokenized_per_character(spark, pieces):
    # Simulate corruption by replacing about every fifth character with a private-use code point.
    texts = [
        re.sub(r"(.{4})\w", "\\1\ue000", STORIES[lang][1])
        for lang in ("el", "he", "ar")
    ]
    docs_df = spark.createDataFrame(
        [(text * 200, None) for text in texts], "text string, lang string"
    )
    assert_rows(
        evaluate_quality(docs_df, pieces).select("outside_band"),
        [("fallback_share",)] * 3,
    )


def test_base_rules_at_boundary_values(spark, pieces):
    def make_text_with_repeated_ngram(n_words):
        return " ".join(["a b c d e", *map(str, range(n_words - 10)), "a b c d e"])

    texts = [
        make_prose(4, 9),
        make_prose(4, 10),
        make_text_with_repeated_ngram(49),
        make_text_with_repeated_ngram(50),
    ]
    quality_df = evaluate_quality(
        make_documents_df(spark, list(enumerate(texts)), "lang"), pieces
    )
    assert [row.base_failed for row in quality_df.collect()] == [
        True,
        False,
        True,
        False,
    ]


def test_filtering_leaves_rows_unchanged(spark, pieces):
    rows = [(1, make_prose(5)), (1, make_prose(5)), (2, None), (None, make_prose(6))]
    docs_df = make_documents_df(spark, rows, "lang", "kept", "row")
    assert (
        filter_by_quality(docs_df, pieces).collect()
        == docs_df.filter("text IS NOT NULL").collect()
    )
    assert filter_by_quality(docs_df.limit(0), pieces).collect() == []


def test_sample_tables_match_reference(
    spark, data_dir, sample_documents, piece_library
):
    quality_df = queries.quality_verdicts(spark, data_dir)
    assert_rows(
        quality_df.select("doc_id", *BASE_COLUMNS, *FERTILITY_COLUMNS),
        [
            (row.doc_id, *reference_quality_metrics(row.text, piece_library))
            for row in sample_documents
        ],
    )
    labelled_df = quality_df.join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    pass_rates_df = (
        labelled_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(F.avg(F.expr("int(kept)")))
    )
    pass_rates = dict(pass_rates_df.collect())
    assert pass_rates[1] > 0.99 and pass_rates[0] < pass_rates[1]
