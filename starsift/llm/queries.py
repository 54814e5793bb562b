"""Queries that run each operator with default settings on a data directory's Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm import presets
from starsift.llm.chat import format_conversations
from starsift.llm.decontamination import find_contamination
from starsift.llm.language_model import fit_and_score
from starsift.llm.line_dedup import remove_repeated_lines
from starsift.llm.mixing import mix_sources, word_count
from starsift.llm.quality import evaluate_quality
from starsift.llm.simhash import near_duplicate_groups
from starsift.llm.tables import read_table
from starsift.llm.token_counts import count_tokens
from starsift.llm.token_store import TokenStore
from starsift.llm.url_filter import evaluate_pages
from starsift.llm.vocabularies import read_vocabulary
from starsift.operators.partitioning import ensure_parallelism
from starsift.sources.scratch import new_scratch_path


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training mixture, with one row per document and epoch in which it is used."""
    docs = read_table(spark, data_dir, "documents").withColumns(
        {"domain": presets.MIXTURE_CONFIG.domain(), "n_tokens": word_count("text")}
    )
    return mix_sources(docs, presets.MIXTURE_CONFIG, tokens="n_tokens")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the three-line passages that occur earlier in the corpus."""
    return remove_repeated_lines(_read_documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, by URL rule or by host reputation."""
    pages = read_table(spark, data_dir, "pages")
    evaluated_df = evaluate_pages(pages, presets.seed_domains(spark), presets.URL_RULES)
    return evaluated_df.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations for training, excluding any that is a prefix of another."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition and fertility metrics and its quality check results."""
    vocabulary = read_vocabulary(presets.QUALITY_VOCABULARY)
    evaluated_df = evaluate_quality(
        _read_documents(spark, data_dir, "lang"), vocabulary
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    fertility_cols = [
        "script",
        "n_tokens",
        "chars_per_token",
        "fallback_share",
        "token_entropy",
    ]
    return evaluated_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "outside_band", *fertility_cols
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over the context length."""
    counts_df = count_tokens(
        _read_documents(spark, data_dir), read_vocabulary(presets.QUALITY_VOCABULARY)
    )
    return counts_df.drop("text").withColumn(
        "over_limit", F.col("n_tokens") > presets.CONTEXT_TOKENS
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination: overlap size, matched items and positions."""
    contamination_df = find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids = F.array_distinct(
        F.array_compact(F.col("matches.item_id").cast("array<string>"))
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.sort_array(item_ids), ","), 256).alias("items_sha256"),
        "contaminated",
        F.zeroifnull(F.array_max("matches.length")).alias("longest_match"),
        "matches",
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and read back their offsets, lengths and checksums."""
    store = TokenStore(spark, new_scratch_path(spark, "token-store"))
    vocabulary = read_vocabulary(presets.TRAINING_VOCABULARY)
    store.write(read_table(spark, data_dir, "documents"), vocabulary, presets.END_ID)
    return store.checksums()


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability with a class trigram model trained on 80% of the corpus."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    _, scores = fit_and_score(_read_documents(spark, data_dir), is_held_out)
    return scores


def _read_documents(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text", *more)
    )
