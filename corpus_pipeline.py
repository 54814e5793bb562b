"""Five-stage pipeline that turns raw documents into a tokenised training mixture.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last preserve the input columns.
See each stage's operator for how it handles nulls, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.names import make_unique_column_name
from starsift.llm import presets
from starsift.llm.decontamination import drop_contaminated
from starsift.llm.mixing import mix_sources
from starsift.llm.quality import filter_by_quality
from starsift.llm.simhash import drop_near_duplicates
from starsift.llm.tables import read_table
from starsift.llm.token_store import TokenStore
from starsift.llm.vocabularies import read_vocabulary
from starsift.operators.partitioning import ensure_parallelism
from starsift.sources.scratch import IterationCheckpointer, new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, very short, repetitive or outside the token fertility range."""
    return filter_by_quality(
        ensure_parallelism(docs), read_vocabulary(presets.QUALITY_VOCABULARY)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(ensure_parallelism(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(
        ensure_parallelism(docs), read_table(spark, sf_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the mixture. An upsampled document appears once for each epoch that uses it."""
    epoch_col = make_unique_column_name(docs, "epoch")
    return mix_sources(docs, presets.MIXTURE_CONFIG, epoch=epoch_col).drop(epoch_col)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token ids to ORC and return each row's position, checksum and ``store`` path."""
    store = TokenStore(spark, new_scratch_path(spark, "token-store"))
    store.write(docs, read_vocabulary(presets.TRAINING_VOCABULARY), presets.END_ID)
    return store.checksums().withColumn("store", F.lit(store.path))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage_fn in STAGES:
        docs = checkpointer.stage(stage_fn(spark, docs, sf_dir))
    return docs
