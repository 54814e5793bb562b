"""Stop words and lemmas, from files or from built-in English lists."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.english import IRREGULAR_PLURALS
from starsift.sources.tables import TABLE_SCHEMAS


def read_stop_words(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read stop words into a ``word`` column, defaulting to Spark's built-in English list."""
    if path:
        return _read_word_list(spark, path, "stop_words").dropna()
    stop_words = F.lit(StopWordsRemover.loadDefaultStopWords("english"))
    return spark.tvf.explode(stop_words).toDF("word")


def read_lemmas(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read a ``form`` to ``lemma`` lookup table, defaulting to common irregular plurals."""
    if path:
        return _read_word_list(spark, path, "noun_lemmas").dropna()
    forms = F.lit(list(IRREGULAR_PLURALS))
    lemmas = F.lit(list(IRREGULAR_PLURALS.values()))
    return spark.tvf.explode(F.map_from_arrays(forms, lemmas)).toDF("form", "lemma")


def read_nouns(spark: SparkSession, path: str) -> DataFrame:
    """Read a dictionary with columns ``noun`` and ``irregular_form`` (null for regular nouns)."""
    return _read_word_list(spark, path, "noun_dictionary")


def write_lemmas(lemmas: DataFrame, path: str) -> None:
    """Write a lemma table in the format ``read_lemmas`` expects. Fails if ``path`` exists."""
    lemmas.select("form", "lemma").write.save(path, _infer_format(path))


def _read_word_list(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    return spark.read.load(path, _infer_format(path), TABLE_SCHEMAS[table_name])


def _infer_format(path: str) -> str:
    return "parquet" if path.rstrip("/").endswith(".parquet") else "csv"
