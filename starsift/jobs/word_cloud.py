"""Compute word-cloud weights from review files in four stages, each writing headerless CSV.

==============  ================================================
``all_tokens``  word, token id
``encode``      review id, the review's token ids
``idf``         token id, inverse document frequency
``tf_idf``      token id, keyword votes; most votes first
==============  ================================================

An interrupted run can be resumed from its completed stages.
"""

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift import schemas
from starsift.functions.labels import ALL, corpus_label
from starsift.operators import vocabulary as vocabularies
from starsift.operators.documents import (
    ALL_RATINGS,
    extract_documents,
    filter_by_rating,
)
from starsift.operators.keyword_reports import build_clouds_by_category_and_rating
from starsift.operators.keywords import (
    MAX_CLOUD_WORDS,
    KeywordScorer,
    decode_votes,
    top_words_by_votes,
)
from starsift.operators.partitioning import shuffle_partitions
from starsift.operators.terms import Lexicon
from starsift.operators.vocabulary import DEFAULT_THRESHOLDS, Thresholds
from starsift.sources import filesystem
from starsift.sources.csv_files import read_parts, write_parts
from starsift.sources.review_files import read_lines
from starsift.sources.scratch import checkpoint, staged

VOCABULARY, ENCODED, IDF, VOTES = STAGES = ("all_tokens", "encode", "idf", "tf_idf")

DEFAULT_RATING = 5

_STAGE_SCHEMAS = {
    VOCABULARY: schemas.VOCABULARY_SCHEMA,
    ENCODED: schemas.ENCODED_SCHEMA,
    IDF: schemas.IDF_SCHEMA,
    VOTES: schemas.VOTES_SCHEMA,
}


class WordCloudRun:
    """Runs the word-cloud stages and manages their output directory.

    With ``by``, each group of those columns is a separate corpus, and later runs may append other
    corpora. Output is partitioned by ``labels`` and then by the grouping columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        by: Sequence[str] = (),
        **labels: Column,
    ):
        self._spark = spark
        self._folder = output_dir
        self._by = list(by)
        self._labels = labels

    def path(self, stage: str) -> str:
        return f"{self._folder}/{stage}"

    def is_finished(self, stage: str) -> bool:
        return filesystem.is_finished(self._spark, self.path(stage))

    def read(self, stage: str) -> DataFrame:
        return read_parts(self._spark, self.path(stage), _STAGE_SCHEMAS[stage])

    def write(self, stage: str, df: DataFrame) -> None:
        partition_cols = [*self._labels, *self._by]
        df = df.withColumns(self._labels).select(
            *partition_cols, *_STAGE_SCHEMAS[stage].names
        )
        if stage == VOTES:
            df = df.orderBy(*partition_cols, F.desc("votes"), "token_id")
        write_parts(df, self.path(stage), partition_cols, append=bool(partition_cols))

    def build_vocabulary(
        self, documents: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
    ) -> DataFrame:
        """Assign token ids to frequent words and write them. Return them with counts and ``idf``."""
        words = vocabularies.build_vocabulary(documents, thresholds, self._by)
        vocabulary = checkpoint(vocabularies.assign_token_ids(words, self._by))
        self.write(VOCABULARY, vocabulary)
        return vocabulary

    def extend_vocabulary(
        self,
        saved_vocab: DataFrame,
        documents: DataFrame,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ) -> DataFrame:
        """Extend a saved vocabulary with new words that meet the thresholds, and write it.

        Returns each word with its id, its ``saved_id`` if it had one, and its ``n_occurrences``.
        """
        counts = checkpoint(vocabularies.count_terms(documents))
        frequent_terms = counts.filter(thresholds.are_met())
        extended_vocab = checkpoint(
            vocabularies.extend_vocabulary(saved_vocab, frequent_terms)
        )
        self.write(VOCABULARY, extended_vocab)
        return (
            extended_vocab.join(
                saved_vocab.withColumnRenamed("token_id", "saved_id"), "word", "left"
            )
            .join(counts, "word", "left")
            .select("word", "token_id", "saved_id", "n_occurrences")
            .fillna({"n_occurrences": 0})
        )

    def encode(self, documents: DataFrame, vocabulary: DataFrame) -> None:
        """Write every document as token ids, including documents with no tokens."""
        self.write(
            ENCODED, vocabularies.encode_documents(documents, vocabulary, self._by)
        )

    def score_encoded(self) -> DataFrame:
        """Run the IDF and vote stages, skipping any that are complete, and return the votes."""
        documents = vocabularies.parse_documents(self.read(ENCODED))
        if not self.is_finished(IDF):
            self.write(IDF, vocabularies.token_idf(documents))
        if not self.is_finished(VOTES):
            scorer = KeywordScorer(self.read(IDF), "token_id")
            self.write(VOTES, scorer.votes(documents))
        return self.read(VOTES)

    def run_all(
        self, documents: DataFrame, thresholds: Thresholds, n: int
    ) -> DataFrame:
        """Run every stage and return the top ``n`` words by votes for each corpus.

        The raw text is read and tokenized once; all stages reuse the materialized terms.
        """
        with staged(documents) as terms:
            vocabulary = self.build_vocabulary(terms, thresholds)
            self.encode(terms, vocabulary)
            self.write(IDF, vocabulary)
            votes = KeywordScorer(vocabulary, by=self._by).votes(terms, self._by)
            votes = checkpoint(votes.join(vocabulary, [*self._by, "word"]))
        self.write(VOTES, votes)
        return top_words_by_votes(votes, n, self._by)

    def resume(
        self,
        documents: DataFrame | None = None,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
        n: int = MAX_CLOUD_WORDS,
    ) -> DataFrame:
        """Resume an interrupted single-corpus run and return its top ``n`` words by votes.

        Completed stages are skipped. Partial output is preserved under a new name before its stage
        is rerun. ``documents`` is required only if encoding did not complete.
        """
        pending_stages = [stage for stage in STAGES if not self.is_finished(stage)]
        if documents is None and {VOCABULARY, ENCODED}.intersection(pending_stages):
            raise ValueError(
                f"{self._folder} has no encoded reviews yet; its input is needed"
            )
        for path in map(self.path, pending_stages):
            if filesystem.exists(self._spark, path):
                filesystem.rename(
                    self._spark, path, f"{path}.partial-{uuid.uuid4().hex}"
                )

        if VOCABULARY in pending_stages:
            self.build_vocabulary(documents, thresholds)
        if ENCODED in pending_stages:
            self.encode(documents, self.read(VOCABULARY))
        return decode_votes(self.score_encoded(), self.read(VOCABULARY), n)


class PerFileRun(WordCloudRun):
    """A run that appends one corpus per file to stage directories shared with other runs.

    Spark's success marker in a shared directory may belong to another run, so this run writes its
    own stage markers under ``_runs``, keyed by a hash of its input file paths and rating.
    """

    def __init__(self, documents: DataFrame, output_dir: str, rating: int):
        labels = {
            "corpus_label": corpus_label(F.col("file_name")),
            "rating": F.lit(rating),
        }
        super().__init__(documents.sparkSession, output_dir, ["file_name"], **labels)
        self._documents, self._rating = documents, rating
        digest = hashlib.sha256(repr((sorted(documents.inputFiles()), rating)).encode())
        self._record = f"{output_dir}/_runs/{digest.hexdigest()}"

    def is_finished(self, stage: str) -> bool:
        return filesystem.exists(self._spark, f"{self._record}/{stage}")

    def write(self, stage: str, df: DataFrame) -> None:
        if not self.is_finished(stage):
            super().write(stage, df)
            filesystem.touch(self._spark, f"{self._record}/{stage}")

    def outputs(self, stage: str) -> list[str]:
        """Return the existing partition directories of ``stage`` for this run's input files."""
        pattern = f"{self.path(stage)}/corpus_label=*/rating={self._rating}"
        partition_dirs = filesystem.list_partition_folders(
            self._spark, pattern, "file_name"
        )
        run_files = self._documents.select("file_name").filter(
            F.col("file_name").isin(list(partition_dirs))
        )
        return [partition_dirs[row.file_name] for row in run_files.distinct().collect()]

    def require_new(self) -> None:
        filesystem.require_absent(self._spark, *self.outputs("*"), self._record)

    def set_aside_unfinished(self) -> None:
        """Move the partial output of incomplete stages to hidden directories that readers skip."""
        for stage in STAGES:
            for partition_dir in [] if self.is_finished(stage) else self.outputs(stage):
                hidden_dir = (
                    f"{partition_dir.rpartition('/')[0]}/_partial-{uuid.uuid4().hex}"
                )
                filesystem.rename(self._spark, partition_dir, hidden_dir)


def read_documents(
    spark: SparkSession,
    input_path: str,
    lexicon: Lexicon,
    rating: int = ALL_RATINGS,
    keep_cols: Sequence[str] = ("review_id",),
) -> DataFrame:
    """Read reviews with the given rating from a file or directory and extract their ``terms``."""
    reviews = extract_documents(read_lines(spark, input_path))
    return lexicon.terms(filter_by_rating(reviews, rating), keep_cols)


def get_run_folder(
    spark: SparkSession, input_path: str, output_root: str, rating: int
) -> str:
    """Return ``<output_root>/<label>/<rating>``, using the label in the input name or ``ALL``.

    The path depends only on the name, so a run can still be located after its input is deleted.
    """
    name = F.lit(filesystem.base_name(input_path))
    label = spark.range(1, numPartitions=1).select(corpus_label(name)).first()[0]
    return f"{output_root}/{label or ALL}/{rating}"


def make_word_cloud(
    spark: SparkSession,
    input_path: str,
    output_root: str,
    lexicon: Lexicon,
    rating: int = DEFAULT_RATING,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    n: int = MAX_CLOUD_WORDS,
) -> DataFrame:
    """Build one word cloud for a file or directory. Fails if any stage output already exists."""
    run = WordCloudRun(spark, get_run_folder(spark, input_path, output_root, rating))
    filesystem.require_absent(spark, *map(run.path, STAGES))
    return run.run_all(
        read_documents(spark, input_path, lexicon, rating), thresholds, n
    )


def resume_word_cloud(
    spark: SparkSession,
    input_path: str,
    output_root: str,
    lexicon: Lexicon,
    rating: int = DEFAULT_RATING,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    n: int = MAX_CLOUD_WORDS,
) -> DataFrame:
    """Resume an interrupted ``make_word_cloud`` run that was started with the same arguments.

    The input does not need to exist if the encoding stage completed.
    """
    run = WordCloudRun(spark, get_run_folder(spark, input_path, output_root, rating))
    has_input = filesystem.exists(spark, input_path)
    documents = (
        read_documents(spark, input_path, lexicon, rating) if has_input else None
    )
    return run.resume(documents, thresholds, n)


def make_word_clouds_per_file(
    spark: SparkSession,
    input_path: str,
    output_root: str,
    lexicon: Lexicon,
    rating: int = DEFAULT_RATING,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    n: int = MAX_CLOUD_WORDS,
    resume: bool = False,
) -> DataFrame:
    """Build one word cloud per input file, processing all files in the same passes.

    ``input_path`` may be a directory or a single file. Output is written to
    ``<output_root>/<stage>/corpus_label=../rating=../file_name=..``, so files with the same label
    do not collide. Fails if any file already has output for this rating, unless ``resume`` is set,
    in which case only the incomplete stages of an interrupted run are written.
    """
    documents = read_documents(
        spark, input_path, lexicon, rating, ["file_name", "review_id"]
    )
    run = PerFileRun(documents, output_root, rating)
    if resume:
        run.set_aside_unfinished()
    else:
        run.require_new()
    label = corpus_label(F.col("file_name")).alias("corpus_label")
    clouds = run.run_all(documents, thresholds, n)
    return clouds.select("file_name", label, "position", "word", "votes")


def make_category_clouds(
    reviews: DataFrame, output_path: str, lexicon: Lexicon
) -> DataFrame:
    """Write word-cloud weights as CSV partitioned by category and rating, and return them."""
    filesystem.require_absent(reviews.sparkSession, output_path)
    partition_cols = ["product_category", "rating"]
    clouds = checkpoint(build_clouds_by_category_and_rating(reviews, lexicon))
    repartitioned = clouds.repartition(
        shuffle_partitions(clouds.sparkSession), *partition_cols
    )
    write_parts(
        repartitioned.sortWithinPartitions(*partition_cols, "position"),
        output_path,
        partition_cols,
        header=True,
    )
    return clouds
