"""Rank products and build word-cloud weights from customer reviews."""

import argparse
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from starsift.functions.english import split_english
from starsift.functions.ratings import MIN_AVERAGE, PRIOR_WEIGHT
from starsift.functions.text import split_words
from starsift.jobs import ingest, models, top_products, word_cloud
from starsift.operators.documents import extract_documents
from starsift.operators.keywords import MAX_CLOUD_WORDS
from starsift.operators.morphology import build_dictionary_lemmas, learn_lemmas
from starsift.operators.quality import summarize_load
from starsift.operators.rankings import SELECTED_FILE_PATTERN
from starsift.operators.terms import Lexicon, tokenize
from starsift.operators.vocabulary import DEFAULT_THRESHOLDS, Thresholds
from starsift.plans.catalog import QUERIES
from starsift.sources import filesystem, language
from starsift.sources.csv_files import write_report
from starsift.sources.review_files import read_lines, read_reviews

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

_SPLITTERS = {"sentences": split_english, "plain": split_words}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"starsift {args.name}").getOrCreate()
    try:
        args.command(spark, args).show(args.show, truncate=60)
    except (AnalysisException, FileExistsError, ValueError) as error:
        sys.exit(f"starsift: {error}")


def _run_top_products(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write each category's best product to one CSV file."""
    return top_products.rank_categories(
        spark, args.input, args.output, args.prior_weight, args.min_average
    )


def _run_top_products_per_file(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame:
    """Write the best products of each chosen file to one CSV file."""
    return top_products.rank_files(
        spark,
        args.input,
        args.output,
        args.prior_weight,
        args.min_average,
        args.name_contains,
    )


def _run_word_cloud(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the word-cloud stages on a file or folder."""
    if args.weights:
        filesystem.require_absent(spark, args.weights)
    lexicon = _lexicon(spark, args, learn=filesystem.exists(spark, args.input))
    thresholds = Thresholds(args.min_occurrences, args.min_documents)
    if args.per_file:
        job = partial(word_cloud.make_word_clouds_per_file, resume=args.resume)
    else:
        job = (
            word_cloud.resume_word_cloud if args.resume else word_cloud.make_word_cloud
        )
    weights = job(
        spark, args.input, args.output, lexicon, args.rating, thresholds, args.words
    )
    if args.weights:
        write_report(weights, args.weights)
    return weights


def _lexicon(
    spark: SparkSession, args: argparse.Namespace, learn: bool = False
) -> Lexicon:
    """Build the lexicon. With ``learn``, infer lemmas from the input if no option supplies them."""
    stop_words = language.read_stop_words(spark, args.stop_words)
    split = _SPLITTERS[args.splitter]
    if args.nouns:
        lemmas = build_dictionary_lemmas(
            language.read_nouns(spark, args.nouns), stop_words
        )
    elif learn and not args.lemmas:
        tokenized_df = tokenize(
            extract_documents(read_lines(spark, args.input)), split=split
        )
        lemmas = learn_lemmas(tokenized_df, stop_words)
    else:
        lemmas = language.read_lemmas(spark, args.lemmas)
    if args.save_lemmas:
        language.write_lemmas(lemmas, args.save_lemmas)
    return Lexicon(stop_words, lemmas, split=split)


def _run_train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train a model on review files and save it; shows its scores for some of those reviews."""
    reviews = read_reviews(spark, args.input)
    if args.kind == "helpfulness":
        models.train_helpfulness(reviews, args.output)
        return models.score_helpfulness(reviews, args.output)
    lexicon = _lexicon(spark, args)
    models.train_sentiment(reviews, args.output, lexicon)
    return models.score_sentiment(reviews, args.output, lexicon)


def _run_score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score review files with a saved model and store the scores as Parquet."""
    filesystem.require_absent(spark, args.output)
    reviews = read_reviews(spark, args.input)
    if args.kind == "helpfulness":
        scores = models.score_helpfulness(reviews, args.model)
    else:
        scores = models.score_sentiment(reviews, args.model, _lexicon(spark, args))
    scores.write.parquet(args.output)
    return spark.read.parquet(args.output)


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add the review files that are new to a stored table."""
    return summarize_load(ingest.load_review_files(spark, args.input, args.output))


def _run_reach(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add sketches of new review files to a table; shows the distinct customers and products."""
    reach = ingest.sketch_review_files(spark, args.input, args.output)
    return reach.orderBy(
        reach["level"] != "total", "level", "product_category", "review_year"
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query on a folder of Parquet tables and store its result as Parquet."""
    filesystem.require_absent(spark, args.output)
    QUERIES[args.query](spark, args.input).write.parquet(args.output)
    return spark.read.parquet(args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starsift", description=__doc__)
    commands = parser.add_subparsers(dest="name", required=True)

    def add_command(name: str, command: Command) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        if command is _run_query:
            subparser.add_argument("query", choices=sorted(QUERIES), metavar="query")
        if command in (_run_train, _run_score):
            subparser.add_argument("kind", choices=["sentiment", "helpfulness"])
            _add_language_options(subparser)
        subparser.add_argument("input", help="file or folder to read")
        subparser.add_argument("output", help="where to write")
        subparser.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        return subparser

    _add_ranking_options(
        add_command("top-products", _run_top_products), min_average=None
    )
    per_file = add_command("top-products-per-file", _run_top_products_per_file)
    _add_ranking_options(per_file, min_average=MIN_AVERAGE)
    per_file.add_argument(
        "--name-contains", default=SELECTED_FILE_PATTERN, help="read only such files"
    )
    _add_word_cloud_options(add_command("word-cloud", _run_word_cloud))
    add_command("load", _load)
    add_command("reach", _run_reach)
    add_command("train", _run_train)
    add_command("score", _run_score).add_argument(
        "--model", required=True, help="output of the train command"
    )
    add_command("query", _run_query)
    return parser


def _add_ranking_options(
    parser: argparse.ArgumentParser, min_average: float | None
) -> None:
    add = parser.add_argument
    add(
        "--prior-weight",
        type=float,
        default=PRIOR_WEIGHT,
        help="imaginary ratings at the prior",
    )
    add(
        "--min-average",
        type=float,
        default=min_average,
        help="floor on the plain average",
    )


def _add_language_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--splitter",
        choices=_SPLITTERS,
        default="sentences",
        help="how text is cut into words",
    )
    add(
        "--stop-words",
        help="Parquet or headerless CSV of words; default: Spark's English list",
    )
    add(
        "--save-lemmas",
        help="write the base forms that were used here, for a later --lemmas",
    )

    add = parser.add_mutually_exclusive_group().add_argument
    add("--lemmas", help="base forms as Parquet or headerless CSV of form, lemma")
    add(
        "--nouns",
        help="a dictionary as Parquet or headerless CSV of noun, irregular form",
    )


def _add_word_cloud_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--rating",
        type=int,
        default=word_cloud.DEFAULT_RATING,
        help="star rating; -1 for all",
    )
    add("--min-occurrences", type=int, default=DEFAULT_THRESHOLDS.min_occurrences)
    add("--min-documents", type=int, default=DEFAULT_THRESHOLDS.min_documents)
    add("--words", type=int, default=MAX_CLOUD_WORDS, help="words per cloud")
    add("--weights", help="also write the final weights here, as one CSV file")
    add("--per-file", action="store_true", help="one cloud for each file")
    add("--resume", action="store_true", help="finish a run that was stopped")
    _add_language_options(parser)
