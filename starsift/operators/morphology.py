"""English noun lemmatization, using a dictionary or lemmas learned from the review corpus."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.english import (
    plural_candidates,
    singular_candidates,
    split_english,
)
from starsift.operators.nesting import unnest
from starsift.operators.ordering import first_per_group
from starsift.operators.terms import MIN_TERM_LENGTH, Lexicon, Splitter
from starsift.operators.vocabulary import count_terms
from starsift.sources.language import read_lemmas
from starsift.sources.scratch import checkpoint

# Treat a candidate singular as a typo if the plural-to-singular frequency ratio exceeds this.
_MAX_FREQUENCY_RATIO = 100


def learn_lemmas(documents: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Learn a ``(form, lemma)`` lookup table from the corpus.

    Suffix rules generate candidate singulars, and each plural maps to the most frequent candidate
    found in the corpus. Stop words are excluded, so ``does`` never becomes ``doe``.
    """
    term_counts = count_terms(documents).join(stop_words, "word", "left_anti")
    document_frequencies = checkpoint(term_counts.select("word", "n_documents"))
    forms = document_frequencies.toDF("form", "n_form")
    singulars = document_frequencies.toDF("lemma", "n_lemma")
    candidates = (
        unnest(forms, forms.columns, singular_candidates(F.col("form")), "lemma")
        .filter(F.length("lemma") >= MIN_TERM_LENGTH)
        .join(singulars, "lemma")
        .filter(F.col("n_lemma") * _MAX_FREQUENCY_RATIO >= F.col("n_form"))
    )
    regular = first_per_group(candidates, [F.desc("n_lemma"), "lemma"], ["form"])
    irregular = read_lemmas(documents.sparkSession)
    learned = regular.join(irregular, "form", "left_anti").select("form", "lemma")
    return checkpoint(learned.unionByName(irregular))


def build_dictionary_lemmas(dictionary: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Build a ``(form, lemma)`` lookup table from a ``noun`` and ``irregular_form`` dictionary.

    Listed irregular forms take precedence. Otherwise, dictionary nouns such as ``glass`` are left
    unchanged and regular plurals map to their singular. The plain ``s`` suffix is tried first, so
    ``caves`` maps to ``cave`` rather than ``cafe``. Stop words are excluded.
    """
    noun = F.col("noun")
    forms = F.concat(F.array("irregular_form", noun), plural_candidates(noun))
    candidates = dictionary.select(
        noun, F.posexplode(forms).alias("rule", "form")
    ).dropna()
    best_matches = first_per_group(candidates, ["rule", noun], ["form"]).filter(
        F.col("form") != noun
    )
    lemmas = best_matches.join(
        stop_words.select(F.col("word").alias("form")), "form", "left_anti"
    )
    return checkpoint(lemmas.select("form", noun.alias("lemma")))


def build_sentence_splitter(abbreviations: DataFrame) -> Splitter:
    """Configure ``split_english`` from a small ``abbreviation`` table, stripping trailing dots."""
    abbreviation_set = frozenset(
        row.abbreviation.rstrip(".") for row in abbreviations.collect()
    )
    return partial(split_english, abbreviations=abbreviation_set)


def build_english_lexicon(
    stop_words: DataFrame, dictionary: DataFrame, abbreviations: DataFrame
) -> Lexicon:
    """Build a lexicon with sentence-aware tokenization and dictionary-based lemmatization.

    A review's terms do not depend on the rest of the corpus.
    """
    lemmas = build_dictionary_lemmas(dictionary, stop_words)
    return Lexicon(stop_words, lemmas, split=build_sentence_splitter(abbreviations))
