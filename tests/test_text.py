import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starsift.functions.english import split_english
from starsift.functions.text import split_words, make_bigrams
from starsift.functions.tfidf import best_terms, score_terms
from starsift.functions.token_ids import format_token_ids, parse_token_ids
from starsift.operators.morphology import build_english_lexicon, learn_lemmas
from starsift.operators.terms import Lexicon, tokenize
from starsift.plans.text import review_terms_linguistic
from starsift.schemas import ABBREVIATION_SCHEMA, NOUN_SCHEMA
from starsift.sources.language import read_stop_words
from tests import brute_force
from tests.builders import make_review, make_reviews_df


def apply_to_texts(spark, column_fn, texts) -> list:
    df = spark.createDataFrame([(text,) for text in texts], "text string").coalesce(2)
    return [row[0] for row in df.select(column_fn(F.col("text"))).collect()]


def test_split_words_handles_edge_cases(spark):
    cases = {
        "Straße STRASSE ﬁne ΚΑΛΌΣ καλός": "strasse strasse fine καλόσ καλόσ",
        "Well-made mp3 x_y cafe\u0301 “smart” ok": "ok",
        "It's fine, isn't it? I'd've o'clock": "it fine is it i",
        "wait...what a--b c---d (end.) e.g. stop.Go last.": "wait what a b c end last",
        "no\u00a0break 很好用 👍": "no break 很好用",
        "": "",
        None: "",
    }
    assert apply_to_texts(spark, split_words, cases) == [
        words.split() for words in cases.values()
    ]


def test_split_words_matches_reference_on_random_text(spark):
    rng = random.Random(1)
    fragments = [
        *"abnt'sdİßıᎠς.-_ ,\t\n\u00a0\u2028\x1c\x85²1(\u0301",
        "n't",
        "'ll",
        "..",
        "𠀀",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(20_000)
    ]
    assert apply_to_texts(spark, split_words, texts) == [
        brute_force.words(text) for text in texts
    ]


def test_stop_word_and_length_filters_apply_to_lemmas(spark, lexicon):
    reviews_df = make_reviews_df(
        spark, [make_review(review_body="The books does axes, it is ok BOOKS")]
    )
    assert lexicon.terms(reviews_df).first().terms == ["book", "doe", "book"]


def test_bigrams_overlap_and_do_not_span_documents(spark):
    bigrams = apply_to_texts(
        spark, lambda text: make_bigrams(split_words(text)), ["a b c", "d", ""]
    )
    assert bigrams == [["a b", "b c"], [], []]


def test_parse_token_ids_drops_invalid_ids(spark):
    texts = ["3 1 3", "007  x 1.5 -2 4\t5 " + "9" * 19, "", None]
    cleaned = apply_to_texts(
        spark, lambda text: format_token_ids(parse_token_ids(text)), texts
    )
    assert cleaned == ["3 1 3", "7", "", ""]


DOCUMENTS = st.lists(st.lists(st.integers(0, 12), max_size=30), min_size=1, max_size=8)
WEIGHTS = st.dictionaries(st.integers(0, 12), st.sampled_from([0.0, 0.5, 1.0, 1.7]))


def make_sliced_batch(documents, weights):
    """Return the documents as a sliced Arrow array, as Spark may pass them, plus term weights."""
    terms = pa.array([[1, 2], *documents], pa.list_(pa.int64()))[1:]
    return terms, pa.array(map(weights.get, terms.flatten().to_pylist()), pa.float64())


@given(DOCUMENTS, WEIGHTS, st.integers(1, 5))
@settings(deadline=None)
def test_keywords_match_reference(documents, weights, k):
    keywords = (
        best_terms(*make_sliced_batch(documents, weights), k).field("terms").to_pylist()
    )
    assert keywords == [
        brute_force.keywords(document, weights, k) for document in documents
    ]


@given(DOCUMENTS, WEIGHTS)
@settings(deadline=None)
def test_scores_count_vocabulary_terms_only(documents, weights):
    for document, scores in zip(
        documents, score_terms(*make_sliced_batch(documents, weights)).to_pylist()
    ):
        vocab_terms = [term for term in document if term in weights]
        assert [score["term"] for score in scores] == list(dict.fromkeys(vocab_terms))
        assert sum(score["tf"] for score in scores) == pytest.approx(
            1 if vocab_terms else 0
        )
        for score in scores:
            assert score["first_position"] == vocab_terms.index(score["term"]) + 1
            assert score["term_count"] == vocab_terms.count(score["term"])


def test_sentence_aware_tokenization(spark):
    cases = {
        "Mr. Hill paid approx. ten dollars. Fine.": "hill paid ten dollars fine",
        "It was old.Great value, see shop.com e.g. today": "it was old great value see today",
        "I cannot, won’t and didn't; gonna stop": "i can not will not and did going to stop",
        "“Deluxe” ‘soft’ dog’s bed—nice👍": "deluxe soft dog bed nice",
        "one.<br /><br />Two &amp; cafe\u0301 &quot;ﬁne&quot;": "one two café fine",
        "well-made mp3 black/white": "",
        "I ate a fig.": "i ate a fig",
        "See fig. 3 or Fig. four": "see or four",
        "“A fig.”<br />Dr. Hill agreed": "a fig hill agreed",
        None: "",
    }
    assert apply_to_texts(spark, split_english, cases) == [
        words.split() for words in cases.values()
    ]


def test_lemmas_are_learned_from_corpus(spark):
    bodies = {
        "singular": "knife battery box doe new glass len",
        "plural": "Knives does batteries, boxes; news glasses lens children unicorns",
    }
    reviews_df = make_reviews_df(
        spark,
        [
            make_review(review_id=review_id, review_body=body)
            for review_id, body in bodies.items()
        ],
    )
    stop_words = read_stop_words(spark)
    lexicon = Lexicon(stop_words, learn_lemmas(tokenize(reviews_df), stop_words))
    terms = dict(lexicon.terms(reviews_df, ["review_id"]).collect())
    assert terms["plural"] == "knife battery box news glass lens child unicorns".split()


def test_dictionary_lemmatization_does_not_depend_on_corpus(spark):
    regular_nouns = "battery cave cafe doe glass glas new news fig leave".split()
    nouns = [
        *((noun, None) for noun in regular_nouns),
        ("leaf", "leaves"),
        ("child", "children"),
    ]
    lexicon = build_english_lexicon(
        read_stop_words(spark),
        spark.createDataFrame(nouns * 2, NOUN_SCHEMA),
        spark.createDataFrame([("fig.",)], ABBREVIATION_SCHEMA),
    )
    body = "Batteries does caves (fig. 2), glass, news, leaves, children, unicorns and a fig."
    terms = (
        lexicon.terms(make_reviews_df(spark, [make_review(review_body=body)]))
        .first()
        .terms
    )
    assert terms == "battery cave glass news leaf child unicorns fig".split()


def test_linguistic_terms_preserve_all_edge_case_reviews(spark, odd_dir):
    rows = review_terms_linguistic(spark, odd_dir).collect()
    assert len(rows) == len(brute_force.read_rows(odd_dir, "reviews"))
    assert all(row.n_terms == len(row.terms.split()) for row in rows)
