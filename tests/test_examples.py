"""Test that threshold pruning never drops a top-ranked example review."""

import math
import random
from collections import Counter, defaultdict

from starsift.operators.examples import example_reviews
from starsift.operators.vocabulary import Thresholds
from tests.builders import make_review, make_reviews_df
from tests.comparison import assert_rows


def test_handles_duplicate_ids_nulls_and_out_of_vocabulary_words(spark, lexicon):
    rng, common_words, rows = random.Random(0), ["lamp", "red", "dim", "cord"], []
    for i in range(300):
        words = rng.choices(common_words, k=rng.randint(2, 12))
        rare_words = [
            "".join(rng.choices("klmnopq", k=9)) for _ in range(rng.randint(0, 4))
        ]
        rows.append(
            (f"r{i % 200}", rng.choice(["Home", "Toys", None]), words, rare_words)
        )
    rows += [
        (review_id, "Home", ["lamp"] * n + ["red"], [])
        for review_id in ("a", None)
        for n in range(30)
    ]
    rows += [("only", "Garden", ["cord"], []), ("blank", "Home", [], [])]

    doc_freqs = Counter()
    term_freqs = defaultdict(Counter)
    for review_id, category, words, _ in rows:
        doc_freqs.update(set(words))
        for word in words if review_id and category else []:
            term_freqs[word, category] |= {review_id: words.count(word) / len(words)}
    expected = [
        (
            word,
            category,
            rank,
            review_id,
            max_tf[review_id] * math.log(len(rows) / doc_freqs[word]),
        )
        for (word, category), max_tf in term_freqs.items()
        for rank, review_id in enumerate(
            sorted(max_tf, key=lambda review_id: (-max_tf[review_id], review_id))[:3], 1
        )
    ]

    reviews = [
        make_review(
            review_id=review_id,
            product_category=category,
            review_body=" ".join(words + rare_words),
        )
        for review_id, category, words, rare_words in rows
    ]
    assert_rows(
        example_reviews(make_reviews_df(spark, reviews), lexicon, Thresholds(9, 9)),
        expected,
    )
