"""Small test tables of edge-case rows. All names, IDs and texts are synthetic.

The data is skewed: about a third of the rows share one product, customer, review ID and file.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from starsift.schemas import REVIEW_COLUMNS
from starsift.sources.tables import TABLE_SCHEMAS

INT_MAX = 2**31 - 1
HEADER = "\t".join(REVIEW_COLUMNS)

FILES = [
    "shop_reviews_us_Big_Books_v1_00.tsv",
    "shop_reviews_us_Big_Games_v1_00.tsv",
    "shop_us__v1_.tsv",
    "shop_us_a_us_b_v1_c_v1_d.tsv",
    "SHOP 50% [a+b]=#1:é.tsv.gz",
    "_shop",
    "007",
]
COMMON_WORDS = (
    "great Books book STRASSE Straße ﬁne καλός does was story plot cheap lamp cable 很好用 𠀀𠀁𠀂 "
    "ｗｉｄｅ soft null"
).split()
EDGE_CASE_FRAGMENTS = (
    "the axes well-made mp3 isn't it's I'd've 'sup a--b---c wait...what end. e.g. (so) x_y "
    "cafe\u0301 <br /> 👍 “quoted” İstanbul a\u00a0pen \x1cgap \u2028line"
).split(" ")
TITLES = [
    "Lamp",
    "Lamp ",
    "lamp",
    'Disk 5", blue',
    "Back\\slash",
    "Ünï",
    "𠀀",
    "～",
    "",
]
CATEGORIES = ["Books", "books", "Books ", "Toys & Games/Kids", "ALL", ""]


def build_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    reviews = [
        _make_review(rng) | {"source_file": _skewed_choice(rng, FILES)}
        for _ in range(900)
    ]
    lemmas = {
        "books": "book",
        "does": "doe",
        "axes": "ax",
        "was": "the",
        "book": "tome",
    }
    saved_vocabulary = {"great": 7, "book": 0, "strasse": 3, "unused": 40, "null": 2}
    return {
        "reviews": reviews + rng.sample(reviews, 60),
        "review_lines": _make_lines(rng),
        "review_deliveries": _make_deliveries(rng),
        "encoded_reviews": _make_encoded_reviews(rng),
        "saved_vocabulary": [
            {"word": word, "token_id": i} for word, i in saved_vocabulary.items()
        ],
        "noun_lemmas": [
            {"form": form, "lemma": lemma} for form, lemma in lemmas.items()
        ],
        "stop_words": [
            {"word": word} for word in ("the", "the", "does", "what", "isn't", "")
        ],
        "noun_dictionary": [{"noun": "book"}, {"noun": "ax", "irregular_form": "axes"}]
        * 2,
        "abbreviations": [
            {"abbreviation": word} for word in ("e.g.", "book.", "book.", "c++.")
        ],
    }


def write(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name]))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _skewed_choice(rng: random.Random, values):
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _make_body(rng: random.Random) -> str:
    if rng.random() < 0.05:
        return rng.choice(["", " ", "ok", "great " * 300])
    fragments = rng.choices(COMMON_WORDS, k=rng.randrange(45)) + rng.choices(
        EDGE_CASE_FRAGMENTS, k=3
    )
    rng.shuffle(fragments)
    return " ".join(fragments)


def _make_review(rng: random.Random) -> dict:
    parent_id = _skewed_choice(rng, range(5, 45))
    base_dates = [
        date(2022, 12, 31),
        date(1999, 1, 1),
        date(2020, 2, 29),
        date(2024, 1, 1),
    ]
    review = {
        "marketplace": "US",
        "customer_id": (
            str(_skewed_choice(rng, range(120))) if rng.random() < 0.98 else ""
        ),
        "review_id": f"R{_skewed_choice(rng, range(1500))}",
        "product_id": f"P{parent_id + (rng.random() < 0.04)}",
        "product_parent": str(parent_id),
        "product_title": (
            TITLES[parent_id % len(TITLES)]
            if rng.random() < 0.9
            else rng.choice(TITLES)
        ),
        "product_category": CATEGORIES[parent_id % 5 + (rng.random() < 0.05)],
        "star_rating": rng.choice(
            [5] * (8 + parent_id % 3 * 20) + [1, 1, 2, 2, 2, 3, 4, 4, 0, 9, -1]
        ),
        "helpful_votes": rng.choice([0, 0, 1, 3, 6, -1, INT_MAX]),
        "total_votes": rng.choice([0, 1, 6, 6, 14, INT_MAX]),
        "vine": rng.choice(["Y", "y", "N", "N", "n", "Y ", ""]),
        "verified_purchase": rng.choice(["Y", "Y", "y", "N", "?"]),
        "review_headline": rng.choice(["Good", ""]),
        "review_body": _make_body(rng),
        "review_date": _skewed_choice(rng, base_dates)
        + timedelta(_skewed_choice(rng, range(0, 400, 10))),
    }
    return {
        name: None if rng.random() < 0.02 else value for name, value in review.items()
    }


def _make_lines(rng: random.Random) -> list[dict]:
    # Deliberately corrupted values, keyed by field index.
    corrupt_values = {
        5: [
            '"open',
            '"closed"',
            '"a" b',
            '"ends in \\"',
            '"a\\\\b"',
            '""',
            '"',
            'mid"dle',
            " x ",
        ],
        7: ["x", "4.0", " 5", "5 ", "+5", "05", "99999999999"],
        8: ["1,204", "-0", "1234567890"],
        13: ["tab\tinside", '"never closed', "#hash"],
        14: ["2021-02-30", "31/12/2019", "0000-00-00", "2020-01-01\textra"],
    }
    header_variants = [[HEADER], ["", " \t ", HEADER], [HEADER.upper()], []]
    lines_by_file = {
        name: list(header_variants[i % len(header_variants)])
        for i, name in enumerate(FILES)
    }
    for _ in range(1800):
        fields = [
            "" if value is None else str(value) for value in _make_review(rng).values()
        ]
        if rng.random() < 0.15:
            field_index = rng.choice(list(corrupt_values))
            fields[5] = fields[5].replace('"', "")
            fields[field_index] = rng.choice(corrupt_values[field_index])
        line = "\t".join(fields[: rng.randrange(15)] if rng.random() < 0.04 else fields)
        edge_case_line = rng.choice([HEADER, "\t\t\t", "  ", f"#{line}"])
        name = FILES[0] if rng.random() < 0.5 else rng.choice(FILES)
        lines_by_file[name].append(edge_case_line if rng.random() < 0.02 else line)
    lines_by_file |= {"shop_header_only": [HEADER], "shop-blank": ["", " "]}
    rows = [
        {"file_name": name, "line_no": 1 + 3 * i, "line": line}
        for name, lines in lines_by_file.items()
        for i, line in enumerate(lines)
    ]
    rng.shuffle(rows)
    return rows


def _make_deliveries(rng: random.Random) -> list[dict]:
    start = datetime(2024, 1, 1)
    deliveries = []
    for delivery_id in rng.sample(range(-50, 2000), 500):
        minutes = rng.choice([rng.randrange(0, 300, 30), rng.randrange(0, 20_000, 15)])
        delivered_at = start + timedelta(
            minutes=minutes, microseconds=rng.choice([0, 0, 0, 1, -1])
        )
        deliveries.append(
            {"delivery_id": delivery_id, "delivered_at": delivered_at}
            | _make_review(rng)
        )
    deliveries += rng.choices(deliveries, k=60)
    rng.shuffle(deliveries)
    return deliveries


def _make_encoded_reviews(rng: random.Random) -> list[dict]:
    edge_case_tokens = [
        "",
        "x",
        "-3",
        "007",
        "1.5",
        "4\n5",
        "4\r5",
        '"',
        "2,3",
        "9" * 18,
        "9" * 19,
        "٣",
        "6\t",
    ]
    rows = []
    for _ in range(300):
        tokens = [str(_skewed_choice(rng, range(30))) for _ in range(rng.randrange(40))]
        tokens.insert(rng.randrange(len(tokens) + 1), rng.choice(edge_case_tokens))
        token_ids = rng.choice([" ".join(tokens)] * 8 + [None, "", " "])
        review_id = rng.choice([None, "", "R1", "R2", 'a,"b"\nc', "#1", "\r"])
        rows.append({"review_id": review_id, "token_ids": token_ids})
    return rows + rows[:20]
