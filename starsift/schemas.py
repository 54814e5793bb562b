"""Explicit schemas and column sets shared across jobs."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


# The fifteen columns of a review file, in file order.
_REVIEW_FIELDS = (
    ("marketplace", StringType(), "Country code of the shop"),
    ("customer_id", StringType(), "The author"),
    ("review_id", StringType(), "Meant to be unique, but may repeat"),
    ("product_id", StringType(), "One variant of a product"),
    ("product_parent", StringType(), "Groups the variants of a product"),
    ("product_title", StringType(), "Title at the time of writing"),
    ("product_category", StringType(), "Department of the shop"),
    ("star_rating", IntegerType(), "Meant to be 1 to 5"),
    ("helpful_votes", IntegerType(), "Readers who found the review helpful"),
    ("total_votes", IntegerType(), "Readers who voted on the review"),
    ("vine", StringType(), "Y if the author was invited to write"),
    ("verified_purchase", StringType(), "Y if the author bought the product"),
    ("review_headline", StringType(), "Heading above the text"),
    ("review_body", StringType(), "What the author wrote"),
    ("review_date", DateType(), "Day of writing"),
)

REVIEW_SCHEMA = StructType(
    [
        StructField(name, dtype, metadata={"comment": comment})
        for name, dtype, comment in _REVIEW_FIELDS
    ]
)
REVIEW_COLUMNS = tuple(REVIEW_SCHEMA.names)

STORED_REVIEW_SCHEMA = StructType(
    [*REVIEW_SCHEMA, StructField("source_file", StringType())]
)
LOADED_REVIEW_SCHEMA = StructType(
    [StructField("file_name", StringType()), *REVIEW_SCHEMA]
)
DELIVERY_SCHEMA = StructType(
    [
        StructField("delivery_id", LongType()),
        StructField("delivered_at", TimestampNTZType()),
        *REVIEW_SCHEMA,
    ]
)

# Columns that must be non-null for a review to be complete and count in the category rankings.
REQUIRED_COLUMNS = (
    "customer_id",
    "review_id",
    "product_id",
    "product_parent",
    "product_title",
    "product_category",
    "star_rating",
    "review_date",
)

# The per-file ranking requires only these columns.
RATED_COLUMNS = ("product_parent", "product_title", "star_rating")

# Composite product key for the rankings. A parent whose title changed counts as two products.
PRODUCT_KEY = ("product_category", "product_parent", "product_title")

SCORE_SCHEMA = _build_schema(
    **dict.fromkeys(PRODUCT_KEY, StringType()),
    bayes_rating=DoubleType(),
    avg_rating=DoubleType(),
    n_ratings=LongType(),
)
SCORE_COLUMNS = tuple(SCORE_SCHEMA.names)

ARCHIVED_LINE_SCHEMA = _build_schema(
    file_name=StringType(), line_no=LongType(), line=StringType()
)
STOP_WORD_SCHEMA = _build_schema(word=StringType())
LEMMA_SCHEMA = _build_schema(form=StringType(), lemma=StringType())
NOUN_SCHEMA = _build_schema(noun=StringType(), irregular_form=StringType())
ABBREVIATION_SCHEMA = _build_schema(abbreviation=StringType())

# Output schemas of the word cloud stages.
VOCABULARY_SCHEMA = _build_schema(word=StringType(), token_id=LongType())
ENCODED_SCHEMA = _build_schema(review_id=StringType(), token_ids=StringType())
IDF_SCHEMA = _build_schema(token_id=LongType(), idf=DoubleType())
VOTES_SCHEMA = _build_schema(token_id=LongType(), votes=LongType())
