"""Expressions for parsing and validating raw lines of a review file."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.arrays import evaluate_once
from starsift.schemas import REQUIRED_COLUMNS, REVIEW_COLUMNS


def split_fields(line: Column) -> Column:
    """Split on tabs without quote handling, preserving empty fields."""
    return F.split(line, "\t")


def field(fields: Column, name: str) -> Column:
    """Return the field for review column ``name``, or null if the line has too few fields."""
    return F.get(fields, REVIEW_COLUMNS.index(name))


def is_blank(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t")) == ""


def is_header(line: Column) -> Column:
    return line.startswith(REVIEW_COLUMNS[0])


def is_document(line: Column) -> Column:
    """True for non-header lines with at least three fields, which text jobs treat as documents."""
    return ~is_header(line) & (F.substring_index(line, "\t", 2) != line)


def try_parse_int(text: Column) -> Column:
    """Parse a 32-bit integer with optional sign and surrounding spaces; null if invalid."""
    return F.when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), text.try_cast("int"))


def get_line_error(line: Column) -> Column:
    """Return the first error that would make jobs drop or misparse the line, or null if valid."""
    return F.when(is_header(line), "repeated_header").otherwise(
        evaluate_once(split_fields(line), _get_field_error)
    )


def _get_field_error(fields: Column) -> Column:
    has_missing = reduce(
        operator.or_, (field(fields, name) == "" for name in REQUIRED_COLUMNS)
    )
    return (
        F.when(F.size(fields) != len(REVIEW_COLUMNS), "field_count")
        .when(F.exists(fields, _has_unclosed_quote), "open_quote")
        .when(has_missing, "missing_value")
        .when(~field(fields, "star_rating").rlike(r"\A[1-5]\z"), "bad_rating")
        .when(~_is_date(field(fields, "review_date")), "bad_date")
        .when(
            _has_invalid_votes(
                field(fields, "helpful_votes"), field(fields, "total_votes")
            ),
            "bad_votes",
        )
    )


def _has_unclosed_quote(text: Column) -> Column:
    return text.startswith('"') & (F.locate('"', text, 2) == 0)


def _is_date(text: Column) -> Column:
    well_formed = text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    return well_formed & text.try_cast("date").isNotNull()


def _has_invalid_votes(helpful: Column, total: Column) -> Column:
    optional_count_pattern = r"\A[0-9]{0,9}\z"
    malformed = ~helpful.rlike(optional_count_pattern) | ~total.rlike(
        optional_count_pattern
    )
    return malformed | (helpful.try_cast("int") > total.try_cast("int"))
