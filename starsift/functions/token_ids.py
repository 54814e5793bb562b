"""Format and parse encoded documents as space-delimited token ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A complete space-delimited token of up to 18 digits, which always fits in a bigint.
_TOKEN_ID = r"(?<![^ ])[0-9]{1,18}(?![^ ])"


def format_token_ids(ids: Column) -> Column:
    """Join ids with single spaces, skipping nulls."""
    return F.array_join(ids.cast("array<string>"), " ")


def parse_token_ids(text: Column) -> Column:
    """Parse the ids in ``text`` in order, skipping invalid tokens. Null text gives ``[]``."""
    matches = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_TOKEN_ID), 0)
    return matches.cast("array<bigint>")
