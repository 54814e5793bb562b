"""Column name helpers for code that passes through arbitrarily named input columns."""

from pyspark.sql import DataFrame


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it doesn't collide with a column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def quote_identifier(name: str) -> str:
    """Quote ``name`` with backticks so that dots are not parsed as nested field access."""
    return "`" + name.replace("`", "``") + "`"
