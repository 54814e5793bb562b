"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starsift.plans import (
    audience,
    ingestion,
    predictions,
    rankings,
    related_products,
    steps,
    streams,
    text,
    word_clouds,
)

_MODULES = (
    rankings,
    word_clouds,
    text,
    steps,
    ingestion,
    audience,
    related_products,
    predictions,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
