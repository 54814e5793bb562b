"""General helpers for array columns, and for the Arrow batches that UDFs receive them in."""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# UDFs carry their helper functions with them, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` mentions it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def vectorized(kernel: Callable[..., pa.Array], returns: str) -> Callable[..., Column]:
    """Turn a function of Arrow arrays into a function of columns.

    Spark runs a chain of such one-argument calls in a single trip to the Python worker.
    """

    def run(*columns: pa.Array) -> pa.Array:
        return kernel(*columns)

    run.__name__ = kernel.__name__
    return F.arrow_udf(run, returns)


def factorize(items: pa.Array) -> tuple[list, np.ndarray]:
    """The distinct items as Python values, and for every item its index among them."""
    coded = items.dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
    return distinct, coded.indices.to_numpy().astype(np.int64)


def get_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """For each item of ``lists.flatten()``, the row that it belongs to."""
    return np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )


def to_lists(items: pa.Array, rows: np.ndarray, n_rows: int) -> pa.ListArray:
    """Group ``items`` into one list per row; ``rows`` names the row of each, in rising order."""
    offsets = np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, items)


def with_items(lists: pa.ListArray, items: pa.Array) -> pa.ListArray:
    """Lists of the same lengths that hold ``items`` instead."""
    return to_lists(items, get_parent_indices(lists), len(lists))


def filter_items(lists: pa.ListArray, keep: pa.BooleanArray) -> pa.ListArray:
    rows = get_parent_indices(lists)[keep.to_numpy(zero_copy_only=False)]
    return to_lists(lists.flatten().filter(keep), rows, len(lists))


def first_rows(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Of each batch, the first row for every value of ``key``."""
    for batch in batches:
        _, first = np.unique(
            batch[key].to_numpy(zero_copy_only=False), return_index=True
        )
        yield batch.take(first)
