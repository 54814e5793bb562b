"""Dictionary lookups over Arrow list arrays, and helpers for processing the results.

``values`` is aligned with the flattened keys and is null where the dictionary has no entry.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsift.functions.arrays import (
    factorize,
    filter_items,
    get_parent_indices,
    with_items,
)
from starsift.functions.bloom import may_contain


def lookup_values(
    mapping: Mapping,
    value_type: pa.DataType,
    keys: pa.ListArray,
    groups: pa.Array | None = None,
) -> pa.Array:
    """Look up each distinct key once. With ``groups``, use the composite key ``(group, key)``."""
    uniques, codes = _factorize_keys(keys, groups)
    return pa.array(list(map(mapping.get, uniques)), value_type).take(codes)


def find_candidate_keys(
    mapping: Mapping,
    bloom_filter: np.ndarray,
    keys: pa.ListArray,
    groups: pa.Array | None = None,
) -> pa.ListArray:
    """Return the keys that are missing from ``mapping`` but may be in ``bloom_filter``."""
    uniques, codes = _factorize_keys(keys, groups)
    probe_keys = (
        map(str, uniques)
        if groups is None
        else (f"{group}{key}" for group, key in uniques)
    )
    is_missing = np.array([key not in mapping for key in uniques], bool)
    return filter_items(
        keys, pa.array((is_missing & may_contain(bloom_filter, probe_keys))[codes])
    )


def _factorize_keys(
    keys: pa.ListArray, groups: pa.Array | None
) -> tuple[list, np.ndarray]:
    uniques, codes = factorize(keys.flatten())
    if groups is not None:
        names, group_codes = factorize(groups)
        composite_codes = codes * len(names) + group_codes[get_parent_indices(keys)]
        pairs, codes = factorize(pa.array(composite_codes))
        uniques = [
            (names[pair % len(names)], uniques[pair // len(names)]) for pair in pairs
        ]
    return uniques, codes


def found_values(keys: pa.ListArray, values: pa.Array) -> pa.ListArray:
    """Return the values of the matched keys in each list."""
    return filter_items(with_items(keys, values), values.is_valid())


def replaced_keys(keys: pa.ListArray, values: pa.Array) -> pa.ListArray:
    """Replace matched keys with their values, leaving unmatched keys unchanged."""
    return with_items(keys, pc.coalesce(values, keys.flatten().cast(values.type)))


def missing_keys(
    keys: pa.ListArray, values: pa.Array, min_length: int = 0
) -> pa.ListArray:
    """Return the unmatched keys that have at least ``min_length`` characters."""
    meets_min_length = pc.greater_equal(pc.utf8_length(keys.flatten()), min_length)
    return filter_items(keys, pc.and_(values.is_null(), meets_min_length))


def split_by_presence(keys: pa.ListArray, values: pa.Array) -> pa.StructArray:
    """Return each list's match count (``n_found``) and unmatched keys (``missing``)."""
    missing = missing_keys(keys, values)
    n_found = pc.subtract(keys.value_lengths(), missing.value_lengths())
    return pa.StructArray.from_arrays([n_found, missing], ["n_found", "missing"])


def combined_flags(keys: pa.ListArray, values: pa.Array) -> pa.Array:
    """Return the bitwise OR of each list's values."""
    flags = np.zeros(len(keys), np.int64)
    np.bitwise_or.at(flags, get_parent_indices(keys), values.fill_null(0).to_numpy())
    return pa.array(flags)
