"""Operators that turn raw text, such as a crawl or a chat log, into language-model training data.

Operators take and return DataFrames. Unless documented otherwise, unused columns pass through,
and an output column replaces an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle UDF helper functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
