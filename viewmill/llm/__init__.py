"""Operators that turn a raw text corpus into training data for language models.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and
handle edge cases consistently:

- Null text is treated as an empty string, and long text is never truncated.
- Rows with a null ID cannot be referenced and are dropped.
- Rows are deduplicated by ID, keeping the lexicographically greatest text.
- Extra columns are ignored, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
