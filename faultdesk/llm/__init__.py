"""Text corpus preparation for language-model training: filtering, deduplication and tokenization.

Operators take a DataFrame of documents with a ``text`` column and, where rows need an identifier,
an integer ``doc_id``. Unless documented otherwise, each operator

- treats null text as an empty string and never truncates text;
- returns one row per input row, so duplicates are preserved and empty input gives empty output;
- passes other columns through, overwriting any that share a name with an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with tasks and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
