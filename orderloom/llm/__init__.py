"""Prepare a text corpus for language model training.

Operators take a DataFrame with an integer `doc_id` and a `text` column, and follow these rules:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Row-level operators return one row per input row, regardless of its id.
- Cross-document operators first apply `documents.deduplicate_by_id`, which drops rows with a null
  id and keeps one row per id.
- Other columns are never read. When an operator passes them through, an output column replaces an
  input column of the same name.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
