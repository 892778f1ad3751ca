"""Text corpus preparation for language-model training: filtering, deduplication and packing.

A corpus is a DataFrame with `doc_id` and `text`. These rules hold for every operator:

- Null text is treated as an empty string, and text is never truncated.
- An empty corpus produces an empty result with the usual output schema.
- Operators that *add columns* return one row per input row, regardless of its id. They overwrite
  input columns that share a name with an output column and pass all others through.
- Operators that *compare documents* read only `doc_id` and `text` and return one row per document,
  as defined by `corpus.deduplicate_by_id`.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
