"""Operators that prepare text corpora for training language models.

Operators take and return DataFrames; ``queries`` applies each to the tables in a data directory. Documents
require an integer ``doc_id`` column and a ``text`` column. Unless an operator documents otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Other columns are ignored regardless of their names. Filters pass them through unchanged.
- Empty input produces empty output.
- Row-wise operators return one row per input row, including duplicates and null ids. Operators
  that work across documents first apply ``documents.deduplicate_by_id``.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
