"""Text preprocessing for language model training: filtering, deduplication, mixing, scoring and encoding.

A document table has an integer ``doc_id`` and a string ``text`` column. Unless an operator documents otherwise:

- Null text is treated as empty. Each text is processed whole, so a task needs enough memory for the longest one.
- IDs may be null or duplicated. Each input row produces one output row, and empty input produces empty output.
- Other columns pass through unchanged, but a column with the same name as an output column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
