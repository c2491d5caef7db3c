"""Prepare a text corpus for language model training.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless its
docstring says otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Other columns are ignored, regardless of their names.
- Rows with the same ``doc_id`` are treated as duplicates of one document, and each gets that document's result.
- Rows with a null ``doc_id`` cannot be identified, so operators that compare documents drop them.
- Empty input produces an empty result with the usual schema.
- Results do not depend on row order or partitioning.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
