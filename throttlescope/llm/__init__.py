"""Corpus preprocessing for language model training: filtering, deduplication and tokenization.

Operators take a DataFrame of documents with an integer `doc_id` column and a `text` column. Unless
documented otherwise:

- Null text is treated as empty, and long text is never truncated.
- Empty input produces an empty result with the usual schema.
- Reports ignore extra columns, and filters pass them through unchanged, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
