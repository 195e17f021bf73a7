"""Text corpus preparation for language-model training: extraction, filtering, deduplication, scoring and mixing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Per-document operators
add their columns to the input, replacing columns of the same name. Cross-document operators return ``doc_id`` and
their own columns. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy, PyArrow and xxhash installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
