"""Text corpus preparation for language model training: extraction, filtering, deduplication, mixing and sharding.

A *documents* table has ``doc_id`` and ``text`` columns. Operators select only the columns they
need, so extra columns never cause name collisions. Results identify a document by ``doc_id``
and ``text_hash``, which distinguishes rows even when IDs are missing or duplicated.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's NumPy kernels by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
