"""Text corpus preparation for language model training: filtering, deduplication, scoring and packing.

Every operator takes a DataFrame with ``doc_id`` (bigint) and ``text``. ``jobs`` applies them to a data directory.
Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and Arrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
