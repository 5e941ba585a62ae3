"""Operators that prepare text corpora for language-model training.

Documents are rows with ``doc_id`` and ``text`` columns. Nothing else in the library imports this
package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
