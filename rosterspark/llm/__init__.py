"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this package. Its operators take a DataFrame of documents with an integer
``doc_id`` column and a ``text`` column; ``queries`` applies each operator to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
