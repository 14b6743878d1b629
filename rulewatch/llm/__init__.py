"""Corpus preprocessing for language model training: filtering, deduplication, tokenization and packing.

Operators are DataFrame transformations, one per module, and ``jobs`` applies them to stored
tables. Documents have an integer ``doc_id`` and a ``text`` column. Operators read only the
columns they reference, so extra columns are allowed.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
