"""Operators that turn crawled pages and documents into training data for language models.

Each module implements one operator; ``queries`` applies them to a directory of tables. Document
operators read the columns ``doc_id`` (integer) and ``text`` and ignore all others, regardless of
name. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
