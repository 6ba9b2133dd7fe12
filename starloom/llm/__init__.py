"""Operators that turn a raw text corpus into training data for language models.

Documents have ``doc_id`` and ``text``; vectors have ``vec_id`` and ``embedding``. Operators select only the columns
they need, so extra input columns never cause name collisions. Nothing else in Starloom depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that UDFs run without the library installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
