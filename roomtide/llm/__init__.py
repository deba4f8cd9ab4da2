"""Operators that prepare a text corpus for training language models.

Operators read the ``doc_id`` and ``text`` columns and ignore all others, regardless of name.
Null text is treated as an empty string, and empty input produces empty output. Nothing else in
Roomtide depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
