"""Operators that prepare text, web pages, chats and embeddings as training data.

This package uses the library's shared helpers, but the rest of the library does not import it.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
