"""Operators that prepare text, web pages and embeddings for training language models.

Each module holds one operator with its own interface; ``jobs`` applies them to whole
tables.  Functions that run in tasks are sent with the tasks, so executors need no copy of
the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
