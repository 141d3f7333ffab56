"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface; ``queries``
applies them to the tables ``documents``, ``labels``, ``benchmark``,
``embeddings``, ``pages`` and ``conversations``.  Functions that run inside
Spark tasks are pickled by value, so executors need no copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
