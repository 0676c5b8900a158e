"""Operators that clean, deduplicate, mix and pack text corpora.

Functions that run in Spark's Python workers are sent with the tasks, so workers
need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
