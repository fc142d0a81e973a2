"""Operators that prepare text for language-model training.

Functions that run inside Python workers are shipped with each job, so executors
need numpy, pyarrow and the libraries an operator names, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
