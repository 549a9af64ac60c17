"""Preparing text corpora for language-model training, as Spark jobs."""

import sys

from pyspark import cloudpickle

# Tasks get this subpackage's code with their functions, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
