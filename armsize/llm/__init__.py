"""Prepare text for training language models: filter, deduplicate, mix, format and tokenize it."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
