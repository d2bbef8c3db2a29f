"""Operators that prepare web and document text for training language models."""

import sys

from pyspark import cloudpickle

# Functions that run on executors are sent with the job, so this package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
