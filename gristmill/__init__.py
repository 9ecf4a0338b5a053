"""gristmill: batch and streaming analytics on Spark for web access logs, text corpora,
pipe-delimited customer and order rows, and labelled feature vectors.

Every job is a composition of DataFrame operations built from Spark's own expressions, so
Catalyst can prune columns, push filters to the scan and keep the work inside whole-stage
code generation.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the job, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["__version__"]

__version__ = "0.1.0"
