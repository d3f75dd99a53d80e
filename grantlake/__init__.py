"""grantlake: research-grant award data as Spark DataFrame jobs.

Functions of this package that run inside Python workers (the Arrow-batched
stages) are pickled by value, so executors need not have the package
installed for those stages to run.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
