"""Array kernels that run on executors, processing one bounded batch or group at a time.

These modules import nothing else from the library and are pickled by value with each task, so
executors do not need the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
