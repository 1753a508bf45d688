"""The few array computations that run inside tasks, on Arrow batches of bounded size.

They are sent to executors with each task, so the package needs to be installed only where jobs are started.
For that reason they import nothing from the rest of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
