"""Text operators that turn raw documents and web pages into training data.

Each module holds one operator with its own general interface and, at its end,
the job that applies it to the landed tables. Functions that run inside Python
workers travel with the task, so executors need no copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
