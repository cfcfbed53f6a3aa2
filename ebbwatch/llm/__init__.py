"""Operators that turn crawled pages and documents into training data for language models.

Each operator reads only the columns it requires, so inputs may contain extra columns.
The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
