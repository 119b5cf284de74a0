"""Text corpus preparation for language-model training.

Operators take DataFrames and read only their documented columns, so additional columns can have
any name. ``queries`` applies each operator to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
