"""Text corpus preparation for language model training.

This subpackage is optional: it depends on the library's shared helpers, but nothing else in the
library imports it. Each operator has its own module, and ``queries`` applies them to stored tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
