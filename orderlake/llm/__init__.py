"""Operations that prepare a text corpus for language-model training."""

import sys

from pyspark import cloudpickle

# Executors get this package's functions with each job, so they need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
