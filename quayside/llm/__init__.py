"""Text preprocessing for language model training: filtering, deduplication, scoring and packing.

Documents are rows with an integer id and a text. Nothing else in Quayside imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it needn't be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
