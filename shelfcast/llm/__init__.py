"""Text corpus preprocessing for language-model training: filtering, deduplication, redaction and packing."""

from pyspark import cloudpickle

import shelfcast

# Pickle UDFs by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(shelfcast)
