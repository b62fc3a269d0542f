"""Text corpus preparation for language models: filtering, deduplication, scanning, packing and output.

The operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
