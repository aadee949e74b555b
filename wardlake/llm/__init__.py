"""Text preprocessing for language model training: filtering, deduplication, scanning, scoring and mixing.

Operators take a DataFrame of documents with an integer ``doc_id``, a ``text`` column and, where required, a
``source`` column. Unless documented otherwise, they return every input row, including duplicates, with result
columns added. Result columns overwrite input columns of the same name, and all other columns pass through.
Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
