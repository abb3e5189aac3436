"""Text corpus preprocessing for language model training.

Operators take a DataFrame with a ``text`` column, plus ``doc_id`` where documented. Unless stated
otherwise, they return all input rows, including duplicates, with output columns added. An input
column with the same name as an output column is overwritten; all others are preserved.
Null text is treated as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
