"""Operators that prepare a text corpus for training language models.

The input is a DataFrame with an integer `doc_id` and a `text` column. Unless documented otherwise,
null text is treated as empty, rows with a null id are dropped, rows are deduplicated by id, other
columns are ignored regardless of name, and empty input produces an empty result.
Text can be any length that fits in a Spark row and is never truncated.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so the library need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
