"""Operators that prepare text for training language models.

Documents are rows with `doc_id` and `text` columns. Unless its docstring lists the output columns,
an operator preserves all input rows and columns and appends its own, replacing any input columns
with the same names. Null text is treated as an empty string, and words are delimited by ASCII
whitespace.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
