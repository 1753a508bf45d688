"""Operators that prepare text corpora for training language models.

The operators take DataFrames of documents with an integer id column and a text column, and share these conventions:

- Null text is treated as empty, text is never truncated, and empty input produces empty output.
- Ids may be null or duplicated. Rows with the same id and text are treated as duplicate rows of one document.
- An output column overwrites any input column of the same name. No other column names are reserved.

Executor-side code is pickled by value with each task, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
