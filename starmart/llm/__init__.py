"""Operators that turn a large collection of documents into training data for language models.

All operators follow these conventions:

- Null texts are treated as empty, and texts are never truncated.
- Added columns overwrite input columns of the same name. All other columns are preserved.
- Intermediate results are staged as tables in shared storage, so they survive executor loss.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the helpers that run in tasks by value, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
