"""Operators that prepare a text corpus for training a language model.

Unless documented otherwise, document operators follow this contract:

- All input rows and columns are preserved, and output columns are added. An input column with the
  same name as an output column is overwritten; no other names are reserved.
- Null text is treated as empty, and text is never truncated.
- Ids may be null or duplicated. Each duplicate row produces one output row, with the same result.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
