"""Text corpus preprocessing for language model training.

Operators take DataFrames with `doc_id` and `text` columns. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- a null `doc_id` is passed through like any other, and duplicate rows each produce their own result;
- empty input produces empty output;
- reports ignore all other columns and filters return them unchanged, so column names cannot collide.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's kernels by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
