"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame with a ``text`` column, and some also require ``doc_id``. Unless documented
otherwise:

* Null text is treated as an empty string, and long texts are never truncated.
* Each input row produces one output row, so duplicate rows produce duplicate results, a null
  ``doc_id`` is passed through, and empty input produces empty output.
* Other columns are preserved, unless overwritten by an output column of the same name.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need this package's dependencies but not the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
