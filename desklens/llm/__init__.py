"""Operators that prepare a text corpus for training language models.

Unless an operator documents otherwise:

* Every input row produces one output row, including duplicates and rows with a null id.
* Input columns are preserved. A result column replaces an input column of the same name.
* Results do not depend on how the input is partitioned, and an empty input gives an empty result.
* Intermediate tables are written to ``spark.checkpoint.dir``, so jobs tolerate executor loss.
* Operators that process text in Python lower the session's Arrow batch size unless already set.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
