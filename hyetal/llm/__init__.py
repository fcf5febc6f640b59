"""Operators that prepare text corpora for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

* null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD;
* text is never truncated, regardless of length;
* extra columns never affect the result, regardless of name, and filters pass them through;
* empty input produces empty output.

Intermediate tables are written under ``spark.checkpoint.dir``, so they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
