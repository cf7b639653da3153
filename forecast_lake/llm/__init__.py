"""Operators that prepare a text corpus for language model training.

Documents are DataFrames with ``doc_id`` and ``text`` columns. Unless documented otherwise, operators return
one row per input row, including duplicate rows and rows with a null id, and treat null text as empty.
Output columns overwrite input columns of the same name; all other columns pass through unchanged.
Empty input produces empty output. Texts are never truncated, so several copies of a text must fit in task memory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
