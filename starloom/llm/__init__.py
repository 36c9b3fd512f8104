"""Prepare text corpora for language-model training: filtering, deduplication, scoring, mixing and sharding.

Operators take DataFrames with a string column `text` and, where documents are compared, a bigint `doc_id`.
Unless an operator documents otherwise:

- every input row produces one output row, including duplicates and rows with a null id;
- null text is treated as empty, and texts are never truncated;
- empty input produces an empty result with the usual schema;
- other columns are passed through, but are overwritten by a result column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with the tasks and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
