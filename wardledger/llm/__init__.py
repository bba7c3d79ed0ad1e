"""Text corpus preparation for language-model training: filtering, deduplication, mixing, tokenization and sharding.

Operators take a DataFrame with `doc_id` and `text`, or with `vec_id` and `embedding`. Operators that add columns
or filter rows pass other columns through, except that output columns replace input columns of the same name.
Operators that return groups, clusters or pairs ignore other columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
