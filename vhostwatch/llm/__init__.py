"""Preparation of language-model training data as Spark jobs.

Every module here holds one operator over DataFrames of documents,
conversations or embeddings; ``jobs`` applies them to a folder of tables.
Functions that run in Python workers are shipped by value, so the executors
need only numpy, pyarrow and the tokenizer library, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
