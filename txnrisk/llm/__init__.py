"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with a long `doc_id` and a string `text`; vectors are rows with a long `vec_id` and an array
`embedding`. Operators that annotate or rewrite documents preserve all other columns, and their output columns
overwrite input columns of the same name. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
