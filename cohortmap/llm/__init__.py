"""Training data preparation for language models: extraction, filtering, deduplication, decontamination and mixing.

The operators take a DataFrame of documents with an integer `doc_id` and a string `text`. Extra columns never
interfere, regardless of their names. Texts are never truncated, and empty input produces empty output.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
