"""Jobs that turn web pages, documents and embeddings into training data for language models.

The rest of the library does not import this package. Each module defines a DataFrame operator,
followed by the job that applies it to the tables in a source directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with task closures and doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
