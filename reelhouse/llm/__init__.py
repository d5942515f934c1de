"""Operators that turn a crawl of documents into training data for language models.

Each module holds one operator over plain DataFrames; ``queries`` applies
them to a folder of tables.  Nothing else in the library imports this
package.
"""

import sys

from pyspark import cloudpickle

# Executors get the functions of this package with each job and need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
