"""Preparing text for training language models: filters, duplicates, leaks, secrets, tokens.

Each module holds one operator over a table of documents; ``farebox.llm.jobs``
applies them to a folder of tables. Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the job, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
