"""Preparation of text corpora for language-model training: scoring, cleaning,
deduplication, mixing, packing and fingerprints of documents, and chat formatting.

Operators take DataFrames and return DataFrames.  :mod:`crashlens.llm.queries` applies
them, with production parameters, to a corpus folder.
"""

import sys

from pyspark import cloudpickle

# Functions travel to the executors whole, so only the driver needs this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
