"""Preparing text for language-model training: cleaning, deduplication, mixing and token files.

Each module holds one operator with its own general interface; ``queries`` applies them,
with production parameters, to the tables of a folder.  Texts are always processed whole.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with their code, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
