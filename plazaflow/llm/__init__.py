"""Operators that prepare a text corpus for training language models: filtering, deduplication, scoring and tokenizing.

A *document* is a row with an integer ``doc_id`` and a ``text``. Other columns are ignored or passed through. An
output column replaces any existing column with the same name. Null text is treated as an empty string.

The modules are pickled by value with the tasks, so executors need the third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

from plazaflow import errors

cloudpickle.register_pickle_by_value(errors)
cloudpickle.register_pickle_by_value(sys.modules[__name__])
