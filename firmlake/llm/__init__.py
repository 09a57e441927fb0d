"""Operators that prepare a text corpus for training language models.

Documents have an integer ``doc_id`` and a ``text``. Operators that score or flag documents return
narrow tables, one row per document, which :mod:`firmlake.llm.documents` applies to the corpus.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
