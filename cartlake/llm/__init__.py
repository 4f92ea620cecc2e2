"""Operators that turn a text corpus into training data for language models.

*Documents* are a DataFrame with the columns ``doc_id`` and ``text``. A *word* is a sequence of
characters delimited by ASCII whitespace. Operators ignore other columns or pass them through; an
input column with the same name as an output column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
