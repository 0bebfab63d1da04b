"""Operators that turn a corpus of documents into training data for language models.

Documents are rows with a ``doc_id`` and a ``text``. All operators follow these rules:

- Null text is treated as empty, and an empty input produces an empty result.
- Texts are processed whole. Task memory is at most proportional to the longest text.
- Operators that return their input columns pass extra columns through, overwriting any that share
  a name with an added column. Extra columns never affect the result.
- Identical rows get identical results and are never treated as duplicates of each other.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
