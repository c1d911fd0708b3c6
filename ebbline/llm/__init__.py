"""Corpus preparation for LLM training: filtering, deduplication, scoring, mixing and formatting.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and
process each text in full. Reports return only their own columns and filters pass input columns
through unchanged, so extra columns never cause name conflicts. An empty input produces an empty
result. Each operator documents how it handles nulls and duplicate rows.

``queries`` applies the operators to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
