"""Preprocess web pages and documents for language model training.

Operators read ``doc_id`` and ``text`` (``page_id``, ``url`` and ``html`` for pages), plus any
columns listed in their docstrings. Extra columns may have any name: reports ignore them and filters
pass them through unchanged. Input text is never truncated, and empty input produces empty output.
Each operator documents how it handles NULLs, ties and duplicate rows.

This package is pickled by value and shipped with the tasks that use it, so executors need its
dependencies installed but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
