"""Operators that turn raw documents into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless an operator documents otherwise:

- it returns every input row with its output columns added, and empty input produces empty output;
- an input column with the same name as an output column is overwritten, and all others pass through;
- null text is treated as empty, and long texts are never truncated;
- ids may be null or duplicated. Rows with the same id and text get the same result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
