"""Operators that turn a raw text corpus into training data for language models.

All operators handle edge cases as follows; each one documents any additional rules.

- Null text is treated as empty, and empty input produces an empty result with the usual schema.
- Reports have one row per input row. Null ids are preserved and sort last.
- Rows with the same id but different text are distinct documents.
- Extra columns never affect an operator, regardless of their names. When input columns are passed
  through, the operator's output columns overwrite any with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
