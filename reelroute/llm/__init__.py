"""Operators that prepare a text corpus for language model training. See this package's ``README.md`` for a list.

Conventions shared by all operators:

- Null text is treated as an empty string, and invalid UTF-8 bytes as U+FFFD. Texts are never truncated.
- Offsets are zero-based and measured in code points. Span ends are exclusive.
- Operators named ``with_...`` preserve every input row, including duplicates, and add their results as columns.
  These overwrite input columns of the same name; all other columns pass through regardless of their names.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
