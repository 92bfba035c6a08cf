"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with a bigint `doc_id` and a string `text`, and follow these conventions:

- A word is a run of non-whitespace characters. Whitespace is the space character and U+0009 to U+000D.
- Null text is treated as empty, and input text is never truncated.
- Empty input produces an empty result with the usual schema.
- Other columns are ignored. An added column replaces any existing column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
