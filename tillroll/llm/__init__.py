"""Text corpus preprocessing for language model training.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless noted otherwise:

- Null text is treated as empty, and text is never truncated.
- Reports process rows independently, so ``doc_id`` may be null or duplicated. They include
  ``text_hash``, and each result applies to the rows that match on both ID and text.
- Other columns are never read, whatever their names, and filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.
- Words and n-grams are identified by 64-bit hashes.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
