"""Text corpus preparation for LLM training: extraction, filtering, deduplication and mixing.

Document operators take a DataFrame with an integer `doc_id` and a `text` column, and return it with
result columns added. They all follow these conventions:

- Null text is treated as empty, and text is never truncated.
- Other columns pass through unchanged, unless overwritten by a result column of the same name.
- Rows with the same id and text are treated as one document, and each receives its result.
- Where order matters, documents are ordered by ascending id, nulls last.
- Empty input produces an empty result with the same output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
