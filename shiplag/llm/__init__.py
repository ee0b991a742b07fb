"""Text preprocessing for language model training: filter, deduplicate, tokenise and pack.

Unless an operator documents otherwise, null text is treated as empty, every input row gets a result
even if its id is null or duplicated, empty input produces empty output, and an output column
replaces any input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
