"""Text corpus preparation for language model training: filtering, deduplication, decontamination and mixing.

Document operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and return the input rows with
result columns appended. Other columns pass through, unless a result column of the same name overwrites them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
