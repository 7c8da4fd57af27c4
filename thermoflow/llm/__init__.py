"""Operations for preparing language-model training data from large text corpora.

Executor-side helpers of this package travel with the tasks that use them, so
executors need no installed copy.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
