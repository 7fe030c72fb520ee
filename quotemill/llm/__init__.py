"""Text corpus preparation for language model training: filtering, deduplication, privacy, scoring and mixing.

Operators read the ``doc_id`` and ``text`` columns of any DataFrame. Annotation operators add one struct column, named
by their ``output`` argument, replacing any existing column of that name. All other columns pass through.
"""

import sys

from pyspark import cloudpickle

# Serialise kernels by value with each task, so executors need the third-party dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
