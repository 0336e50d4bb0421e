"""changeline: change-data-capture history jobs on Spark.

Decode framed Avro change messages, flatten their before and after images,
and maintain slowly changing (type 2) history tables, current-state tables
and capture-quality reports as DataFrame and Structured Streaming jobs.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's code with the task closures, so executors need no
# separate install of it.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__all__ = []
