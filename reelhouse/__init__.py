"""reelhouse: a film-catalogue lakehouse on Spark.

The library turns landed lookup-service responses into a raw JSON Lines zone,
refreshes a typed, decade-partitioned Parquet table from it, and answers
ranking, breakdown, history, audience and streaming questions over the
catalogue, using DataFrame and Spark SQL operations throughout.
"""

import sys

from pyspark import cloudpickle

__all__ = ["__version__"]
__version__ = "0.1.0"

# Functions of this package used inside Python UDFs are shipped with the task
# by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
