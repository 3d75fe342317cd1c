"""quarry: DataFrame-in, DataFrame-out analytics jobs on Spark.

Subpackages:

- ``sources``   readers and writers (Parquet tables, CSV, pixel files, text)
- ``functions`` Column-level helpers built from Spark SQL built-ins
- ``operators`` reusable table operators (cleaning, profiling, ordering,
  regression, text, neighbours, clustering, images, topology, ...)
- ``plans``     end-to-end jobs over the business tables, one function per
  report, each taking ``(spark, root)`` and returning a DataFrame
- ``streaming`` incremental and streaming jobs (upserts, file ingest,
  continuously maintained KPIs)
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python kernels that run on executors (Arrow batches, grouped pandas
# functions) are shipped by value, so executors need not have this package
# installed or on their import path.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
