"""clickflow: streaming ETL and clickstream analytics on Spark.

The library reads message-topic exports (key, value, topic, partition, offset,
timestamp) holding JSON click events and user-profile payloads, parses them
against declared schemas, and computes running counts, sessions, windows,
index upserts and operational reports on them. Every transform is a plain
DataFrame function, so the same code runs on batch and streaming input.

Layout:

* ``sources``   - topic, index and table readers (batch and streaming).
* ``functions`` - column-level helpers: decoding, JSON parsing, URL handling.
* ``operators`` - DataFrame -> DataFrame building blocks (counts, sessions,
  windows, topic statistics, index resolution, graph and sketch jobs).
* ``sinks``     - index, table and database writers with retry-safe output.
* ``streaming`` - Structured Streaming jobs and their run helpers.
* ``plans``     - end-to-end jobs, each a function of (spark, tables_root).
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python helpers of this package (Pandas UDFs, batch callbacks) are shipped to
# executors by value, so executors need no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
