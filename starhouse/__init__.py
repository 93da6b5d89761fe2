"""starhouse: dimensional warehouse jobs on Spark.

The package turns raw activity logs, a song catalogue and a normalised
rental-shop database into star schemas with deterministic keys, answers
reporting and OLAP questions over them, profiles and validates the data, and
compares physical table layouts.  Every job is a DataFrame or Spark SQL plan.

Layout:

* ``functions``  column expressions (time parts, keys, text rendering).
* ``operators``  generic DataFrame operators (dense keys, latest row per key,
  top-k, data-quality checks, sketches).
* ``sources``    readers and writers (JSON staging, CSV, delimited gzip,
  file manifests, JDBC).
* ``plans``      the domain jobs: music star, rental star, OLAP reports,
  shop views and routines, star-benchmark queries, profiling.
* ``streaming``  incremental and Structured Streaming forms of the loads.
"""

__version__ = "0.1.0"
