"""Clickstream and conversion-funnel analytics on Spark.

Every public function takes and returns DataFrames (or writes them), built
only from Spark SQL expressions, so the same code runs on a laptop or a
cluster.  Subpackages:

* ``sources``   - reading, landing and writing event, payload and report tables
* ``operators`` - event preparation, reports, funnels, friction, marts, quality
* ``functions`` - column helpers: exact rounding, money, funnel stages
* ``streaming`` - Structured Streaming forms of ingest, validation and dedup
* ``plans``     - whole jobs that chain the operators and write their results
"""

__version__ = "0.1.0"
