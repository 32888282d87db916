"""cohortlens: cohort building, risk-model evaluation and fairness auditing on Spark.

Every operator takes and returns Spark DataFrames, so the same code runs on a
laptop session or a cluster.  The sub-packages are:

* ``sources``   -- readers of the delivered tables, catalogue-page extraction, sinks
* ``functions`` -- column expressions shared by the operators (hashing, parsing, metrics)
* ``operators`` -- DataFrame-to-DataFrame building blocks
* ``plans``     -- end-to-end jobs, one function per named query
* ``streaming`` -- incremental ingest of delivered field cells
"""

__version__ = "0.1.0"
