"""Flight punctuality and passenger-feedback analytics on Spark.

Subpackages:

* ``sources``   -- reading landed files and tables, incremental ingest, sinks.
* ``functions`` -- column expressions shared by the jobs (flight fields, text, statistics).
* ``operators`` -- DataFrame-to-DataFrame building blocks (cleaning, analytics, drift, ...).
* ``plans``     -- whole jobs over a folder of tables, each taking ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming forms of request scoring and log monitoring.
"""

__version__ = "0.1.0"
