"""clickflow: Spark-native analytics for clickstream, ad-click and web-log data.

The package is organised by what code does:

* ``clickflow.sources``   -- reading and writing tables, text, key-value files, JDBC, catalog.
* ``clickflow.functions`` -- column expressions shared by batch and streaming jobs
  (sentinels, id lists, ad-message and access-line parsing, tokens).
* ``clickflow.operators`` -- reusable DataFrame operators: top-k, slices, cogroup,
  subtract, zip, means, remarks, upserts.
* ``clickflow.plans``     -- the batch jobs; each has a pure ``DataFrame -> DataFrame``
  function and a ``run_*`` entry taking ``(spark, data_dir)``.
* ``clickflow.streaming`` -- Structured Streaming sources, stateful jobs and sinks.
"""

__version__ = "0.1.0"
