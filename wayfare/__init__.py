"""wayfare: trip-record analytics and book word counts on Apache Spark.

The package is organised in layers:

* ``sources``   – typed readers for the trip, zone and text tables.
* ``functions`` – column expressions (time features, tokens, exact means).
* ``operators`` – parameterised ``DataFrame -> DataFrame`` building blocks
  (lookups, ranking, grouped measures, quality rules, models, graph rank).
* ``plans``     – the reports and jobs, each a function of
  ``(spark, source_dir)`` that reads the tables it needs.
* ``streaming`` – Structured Streaming versions of the ingest and the
  running counts.
"""

__version__ = "0.1.0"
