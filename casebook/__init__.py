"""Spark analyses of three small businesses, built to run on a cluster.

The package answers the questions of a ramen bar's loyalty scheme, a pizza
delivery service and an airline operations data set, plus a record search
across linked tables and regional indicator trends.  Every analysis is a
function from DataFrames to a DataFrame made of Spark's own expressions, so
Catalyst plans it and it scales with the cluster.

Layout:

* ``sources``   reading, typed loading and staging of tables
* ``functions`` column expressions (cleaning, exact rounding, dates)
* ``operators`` reusable relational building blocks (ordered lists, top-k,
  sampling, null profiles, sketches, zero-filled counts)
* ``plans``     the analyses of each study, as DataFrame -> DataFrame functions
* ``streaming`` incremental versions that merge micro-batches into tables
* ``jobs``      one ``(spark, data_dir)`` entry point per analysis
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "jobs"]
