"""streamsight: event-time analytics for clickstreams, access logs, sign-ins and orders on Spark.

Every job is a plain ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst prunes columns, pushes filters into the Parquet scan
and plans partial (map-side) aggregation on its own.  Subpackages:

* ``sources``   - reading tables, raw text lines and message topics; sinks.
* ``functions`` - column expressions: field splitting, number and time parsing,
                  time formatting.
* ``operators`` - reusable operators: sliding-window counts and top-N, ordered
                  per-key sequence matching that splits hot keys by time,
                  bursts, sessions, lateness, sketches, connected components.
* ``plans``     - the end-to-end analyses over the behavior, traffic, login and
                  order tables.
* ``streaming`` - the same analyses as Structured Streaming queries.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
