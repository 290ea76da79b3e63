"""skyledger: a travel-booking star-schema warehouse built as Spark DataFrame jobs.

Subpackages:

* ``sources``   -- source catalog, staging mirror, versioned table publishing.
* ``functions`` -- column expressions (calendar attributes, means, distances, ages).
* ``operators`` -- reusable DataFrame operators (surrogate keys, SCD Type 2,
  dimensions, key lookups, graph iterations, sketches, sampling, learning).
* ``plans``     -- the travel warehouse: dimensions, facts, reports, analytics.
* ``streaming`` -- Structured Streaming versions of the ingest and rollup jobs.
* ``jobs``      -- one ``(spark, source_dir)`` entry point per named job.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
