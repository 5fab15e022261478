"""cadastra: clean raw registry tables and measure their quality on Spark.

Subpackages:

* ``functions``  column expressions (code tables, parsing, text, dates)
* ``operators``  DataFrame -> DataFrame steps (cleaning, metrics, reports,
  sketches, graph and matching jobs, models)
* ``sources``    reading and writing tables, the catalog, delivered files and
  the metric history
* ``plans``      whole jobs composed from the above (profile a zone, publish,
  the end-to-end run, merges)
* ``streaming``  Structured Streaming versions of the ingest and profile jobs
"""

__version__ = "0.1.0"
