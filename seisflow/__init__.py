"""seisflow: a Spark-native seismic-event warehouse.

The package ingests GeoJSON feed documents incrementally under an audited
high-water mark, builds a star schema with hashed surrogate keys, checks
every layer with declarative data checks and publishes analyst views.

Subpackages:

* ``functions`` -- ``Column -> Column`` building blocks (keys, time, codes, place text).
* ``sources``   -- readers: feed documents, seed lookups, calendars, tables.
* ``operators`` -- generic ``DataFrame -> DataFrame`` operators (latest row,
  anti-join append, conformance, data checks).
* ``plans``     -- the seismic warehouse composed from the operators.
* ``streaming`` -- Structured Streaming ingestion of arriving documents.
"""

__version__ = "0.1.0"
