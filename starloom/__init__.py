"""starloom: turn raw hospital CSV extracts into a star schema with Spark.

The package reads extract files, maps them onto declared schemas, builds
deduplicated dimensions with reproducible first-appearance surrogate keys,
joins the sources into a fact table and publishes every table as gzip CSV,
Snappy Parquet and JSON lines with catalog registration.  Everything runs as
Spark DataFrame operations; no rows pass through the Python driver.

Layout:

* ``sources``   -- CSV extract readers and raw-table readers
* ``functions`` -- column-expression helpers (null-safe keys, strict dates)
* ``operators`` -- general DataFrame operators (mapping, distinct, keys, joins)
* ``plans``     -- the hospital star schema expressed with those operators
* ``sinks``     -- file writers, multi-format publishing and catalog upkeep
* ``streaming`` -- incremental and continuous ingestion with Structured Streaming
* ``jobs``      -- ready-made jobs that read raw tables under a root folder
"""

__version__ = "0.1.0"
