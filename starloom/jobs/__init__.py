"""Ready-made jobs: each reads the raw tables stored as ``<root>/<table>.parquet``
and returns one DataFrame; the ``*_SQL`` constants state the same results in SQL."""
