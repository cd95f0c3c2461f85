"""Keyed merges into a stored table that keeps the latest row of each key.

A merge appends the rows that it adds or replaces, as a new generation, and leaves
all stored files as they are.  So it writes what it brings, and of the stored rows
only keys and order are looked at.  Readers take the latest row of each key; the
files themselves say which columns are key and order.  Rows lie in buckets by a
hash of their key, one file for each merge.

A row replaces another only if it is later in ``order_by``, so batches may be
merged late, again or in any order.  A merge that stops half-way leaves a table
that the same merge completes.  One merge runs at a time.  Replaced rows stay on
disk, where readers pass them over.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.session import load_if_present

_GENERATION, _BUCKETS, _BUCKET = "sl_generation", "sl_buckets", "sl_bucket"
_PLACES = (_GENERATION, _BUCKETS, _BUCKET)
#: Names the order in which rows replace each other, in the stored key column's description.
_ORDER = "starloom.latest_by"


def latest_rows(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """The row of each ``key`` that comes last in ``order_by``, whole; ``NULL`` is a key of its own."""
    last = F.max_by(F.struct(*df.columns), F.struct(*order_by))
    return df.groupBy(F.col(key).alias("__key")).agg(last.alias("row")).select("row.*")


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    fields = [*schema.fields, *[T.StructField(c, T.IntegerType()) for c in _PLACES]]
    return load_if_present(spark.read.schema(T.StructType(fields)), path)


def read_merged(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored table: one row for each key merged so far."""
    found = load_if_present(spark.read.format("parquet"), path)
    if found is None:
        return spark.createDataFrame([], schema)
    key = next(f for f in found.schema if _ORDER in f.metadata)
    return latest_rows(_stored(spark, path, schema).select(*schema.fieldNames()), key.name, key.metadata[_ORDER])


def merge_latest(df: DataFrame, path: str, key: str, order_by: Sequence[str], buckets: int = 64) -> int:
    """Merge ``df`` into the table stored at ``path``; returns how many rows were added or replaced.

    ``buckets`` is taken for a new table; it should grow with the table, so that
    one merge's rows of a bucket fit one task.  Every merge of a table has the same
    ``key`` and ``order_by``.
    """
    spark = df.sparkSession
    stored = _stored(spark, path, df.schema)
    known = None if stored is None else stored.select(_BUCKETS, _GENERATION).agg(F.max(_BUCKETS), F.max(_GENERATION)).first()
    buckets, generation = (buckets, 0) if known is None or known[0] is None else known
    # Stored rows take part by key and order alone, and win against their own copies.
    place = lambda is_stored: F.struct(*order_by, F.lit(is_stored).alias("is_stored")).alias("place")
    rows = df.select(F.col(key).alias("key"), place(False), F.struct(*df.columns).alias("row"))
    if generation:
        rows = rows.union(stored.select(F.col(key), place(True), F.lit(None).cast(rows.schema["row"].dataType)))
    latest = rows.groupBy("key").agg(F.max_by("row", "place").alias("row")).where("row is not null").select("row.*")
    named = latest.withColumn(key, F.col(key).alias(key, metadata={_ORDER: list(order_by)}))
    places = {_GENERATION: F.lit(generation + 1), _BUCKETS: F.lit(buckets), _BUCKET: F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")}
    tasks = min(buckets, spark.sparkContext.defaultParallelism * 8)
    named.withColumns(places).repartition(tasks, _BUCKET).write.mode("append").partitionBy(*_PLACES).parquet(path)
    return _stored(spark, path, df.schema).where(F.col(_GENERATION) == generation + 1).count()
