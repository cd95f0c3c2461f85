"""File writers and matching readers for the three publishing formats.

Each format is written so that a read with :func:`read_back` returns every
value exactly: ``NULL`` stays ``NULL``, ``''`` stays ``''``, and spaces,
quotes, newlines, leading zeros and Unicode form are untouched.

* ``csv``     -- header line, gzip by default, the extract dialect of
  :mod:`starloom.sources.csv` (doubled quotes, no trimming, ``NULL`` as an
  unquoted empty field and ``''`` as ``""``).
* ``parquet`` -- Snappy by default.
* ``json``    -- one object per line, uncompressed by default, ``NULL``
  fields written as ``null`` rather than omitted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.sources.csv import EXTRACT_DIALECT, CsvDialect

FORMATS = ("csv", "parquet", "json")
DEFAULT_COMPRESSION = {"csv": "gzip", "parquet": "snappy", "json": "none"}


def writer_options(fmt: str, compression: str | None = None, dialect: CsvDialect = EXTRACT_DIALECT) -> dict[str, str]:
    """Writer options for ``fmt`` that keep every value intact."""
    codec = compression if compression is not None else DEFAULT_COMPRESSION[fmt]
    if fmt == "csv":
        return dict(dialect.write_options(), compression=codec)
    if fmt == "parquet":
        return {"compression": codec}
    if fmt == "json":
        return {"compression": codec, "ignoreNullFields": "false"}
    raise ValueError(f"unsupported format {fmt!r}")


def reader_options(fmt: str, dialect: CsvDialect = EXTRACT_DIALECT) -> dict[str, str]:
    """Reader options matching :func:`writer_options`."""
    if fmt == "csv":
        return dialect.read_options()
    if fmt in ("parquet", "json"):
        return {}
    raise ValueError(f"unsupported format {fmt!r}")


# Folder names cannot tell these texts from NULL: '' and the name of NULL's own folder.
_LIKE_NULL = "(__HIVE_DEFAULT_PARTITION__)?"


def _folder_value(column: str) -> Column:
    """Put a backslash before texts that a folder would turn into NULL, and before such marked texts."""
    value = F.col(column)
    return F.when(value.rlike(rf"\A\\*{_LIKE_NULL}\z"), F.concat(F.lit("\\"), value)).otherwise(value)


def from_folder_sql(column: str) -> str:
    """SQL for the text behind a partition value that was written with ``mark_empty``."""
    name = f"`{column.replace('`', '``')}`"
    marked = rf"\A\\+{_LIKE_NULL}\z".replace("\\", "\\\\")
    return f"CASE WHEN {name} RLIKE '{marked}' THEN substring({name}, 2) ELSE {name} END"


def write_table(
    df: DataFrame,
    path: str,
    fmt: str,
    compression: str | None = None,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    dialect: CsvDialect = EXTRACT_DIALECT,
    mark_empty: bool = False,
) -> None:
    """Write ``df`` under ``path`` in ``fmt``.

    ``partition_by`` lays rows out in one folder level per column (Hive
    style); ``NULL`` values go to the default partition folder, and so does
    ``''`` unless ``mark_empty`` is set.  Then ``''`` gets a folder of its own,
    named by a backslash, which :func:`read_back` undoes when given the columns.
    Rows are first gathered by these columns, in tasks of even size: a value gets as
    many files as its rows need, not one from every task.
    """
    if partition_by:
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    if mark_empty:
        texts = [c for c in partition_by if isinstance(df.schema[c].dataType, T.StringType)]
        df = df.withColumns({c: _folder_value(c) for c in texts})
    writer = df.write.mode(mode).format(fmt).options(**writer_options(fmt, compression, dialect))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_csv(df: DataFrame, path: str, compression: str = "gzip", **kw) -> None:
    write_table(df, path, "csv", compression=compression, **kw)


def write_parquet(df: DataFrame, path: str, compression: str = "snappy", **kw) -> None:
    write_table(df, path, "parquet", compression=compression, **kw)


def write_json(df: DataFrame, path: str, compression: str = "none", **kw) -> None:
    write_table(df, path, "json", compression=compression, **kw)


def read_back(
    spark: SparkSession,
    path: str,
    fmt: str,
    schema: T.StructType,
    dialect: CsvDialect = EXTRACT_DIALECT,
    marked: Sequence[str] = (),
) -> DataFrame:
    """Read a written table with its declared schema, columns in schema order.

    Partition columns named in ``schema`` take their declared type, so
    partition values come back as text rather than inferred numbers.
    ``marked`` names the partition columns of a write with ``mark_empty``.
    """
    df = spark.read.format(fmt).options(**reader_options(fmt, dialect)).schema(schema).load(path)
    texts = [c for c in marked if isinstance(schema[c].dataType, T.StringType)]
    if texts:
        df = df.withColumns({c: F.expr(from_folder_sql(c)) for c in texts})
    return df.select(*schema.fieldNames())
