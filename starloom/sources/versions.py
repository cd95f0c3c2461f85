"""Loading of extract files that may be sent again: of each file, the newest version counts.

A store holds the rows of one table's extract files and a record of every version
that was loaded.  A load looks at the landing folder's listing first.  Only files
that are new, or whose length or time changed, are opened, and only those with
other bytes than before are loaded again.  Each load writes its rows to a folder
of its own and then, as its last step, one file of records.  So readers see all
of a load or none of it, and a load that stopped half-way is simply repeated.

Files are told apart by name, in whatever subfolder they lie.  One that has left
the landing folder keeps its rows.  One load of a store runs at a time.  Rows of
replaced versions stay on disk, but are not read.
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import load_if_present
from starloom.sources.csv import FILE_COLUMN, POSITION_COLUMN, literal_path, read_extracts

_LOAD = "sl_load"
_VERSION = f"{FILE_COLUMN} string, length long, modified long, sha256 string, {_LOAD} string, number long"
#: Spark reads no longer files as a whole; such files are taken as changed when their time is.
_COMPARED_BYTES = 1 << 30


def _versions(spark: SparkSession, store: str) -> DataFrame:
    """The newest version of each file that has been loaded."""
    found = load_if_present(spark.read.schema(_VERSION).format("parquet"), f"{store}/versions")
    if found is None:
        return spark.createDataFrame([], _VERSION)
    newest = F.max_by(F.struct("length", "modified", "sha256", _LOAD, "number"), "number").alias("newest")
    return found.groupBy(FILE_COLUMN).agg(newest).select(FILE_COLUMN, "newest.*")


def _digests(spark: SparkSession, paths: Sequence[str]) -> dict[str, str]:
    if not paths:
        return {}
    files = spark.read.format("binaryFile").load([literal_path(p) for p in paths])
    return {r["path"]: r["sha256"] for r in files.select("path", F.sha2("content", 256).alias("sha256")).collect()}


def load_newest_versions(spark: SparkSession, landing: str, columns: Sequence[str], store: str) -> list[str]:
    """Load the files under ``landing`` that are new or were rewritten; returns their names.

    Their columns are mapped onto ``columns`` by header name.  A file that does not
    fit, or a damaged record, stops the load and leaves the store as it was.
    """
    store = store.rstrip("/")
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(landing)
    listed = listing.select("path", F.element_at(F.split("path", "/"), -1).alias(FILE_COLUMN), "length", F.unix_micros("modificationTime").alias("modified"))
    twice = listed.groupBy(FILE_COLUMN).count().where("count > 1").take(1)
    if twice:
        raise ValueError(f"{landing} holds several files named {twice[0][FILE_COLUMN]}")
    known = _versions(spark, store)
    before = known.select(FILE_COLUMN, F.struct("length", "modified").alias("known"), "sha256", _LOAD)
    touched = listed.join(before, FILE_COLUMN, "left").where(~F.col("known").eqNullSafe(F.struct("length", "modified")))
    # One row for each new or touched file: the listing, never the data, reaches the driver.
    touched = touched.collect()
    if not touched:
        return []
    digests = _digests(spark, [r["path"] for r in touched if r["length"] <= _COMPARED_BYTES])
    same = {r["path"] for r in touched if r["sha256"] is not None and r["sha256"] == digests.get(r["path"])}
    changed = [r for r in touched if r["path"] not in same]
    load = uuid4().hex
    if changed:
        rows = read_extracts(spark, [literal_path(r["path"]) for r in changed], columns, position_column=POSITION_COLUMN).all_files()
        rows.write.parquet(f"{store}/rows/{_LOAD}={load}")
    number = (known.agg(F.max("number")).first()[0] or 0) + 1
    records = [(r[FILE_COLUMN], r["length"], r["modified"], digests.get(r["path"]), r[_LOAD] if r["path"] in same else load, number) for r in touched]
    spark.createDataFrame(records, _VERSION).coalesce(1).write.mode("append").parquet(f"{store}/versions")
    return sorted(r[FILE_COLUMN] for r in changed)


def read_newest_versions(spark: SparkSession, columns: Sequence[str], store: str) -> DataFrame:
    """The rows of the newest version of every file: ``columns``, ``src_file`` and ``src_pos``."""
    store = store.rstrip("/")
    versions = _versions(spark, store).select(FILE_COLUMN, _LOAD)
    kinds = ", ".join([f"`{c}` string" for c in (*columns, FILE_COLUMN)] + [f"{POSITION_COLUMN} long", f"{_LOAD} string"])
    # Loads of which no version is left are not even listed.
    folders = [f"{store}/rows/{_LOAD}={r[_LOAD]}" for r in versions.select(_LOAD).distinct().collect()]
    if not folders:
        return spark.createDataFrame([], kinds).drop(_LOAD)
    rows = spark.read.schema(kinds).option("basePath", f"{store}/rows").parquet(*folders)
    return rows.join(versions, [FILE_COLUMN, _LOAD], "left_semi").select(*columns, FILE_COLUMN, POSITION_COLUMN)
