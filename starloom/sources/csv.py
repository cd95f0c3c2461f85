"""CSV extract readers.

Hospital extracts are comma-separated files with a header, ``"``-quoted
fields whose inner quotes are doubled, and values that hold commas, quotes and
newlines.  Spark's defaults damage such data, so every read goes through a
:class:`CsvDialect` that fixes the options once:

* quoted newlines stay inside one record (``multiLine``);
* doubled quotes are an escaped quote on both read and write;
* the writer keeps leading and trailing spaces;
* an unquoted empty field is ``NULL`` while a quoted ``""`` is the empty
  string, so ``NULL`` and ``''`` survive a write and a read.  Spark's reader
  folds both into ``NULL`` when ``nullValue`` is the empty string, so the
  reader is given a sentinel no text contains; the parser then reports an
  unquoted empty field as that sentinel, which Spark turns into ``NULL``.

With ``multiLine`` a file is read by one task from start to end, so scale
comes from many extract files, which is how extracts arrive.

Extract files are mapped onto a declared schema **by header name**, never by
position.  :func:`read_extracts` parses every file once, keeps its records with
their places as Parquet in the shared work area, and maps names there.  Every
record is accounted for: files that do not fit are reported as a whole, and
records with too many or too few fields stop the load, or go to a quarantine
table where that is asked for.  None is padded or cut.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.session import new_work_dir

# Read-side nullValue: the NUL character never occurs in extract text.
NULL_SENTINEL = "\u0000"
CORRUPT_COLUMN = "_corrupt_record"
FILE_COLUMN = "src_file"
POSITION_COLUMN = "src_pos"


@dataclass(frozen=True)
class CsvDialect:
    """How extract files are laid out; the same dialect reads and writes."""

    sep: str = ","
    quote: str = '"'
    escape: str = '"'
    header: bool = True
    keep_empty: bool = True
    encoding: str = "UTF-8"

    def read_options(self) -> dict[str, str]:
        return {
            "header": str(self.header).lower(),
            "sep": self.sep,
            "quote": self.quote,
            "escape": self.escape,
            "multiLine": "true",
            "nullValue": NULL_SENTINEL if self.keep_empty else "",
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
            "encoding": self.encoding,
            "mode": "PERMISSIVE",
        }

    def write_options(self) -> dict[str, str]:
        return {
            "header": str(self.header).lower(),
            "sep": self.sep,
            "quote": self.quote,
            "escape": self.escape,
            "nullValue": "",
            "emptyValue": self.quote * 2,
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
            "encoding": self.encoding,
            "lineSep": "\n",
        }


EXTRACT_DIALECT = CsvDialect()

#: Reader options that stop at a header in another order and at damaged records,
#: also where a query needs only some of the columns.
CHECKED = {"enforceSchema": "false", "mode": "FAILFAST", "columnPruning": "false"}


def _as_list(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType | None = None,
    dialect: CsvDialect = EXTRACT_DIALECT,
    recursive: bool = False,
    file_column: str | None = None,
) -> DataFrame:
    """Read CSV files as text columns.

    With a ``schema`` the header must list exactly its columns in its order;
    a file laid out otherwise fails the read instead of binding values to the
    wrong names, and so does a record with more or fewer fields.  Without one,
    names come from the header and every column is a string.  ``recursive`` reads every file under the given folders,
    subfolders included.  ``file_column`` adds the file name (no folders).
    """
    reader = spark.read.options(**dialect.read_options())
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema).options(**CHECKED)
    df = reader.csv(_as_list(paths))
    if file_column:
        df = df.withColumn(file_column, F.col("_metadata.file_name"))
    return df


@dataclass(frozen=True)
class RejectedFile:
    """A file whose header does not fit the declared schema."""

    path: str
    missing: tuple[str, ...]
    unknown: tuple[str, ...]
    #: Declared columns that the header names more than once.
    repeated: tuple[str, ...] = ()


@dataclass
class ExtractLoad:
    """Result of :func:`read_extracts`: the loaded rows, and what became of every file and record."""

    rows: DataFrame
    #: Damaged records: parsed fields, file name and ``raw_record``; None unless asked for.
    quarantine: DataFrame | None
    #: One row per file with a record: path, src_file, rejected, missing, unknown, repeated, n_records.
    files: DataFrame
    _damaged: DataFrame

    @cached_property
    def rejected(self) -> list[RejectedFile]:
        """The rejected files; :meth:`rejected_frame` has them without passing the driver."""
        found = self.rejected_frame().collect()
        return [RejectedFile(r["path"], *(tuple(r[c]) for c in ("missing", "unknown", "repeated"))) for r in found]

    def all_files(self) -> DataFrame:
        """The rows, if no file was rejected; otherwise an error that names the first ones.

        For loads whose result must stand for every file that was delivered.
        """
        found = self.rejected_frame()
        some = found.take(10)
        if some:
            named = "; ".join(f"{r['path']}: lacks {r['missing']}, adds {r['unknown']}, repeats {r['repeated']}" for r in some)
            raise ValueError(f"{found.count()} extract files do not fit their table: {named}")
        return self.rows

    def rejected_frame(self) -> DataFrame:
        """Rejected files as a table: path, and the names missing, unknown and repeated."""
        return self.files.where("rejected").select("path", "missing", "unknown", "repeated")

    def ledger(self) -> DataFrame:
        """What became of every record, one row per file.

        ``src_file``, ``status`` (``loaded`` or ``rejected``), ``n_records``, and of
        these ``n_loaded`` and ``n_quarantined``, both 0 for a rejected file.
        """
        damaged = self._damaged.groupBy("path").agg(F.count("*").alias("n"))
        n_bad = F.coalesce("n", F.lit(0))
        return self.files.join(damaged, "path", "left").select(
            "src_file",
            F.when(F.col("rejected"), "rejected").otherwise("loaded").alias("status"),
            "n_records",
            F.when(F.col("rejected"), 0).otherwise(F.col("n_records") - n_bad).cast("long").alias("n_loaded"),
            n_bad.cast("long").alias("n_quarantined"),
        )

    def save_quarantine(self, path: str, mode: str = "append") -> None:
        """Write the quarantined records (file name, parsed fields, raw text) as Parquet."""
        if self.quarantine is None:
            raise ValueError("the load was not asked to quarantine malformed records")
        self.quarantine.write.mode(mode).parquet(path)


def literal_path(path: str) -> str:
    """``path`` as readers take it: with no wildcards."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _header_names(fields: Column, raw: Column, dialect: CsvDialect) -> Column:
    """The names in a header record; blank ones are ``''`` and keep their place."""
    q, sep = re.escape(dialect.quote), re.escape(dialect.sep)
    # With a separator in front, every field starts with one.
    found = F.regexp_extract_all(F.concat(F.lit(dialect.sep), raw), F.lit(f"{sep}({q}(?:[^{q}]++|{q}{q})*+{q}|[^{sep}]*)"), F.lit(1))
    bare = F.transform(found, lambda f: F.replace(F.regexp_replace(f, f"^{q}|{q}$", ""), F.lit(dialect.quote * 2), F.lit(dialect.quote)))
    return F.when(raw.isNull(), F.transform(fields, lambda f: F.coalesce(f, F.lit("")))).otherwise(bare)


def read_extracts(
    spark: SparkSession,
    paths: str | Sequence[str],
    columns: Sequence[str],
    dialect: CsvDialect = EXTRACT_DIALECT,
    recursive: bool = False,
    reject_unknown: bool = False,
    quarantine: bool = False,
    file_column: str | None = FILE_COLUMN,
    position_column: str | None = None,
) -> ExtractLoad:
    """Read extract files and map their columns onto ``columns`` by header name.

    * A file whose header lacks a declared column, or names one twice, is
      rejected; with ``reject_unknown`` so is a file carrying a column not
      declared, otherwise such columns are dropped.  A blank name, such as one
      after a trailing comma, is a column not declared.  Rejected files add no
      rows and are listed in ``ExtractLoad.files``.
    * Records with more or fewer fields than their file's header stop the load
      with an error that names the files.  With ``quarantine`` they are left out
      of ``rows`` and returned in ``ExtractLoad.quarantine`` with the file name
      and raw text.
    * ``file_column`` adds the extract file name; ``position_column`` adds a
      number that increases along each file (a file is read by one task), so
      (file, position) gives the order of arrival.

    All values are text exactly as written.  The files are parsed once, when
    this is called.
    """
    declared = list(columns)
    width = len(declared)
    fields = [f"f{i}" for i in range(width)]
    text = lambda names: T.StructType([T.StructField(n, T.StringType()) for n in names])
    options = dialect.read_options() | {"header": "false", "columnNameOfCorruptRecord": "raw", "recursiveFileLookup": str(recursive).lower()}
    parsed = spark.read.options(**options).schema(text([*fields, "raw"])).csv(_as_list(paths))
    place = [F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("src_file")]
    records = _stored(parsed.select(*fields, "raw", *place, F.monotonically_increasing_id().alias("pos")), "extract-records")

    # The first record of a file is its header.
    firsts = records.groupBy("path", "src_file").agg(F.min("pos").alias("first"), (F.count("*") - 1).alias("n_records"))
    # Positions differ across all files.  The records are only looked through: one row for each file is sent around.
    heads = records.select("pos", F.struct(F.array(*fields).alias("fields"), "raw").alias("head"))
    firsts = heads.join(F.broadcast(firsts), F.col("pos") == F.col("first"))
    names = F.array(*map(F.lit, declared))
    times = lambda c: F.size(F.filter("header", lambda h: h == c))
    files = firsts.withColumn("header", _header_names(F.col("head.fields"), F.col("head.raw"), dialect)).select(
        "path",
        "src_file",
        "first",
        "n_records",
        F.size("header").alias("width"),
        F.transform(names, lambda c: F.array_position("header", c)).alias("at"),
        F.filter(names, lambda c: times(c) == 0).alias("missing"),
        F.filter("header", lambda h: ~F.array_contains(names, h)).alias("unknown"),
        F.filter(names, lambda c: times(c) > 1).alias("repeated"),
    )
    bad_header = (F.size("missing") > 0) | (F.size("repeated") > 0) | (F.lit(reject_unknown) & (F.size("unknown") > 0))
    files = _stored(files.withColumn("rejected", bad_header), "extract-files")

    in_order = (F.col("width") == width) & (F.col("at") == F.array(*[F.lit(i + 1).cast("long") for i in range(width)]))
    accepted = files.where(~F.col("rejected")).select("path", "first", "width", "at", in_order.alias("plain"))
    layouts = accepted.where(~F.col("plain")).select("width").distinct().collect()
    widths = sorted(r["width"] for r in layouts)
    # Files laid out as declared are by far the most: of these, only the columns that are asked for are read.
    body = lambda some: records.join(some.withColumnRenamed("path", "of"), F.col("path") == F.col("of")).where("pos > first")
    kept = [*[F.col(f).alias(c) for f, c in zip(fields, declared)], "src_file", "pos", "path", "raw"]
    mapped = body(accepted.where("plain")).select(*kept)
    if widths:
        # A record of another width is parsed again from its text, which is kept for those that do not fit.
        line = F.coalesce("raw", F.to_csv(F.struct(*fields), dialect.write_options()))
        found = F.when(F.lit(False), F.struct(F.array(F.lit("")).alias("fields"), F.lit("").alias("raw")))
        for n in widths:
            wide = [f"f{i}" for i in range(n)]
            again = F.from_csv(line, F.lit(text([*wide, "raw"]).simpleString()[7:-1].replace(":", " ")), options)
            found = found.when(F.col("width") == n, F.struct(F.array(*[again[f] for f in wide]).alias("fields"), again["raw"].alias("raw")))
        others = body(accepted.where(~F.col("plain"))).withColumn("again", found)
        values = [F.col("again.fields")[(F.col("at")[i] - 1).cast("int")].alias(c) for i, c in enumerate(declared)]
        mapped = mapped.unionByName(others.select(*values, "src_file", "pos", "path", F.col("again.raw").alias("raw")))

    damaged = mapped.where("raw is not null")
    extra = [F.col(c).alias(new) for c, new in (("src_file", file_column), ("pos", position_column)) if new]
    load = ExtractLoad(
        mapped.where("raw is null").select(*declared, *extra),
        damaged.select(*declared, *extra, F.col("raw").alias("raw_record")) if quarantine else None,
        files.select("path", "src_file", "rejected", "missing", "unknown", "repeated", "n_records"),
        damaged,
    )
    if not quarantine:
        found = damaged.groupBy("path").agg(F.count("*").alias("n"), F.min("raw").alias("raw")).take(10)
        if found:
            named = "; ".join(f"{r['path']}: {r['n']}, such as {r['raw'][:100]!r}" for r in found)
            raise ValueError(f"records with more or fewer fields than their header (quarantine=True sets them aside): {named}")
    return load
