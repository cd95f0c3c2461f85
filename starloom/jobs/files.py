"""File jobs: write raw tables in the publishing formats and read them back.

Each job writes under ``out`` -- by default a new folder in the session's
shared work area -- and returns the rows read back with the declared schema,
so the result shows exactly what a reader of the files gets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.hospital import raw_schema
from starloom.session import new_work_dir
from starloom.sinks.files import read_back, write_table
from starloom.sinks.publish import publish, row_counts
from starloom.sources.tables import read_raw_table


def _round_trip(
    spark: SparkSession,
    root: str,
    table: str,
    fmt: str,
    compression: str | None,
    out: str | None,
    partition_by: tuple[str, ...] = (),
) -> DataFrame:
    path = out or new_work_dir(spark, f"{table}-{fmt}")
    write_table(read_raw_table(spark, root, table), path, fmt, compression, partition_by, mark_empty=True)
    return read_back(spark, path, fmt, raw_schema(table), marked=partition_by)


def sink_csv_gzip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clinical trials written as gzip CSV with a header, then read back."""
    return _round_trip(spark, root, "clinical_trials", "csv", "gzip", out)


def sink_parquet_snappy(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Patients written as Snappy Parquet, then read back."""
    return _round_trip(spark, root, "patients", "parquet", "snappy", out)


def sink_json(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Medical records written as uncompressed JSON lines (NULLs as null), then read back."""
    return _round_trip(spark, root, "medical_records", "json", "none", out)


def sink_partition_keys(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Lab results written as Parquet in one folder per test_name, then read back.

    The hot test name gets its own folder like any other; case and space
    variants are separate folders, ``NULL`` goes to the default partition and
    ``''`` to a marked folder of its own.
    Partition values are read back as text under the declared schema.
    """
    return _round_trip(spark, root, "lab_results", "parquet", "snappy", out, ("test_name",))


def csv_round_trip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Patients written as plain CSV with a header and read back with the same dialect."""
    return _round_trip(spark, root, "patients", "csv", "none", out)


def json_round_trip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Imaging results (long findings with quotes and newlines) through JSON lines."""
    return _round_trip(spark, root, "imaging_results", "json", None, out)


def publish_multi_format(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Patients and enrolments published in csv, parquet and json; row counts read back.

    Output: (table_name, format, row_count), one row per table and format,
    each count read from ``<out>/<format>/<table>/``.
    """
    out = out or new_work_dir(spark, "publish")
    tables = {t: read_raw_table(spark, root, t) for t in ("patients", "trial_participants")}
    return row_counts(spark, publish(spark, tables, out))


def catalog_register(
    spark: SparkSession, root: str, out: str | None = None, database: str = "hospital"
) -> DataFrame:
    """Clinical trials published and registered as ``<database>.clinical_trials_<format>``.

    Output: (table_name, format, row_count) with the registered name and the
    rows read back by that name.  Registering again replaces the entries.
    """
    out = out or new_work_dir(spark, "catalog")
    published = publish(
        spark, {"clinical_trials": read_raw_table(spark, root, "clinical_trials")}, out,
        database=database,
    )
    counts = row_counts(spark, published)
    return counts.selectExpr("concat(table_name, '_', format) AS table_name", "format", "row_count")


def _all_rows_sql(table: str) -> str:
    return "SELECT " + ", ".join(raw_schema(table).fieldNames()) + f" FROM {table}"


SINK_CSV_GZIP_SQL = _all_rows_sql("clinical_trials")
SINK_PARQUET_SNAPPY_SQL = _all_rows_sql("patients")
SINK_JSON_SQL = _all_rows_sql("medical_records")
SINK_PARTITION_KEYS_SQL = _all_rows_sql("lab_results")
CSV_ROUND_TRIP_SQL = _all_rows_sql("patients")
JSON_ROUND_TRIP_SQL = _all_rows_sql("imaging_results")

PUBLISH_MULTI_FORMAT_SQL = """
SELECT t.table_name, f.format, t.row_count
FROM (SELECT 'patients' AS table_name, count(*) AS row_count FROM patients
      UNION ALL
      SELECT 'trial_participants', count(*) FROM trial_participants) t
CROSS JOIN (VALUES ('csv'), ('parquet'), ('json')) f(format)
"""

CATALOG_REGISTER_SQL = """
SELECT 'clinical_trials_' || f.format AS table_name, f.format, (SELECT count(*) FROM clinical_trials) AS row_count
FROM (VALUES ('csv'), ('parquet'), ('json')) f(format)
"""
